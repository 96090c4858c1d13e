"""Byte-level BPE encoding and decoding of text columns.

A text is split by the vocabulary's pattern, and every distinct piece of a batch is encoded once by the
tokenizers library: its byte-to-character table turns the UTF-8 bytes into the characters of the
vocabulary, and its offsets lead back to the text. Decoding reverses that table token by token and joins
bytes, so that a character whose bytes fall into several tokens comes back whole.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_MOST_PIECES = 400_000


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte: printable Latin-1 bytes as they are, others from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a vocabulary file with one base64 token and its rank a line."""
    from base64 import b64decode
    with open(path, "rb") as lines:
        return {b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _merges(ranks: dict[bytes, int]) -> list[tuple[bytes, bytes]]:
    """The two parts that each longer token is merged from, by rank: what lower ranks leave of its bytes."""
    out = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        parts = [bytes([b]) for b in token]
        while len(parts) > 2:
            joined = [ranks.get(a + b, rank) for a, b in zip(parts, parts[1:])]
            at = min(range(len(joined)), key=joined.__getitem__)
            if joined[at] >= rank:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            out.append((parts[0], parts[1]))
    return out


class ByteBpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        ranks, letter = read_ranks(path), byte_characters()
        name = lambda token: "".join(letter[b] for b in token)
        self.tokenizer = Tokenizer(models.BPE({name(t): i for t, i in ranks.items()}, [(name(a), name(b)) for a, b in _merges(ranks)]))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.split = regex.compile(PATTERN)
        byte = {c: b for b, c in letter.items()}
        self.token_bytes = {i: bytes(byte[c] for c in t) for t, i in self.tokenizer.get_vocab().items()}
        self.known: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; no special tokens."""
        pieces = self.split.findall(text)
        new = [p for p in set(pieces) if p not in self.known]
        if new:
            if len(self.known) > _MOST_PIECES:
                self.known.clear()
                new = list(set(pieces))
            self.known.update((p, tuple(e.ids)) for p, e in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)))
        return list(chain.from_iterable(map(self.known.__getitem__, pieces)))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Start and end of each token in characters; tokens that share a character all name it."""
        pieces = list(self.split.finditer(text))
        encoded = self.tokenizer.encode_batch([p[0] for p in pieces], add_special_tokens=False)
        return [(p.start() + a, p.start() + b) for p, e in zip(pieces, encoded) for a, b in e.offsets]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(path: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
    return ByteBpe(path)


def encode(docs: DataFrame, vocabulary: str, text: str = "text", offsets: bool = False) -> DataFrame:
    """All columns of docs but the text, then token_ids and, if asked for, token_starts and token_ends.

    A null or empty text has no tokens. Columns of docs with one of the new names are left out.
    vocabulary is the path of a rank file that every executor can read.
    """
    added = ["token_ids", *(["token_starts", "token_ends"] if offsets else [])]
    kept = [c for c in docs.columns if c != text and c not in added]
    texts = docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text).alias("text of the row"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                values = [x or "" for x in part.column(len(kept)).to_pylist()]
                new = [pa.array([codec.encode(x) for x in values], pa.list_(pa.int32()))]
                if offsets:
                    spans = [codec.offsets(x) for x in values]
                    new += [pa.array([[s[k] for s in x] for x in spans], pa.list_(pa.int32())) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays([*part.columns[:len(kept)], *new], names=[*kept, *added])

    schema = texts.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(None).cast("array<int>").alias(c) for c in added]).schema
    return texts.mapInArrow(work, schema)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """All columns of tokens but the ids, then decoded: the bytes that the ids stand for. Null ids give no bytes."""
    kept = [c for c in tokens.columns if c not in (ids, "decoded")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            out = pa.array([codec.decode(x or []) for x in batch.column(len(kept)).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], out], names=[*kept, "decoded"])

    given = tokens.select(*[F.col(f"`{c}`") for c in kept], F.col(ids))
    return given.mapInArrow(work, given.select(*[F.col(f"`{c}`") for c in kept], F.lit(None).cast("binary").alias("decoded")).schema)


def round_trip(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_tokens, ids_sha256 of the ids joined by spaces, decoded_sha256 of the decoded bytes.

    Encodes and decodes each text in one pass, so that the ids never leave the task.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary)
        for batch in batches:
            n, ids_hash, text_hash = [], [], []
            for x in batch.column(1):
                ids = codec.encode(x.as_py() or "")
                n.append(len(ids))
                ids_hash.append(hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest())
                text_hash.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                                             names=[key, "n_tokens", "ids_sha256", "decoded_sha256"])

    given = docs.select(F.col(key), F.col(text))
    return given.mapInArrow(work, f"`{key}` {given.schema[0].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    return round_trip(spark.read.parquet(f"{data_dir}/documents.parquet"), f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")

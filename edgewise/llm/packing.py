"""Packing of tokenized documents into training sequences of a fixed capacity.

Only the number of pieces of each length matters to the packing, so it is planned on that histogram, which is no
longer than the capacity however large the corpus. Pieces above a third of the capacity fit at most twice into a
sequence: the longest is matched with the longest that still fits beside it. Shorter pieces then go, from long to
short, where they leave the least room. Every step of the plan places a run of equal pieces at once, and each piece
finds its place in the plan by its number among those of its length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from edgewise.llm.textscan import slices
from edgewise.operators.saved import SavedTables

CAPACITY = 2048
_MOST_WORDS = 500_000
#: A punctuation mark after a letter or digit. An apostrophe may belong to the letter that follows.
_MARK = r"([\pL\pN])([!-&(-/:-@\[-`{-~])"


class WordTokens:
    """Token ids of whole texts, for tokenizers that ignore case and in which no token reaches over white space or
    from a letter or digit to a punctuation mark.

    Each distinct word of a batch goes through the tokenizer once.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores already
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a special token's name in a text is ordinary text
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word in sizes, after adding those that are new."""
        if len(self.known) > _MOST_WORDS:
            self._forget()
        new = [w for w in words if w not in self.known]
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.known.update(zip(new, count(len(self.known))))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.sizes = np.r_[self.sizes, sizes]
        self.ids = np.r_[self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())]
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the n + 1 offsets of the texts among them; a null text has none."""
        apart = pc.replace_substring_regex(texts.fill_null("").cast(pa.large_string()), _MARK, r"\1 \2")
        words = pc.ascii_split_whitespace(pc.ascii_lower(apart))  # ascii_lower can't take a slice of a column
        coded = words.flatten().dictionary_encode()
        word = self._numbers(coded.dictionary.to_pylist())[np.array(coded.indices)]
        sizes = self.sizes[word]
        ends = np.r_[0, np.cumsum(sizes)]
        begins = np.cumsum(self.sizes) - self.sizes
        source = np.arange(ends[-1]) + np.repeat(begins[word] - ends[:-1], sizes)
        lengths = np.array(pc.list_value_length(words), dtype=np.int64)
        return self.ids[source], ends[np.r_[0, np.cumsum(lengths)]]


@lru_cache(maxsize=2)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                 end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """(key, piece, start, length, ids_crc32[, token_ids]) of every document, in pieces of at most `capacity` tokens.

    end_id closes each document, so that a null or empty text gives one piece with that token. Only documents above
    the capacity are cut, each piece but the last being full. Rows with a null or repeated key are documents of
    their own. tokenizer is a path that every executor can read.
    """
    given = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    names = ["key", "piece", "start", "length", "ids_crc32", *(["token_ids"] if with_ids else [])]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokens(tokenizer)
        for part in (x for batch in batches for x in slices(batch, "text", 4 << 20)):
            ids, offsets = encode(part.column("text"))
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            offsets = offsets + np.arange(len(offsets))
            pieces = -(-np.diff(offsets) // capacity)
            row = np.repeat(np.arange(len(pieces)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            begin = offsets[row] + piece * capacity
            end = np.minimum(begin + capacity, offsets[row + 1])
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(begin.tolist(), end.tolist())]
            out = [part.column("key").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * capacity, pa.int64()),
                   pa.array(end - begin, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                out.append(pa.ListArray.from_arrays(pa.array(np.r_[begin, offsets[-1]], pa.int32()), pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(out, names=names)

    kind = given.schema["key"].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + (", token_ids array<int>" if with_ids else "")
    return given.mapInArrow(work, schema).withColumnRenamed("key", key)


def plan(counts: np.ndarray, capacity: int) -> pd.DataFrame:
    """Where pieces go, given how many there are of each length: one row for each run of equal pieces.

    The pieces of a length are numbered from 0. Those from `first` up to the next run's go to the sequences from
    `sequence` on, `each` of them side by side from `offset` on.
    """
    left, runs, used = counts.astype(np.int64), [], 0
    numbered = np.zeros(capacity + 1, dtype=np.int64)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free room: first sequence and number of sequences
    free = np.zeros(capacity + 1, dtype=np.int64)  # how many entries rooms has for each room

    def put(length: int, sequence: int, sequences: int, each: int, offset: int) -> None:
        runs.append((length, numbered[length], sequence, each, offset))
        numbered[length] += sequences * each
        left[length] -= sequences * each

    def keep(room: int, sequence: int, sequences: int) -> None:
        if room and sequences:
            rooms[room].append((sequence, sequences))
            free[room] += 1

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            beside = np.flatnonzero(left[third + 1:min(length, capacity - length) + 1])
            other = third + 1 + int(beside[-1]) if len(beside) else 0
            if other == length and left[length] == 1:
                other = third + 1 + int(beside[-2]) if len(beside) > 1 else 0
            n = int(left[length] // 2 if other == length else min(left[length], left[other]) if other else left[length])
            if other == length:
                put(length, used, n, 2, 0)
            else:
                put(length, used, n, 1, 0)
                if other:
                    put(other, used, n, 1, length)
            keep(capacity - length - other, used, n)
            used += n
    for length in range(third, 0, -1):
        while left[length]:
            fits = np.flatnonzero(free[length:])
            if len(fits):
                room = length + int(fits[0])
                sequence, n = rooms[room].pop()
                free[room] -= 1
            else:
                room, sequence, n = capacity, used, -(-int(left[length]) // (capacity // length))
                used += n
            each = min(room // length, int(left[length]))
            filled = min(n, int(left[length]) // each)
            put(length, sequence, filled, each, capacity - room)
            keep(room - each * length, sequence, filled)
            keep(room, sequence + filled, n - filled)
    return pd.DataFrame(runs, columns=["length", "first", "sequence", "each", "offset"], dtype=np.int64)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """pieces with sequence_id and offset: sequences of at most `capacity`, each filled from 0 without gaps.

    pieces needs a column length, from 1 to the capacity. Columns that already have one of the new names are left
    out. The rows are written once, so that each keeps its number.
    """
    spark = pieces.sparkSession
    given = pieces.drop("sequence_id", "offset")
    names = [f"`{c}`" for c in given.columns]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            lengths = np.array(batch.column("length"), dtype=np.int64)
            order = np.argsort(lengths, kind="stable")
            sizes = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), dtype=np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(seen, sizes)
            seen += sizes
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nth)], names=[*batch.schema.names, "number in task"])

    numbered = given.withColumn("task", F.spark_partition_id()).mapInArrow(
        number, given.withColumns({"task": F.lit(0), "number in task": F.lit(0).cast("long")}).schema)
    saved = SavedTables(spark, "packing").save(numbered)
    counts = saved.groupBy("task", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select("task", "length", "before")
    totals = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("n")).collect():  # no more rows than the capacity
        totals[length] = n
    runs = plan(totals, capacity).sort_values(["length", "first"])
    place = np.array(runs["length"]) << 44 | np.array(runs["first"])

    @F.pandas_udf("sequence_id long, offset long")
    def find(length: pd.Series, nth: pd.Series) -> pd.DataFrame:
        run = runs.iloc[np.searchsorted(place, length.to_numpy() << 44 | nth.to_numpy(), side="right") - 1]
        after = nth.to_numpy() - run["first"].to_numpy()
        each = run["each"].to_numpy()
        return pd.DataFrame({"sequence_id": run["sequence"].to_numpy() + after // each,
                             "offset": run["offset"].to_numpy() + after % each * length.to_numpy()})

    found = saved.join(before, ["task", "length"]).withColumn("place", find(F.col("length").cast("long"), F.col("number in task") + F.col("before")))
    return found.select(*names, "place.sequence_id", "place.offset")


def sequences(packed: DataFrame) -> DataFrame:
    """(sequence_id, token_ids) of packed pieces with their ids; a sequence never holds more than the capacity."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["token_ids"])).alias("token_ids"))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens go in sequences of 2048, with a checksum of each piece."""
    tokenizer = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer, with_ids=False))

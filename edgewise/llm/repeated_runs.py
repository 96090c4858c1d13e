"""Removal of word runs that an earlier document already has, by level-wise doubling of window lengths.

A run of `size` words can only repeat if the shorter windows in it repeat. The search starts with
windows of at most eight words and goes to twice the length each time. A window of the next length is
looked up by the smallest hash among the present windows inside it, which thins the list without losing
a match. Only windows whose part was found in another document are extended, until `size` is reached or
no candidate survives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import sharing
from edgewise.llm.textscan import Words, covered, is_in, join_words, sliding_min, slices

_NO_KEY = -(2**63)
_SHORTEST = 8


def doubling_lengths(size: int) -> list[int]:
    """Window lengths of the levels: at most twice the one before, the last is `size`."""
    lengths = [size]
    while lengths[0] > _SHORTEST:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _pieces(rows: pa.Table) -> Iterator[tuple[Words, np.ndarray]]:
    """Words of the slice's texts, a few megabytes at a time, with the row number of each word."""
    row = 0
    for batch in rows.combine_chunks().to_batches():
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            yield words, row + np.repeat(np.arange(part.num_rows), np.diff(words.first))
            row += part.num_rows


def _candidates(words: Words, length: int, longer: int, found: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hash among the `length`-word windows in each `longer`-word window, and which of them count."""
    hashes, _ = words.windows(length)
    _, whole = words.windows(longer)
    least = sliding_min(hashes, longer - length + 1)
    return least, whole if found is None else whole & is_in(least, found)


def drop_repeated_runs(docs: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its words without those in a `size`-word run that a document with a smaller key has.

    Columns: the key, kept (remaining words joined by one space), n_words and n_removed. Words are
    separated by ASCII white space and compared as they are; runs are judged on the texts as given.
    A null or empty text has no words. Documents with the same key do not count as earlier for each
    other, and a document without a key counts as the first of all. Further columns are not read.
    """
    parts, n = sharing.in_slices(docs, key, text)
    lengths = doubling_lengths(size)

    def keys_of(rows: pa.Table) -> np.ndarray:
        return np.array(rows.column("key").fill_null(_NO_KEY), dtype=np.int64)

    def several(values: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Values that rows with different keys have."""
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][:len(values)])
        if not len(first):
            return values
        return values[first][np.minimum.reduceat(owners, first) != np.maximum.reduceat(owners, first)]

    def level(length: int, longer: int | None, before: int | None):
        """Lists the windows of one level that may repeat."""

        def work(slice_id: int, rows: pa.Table, found: np.ndarray | None = None) -> pa.Table:
            keys, values, owners = keys_of(rows), [], []
            for words, row in _pieces(rows):
                keep = None
                if before is not None:
                    _, keep = _candidates(words, before, length, found)
                if longer is None:
                    out, whole = words.windows(length)
                    keep = whole if keep is None else keep
                else:
                    out, whole = _candidates(words, length, longer, None)
                    if keep is not None:  # both halves have to be candidates
                        ahead = np.r_[keep[longer - length:], np.zeros(min(longer - length, len(keep)), dtype=bool)]
                        whole = whole & keep & ahead
                    keep = whole
                out = out[keep]
                new = np.r_[True, out[1:] != out[:-1]][:len(out)] | np.r_[True, np.diff(row[keep]) != 0][:len(out)]
                values.append(out[new])
                owners.append(keys[row[keep][new]])
            values = np.concatenate(values) if values else np.zeros(0, dtype=np.uint64)
            owners = np.concatenate(owners) if owners else np.zeros(0, dtype=np.int64)
            return sharing.listing(slice_id, values, n, several(values, owners) if longer is not None else None)

        return work

    found = None
    for i, length in enumerate(lengths):
        longer = lengths[i + 1] if i + 1 < len(lengths) else None
        work = level(length, longer, lengths[i - 1] if i else None)
        listed = sharing.list_slices(parts, work) if found is None else sharing.with_matches(parts, found, work, sharing.LISTED)
        found = sharing.shared(listed, earlier=longer is None)

    def remove(slice_id: int, rows: pa.Table, earlier: np.ndarray) -> pa.Table:
        rows = rows.take(np.argsort(keys_of(rows), kind="stable"))
        keys = keys_of(rows)
        pieces = list(_pieces(rows))
        hashes = [words.windows(size) for words, _ in pieces]
        values = np.concatenate([h[whole] for h, whole in hashes]) if hashes else np.zeros(0, dtype=np.uint64)
        owners = np.concatenate([keys[row[whole]] for (_, row), (_, whole) in zip(pieces, hashes)]) if hashes else values
        _, first, at = np.unique(values, return_index=True, return_inverse=True)
        again = (owners[first][at] < owners) | is_in(values, earlier)
        kept, n_words, n_removed, done = [], [], [], 0
        for (words, _), (_, whole) in zip(pieces, hashes):
            starts = np.flatnonzero(whole)
            gone = covered(starts[again[done:done + len(starts)]], size, len(words.start))
            done += len(starts)
            kept.append(join_words(words, ~gone))
            total = np.r_[0, np.cumsum(gone)]
            n_words.append(np.diff(words.first))
            n_removed.append(total[words.first[1:]] - total[words.first[:-1]])
        return pa.table({"key": rows.column("key"), "kept": pa.chunked_array(kept, pa.string()),
                         "n_words": np.concatenate(n_words) if n_words else pa.array([], pa.int64()),
                         "n_removed": np.concatenate(n_removed) if n_removed else pa.array([], pa.int64())})

    return sharing.with_matches(parts, found, remove, "key long, kept string, n_words long, n_removed long").withColumnRenamed("key", key)


def document_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without its 13-word runs from earlier documents."""
    out = drop_repeated_runs(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

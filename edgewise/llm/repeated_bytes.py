"""Removal of long repeated byte strings, from longest-previous-factor arrays.

Take the suffixes of all texts in order, each cut at `size` bytes, and those that agree by position. In
a run of suffixes that agree, the previous smaller position of each one is its left neighbour, and none
has a next smaller one. So a suffix has an earlier factor of `size` bytes exactly if it isn't the first of
its run, and any other occurrence exactly if the run has two members.

Listing every suffix would cost many times the text. Each window of `size` bytes is therefore first known
by the smallest hash among the shorter strings in it. Neighbouring windows with the same one form a cell.
Windows of a cell can only repeat if that short string does. Where the whole cell repeats, its windows do
too; only the distinct cells around a repeated short string have their suffixes put in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import sharing
from edgewise.llm.textscan import SpanHash, byte_hash, is_in, slices, sliding_min, text_bytes
from edgewise.operators.saved import SavedTables

_PIECE_BYTES = 1 << 20
_CELLS = "key long, text long, first long, last long, short long, cell long, twice boolean"
_CELL_ROWS = pa.schema([(c, pa.int64()) for c in ("key", "text", "first", "last", "short", "cell")] + [("twice", pa.bool_())])


@dataclass
class Piece:
    """Some whole texts of a slice: bytes, offsets, span hashes, keys and an identity for each text."""

    raw: np.ndarray
    offsets: np.ndarray
    hash: SpanHash
    keys: np.ndarray
    texts: np.ndarray


def _pieces(rows: pa.Table) -> Iterator[Piece]:
    for batch in rows.combine_chunks().to_batches():
        for part in slices(batch, "text", _PIECE_BYTES):
            raw, offsets = text_bytes(part.column("text"))
            spans = byte_hash(raw)
            keys = np.array(part.column("key").fill_null(-(2**63)), dtype=np.int64)
            own = spans(offsets[:-1], offsets[1:]) * np.uint64(3) + keys.view(np.uint64)
            yield Piece(raw, offsets, spans, keys, own.view(np.int64))


def _cells(piece: Piece, size: int, short: int) -> pa.Table:
    """Runs of neighbouring windows with the same smallest hash of a short string.

    first and last are window starts within the text; twice tells that the short string stands in the
    cell more than once, so that the cell's windows may repeat each other.
    """
    at, n = piece.hash.every(short), len(piece.raw) - size + 1
    if n < 1:
        return pa.table({"key": [], "text": [], "first": [], "last": [], "short": [], "cell": [], "twice": []}, schema=_CELL_ROWS)
    width = size - short + 1
    least = sliding_min(at, width)[:n]
    row = np.repeat(np.arange(len(piece.keys)), np.diff(piece.offsets))[:n]
    whole = np.flatnonzero(np.arange(n) + size <= piece.offsets[1:][row])
    new = np.r_[True, (least[whole][1:] != least[whole][:-1]) | (row[whole][1:] != row[whole][:-1])][:len(whole)]
    first, last = whole[new], whole[np.r_[new[1:], True][:len(whole)]]
    value = least[first]

    # Places where a string is the smallest of some window, by string and place.
    pad = np.zeros(width - 1, dtype=np.uint64)
    places = np.flatnonzero(~sliding_min(~np.r_[pad, least, pad], width)[:len(at)] == at)
    known, number = np.unique(at[places], return_inverse=True)
    ranked = np.sort(number * len(piece.raw) + places)
    own = np.searchsorted(known, value) * len(piece.raw)
    count = np.searchsorted(ranked, own + last + width - 1, side="right") - np.searchsorted(ranked, own + first)

    base = piece.offsets[row[first]]
    return pa.table({"key": piece.keys[row[first]], "text": piece.texts[row[first]], "first": first - base, "last": last - base,
                     "short": value.view(np.int64), "cell": piece.hash(first, last + size).view(np.int64), "twice": count > 1}, schema=_CELL_ROWS)


def _at_texts(piece: Piece, marks: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """For each mark of this piece, its row in marks and where its text begins; equal rows share their marks."""
    order = np.argsort(piece.texts, kind="stable")
    text = np.array(marks.column("text"), dtype=np.int64)
    low, high = (np.searchsorted(piece.texts[order], text, side=s) for s in ("left", "right"))
    mark = np.repeat(np.arange(len(text)), high - low)
    nth = np.arange(len(mark)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
    return mark, piece.offsets[order[low[mark] + nth]]


def _suffixes(piece: Piece, marks: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the windows of all cells marked for listing, in text order."""
    marks = marks.filter(marks.column("listed"))
    mark, base = _at_texts(piece, marks)
    first, last = (np.array(marks.column(c), dtype=np.int64)[mark] + base for c in ("first", "last"))
    n = last - first + 1
    start = np.sort(np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum()))
    return start, piece.hash(start, start + size)


def drop_repeated_bytes(docs: DataFrame, size: int = 400, keep_first: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its UTF-8 bytes without those in a string of `size` bytes that stands elsewhere too.

    keep_first removes only later occurrences, in the order of keys and places, so that one copy stays;
    otherwise every copy goes. Occurrences may overlap and may be in the same document, but never cross
    documents. Columns: the key, kept (binary, as a cut may split a character), n_bytes, n_removed and
    n_spans, the number of maximal removed runs. A null text counts as empty. Documents without a key come
    first; the order among documents with the same key is not defined. Further columns are not read.
    """
    tables = SavedTables(docs.sparkSession, "repeated-bytes")
    parts, buckets = sharing.in_slices(docs, key, text)
    short = size // 2

    def list_short(slice_id: int, rows: pa.Table) -> pa.Table:
        cells = pa.concat_tables([_cells(p, size, short) for p in _pieces(rows)] or [_CELL_ROWS.empty_table()])
        found = np.array(cells.column("short"), dtype=np.int64).view(np.uint64)
        values, n = np.unique(found, return_counts=True)
        return sharing.listing(slice_id, values, buckets, np.r_[values[n > 1], found[np.array(cells.column("twice"), dtype=bool)]])

    def list_cells(slice_id: int, rows: pa.Table, known: np.ndarray) -> pa.Table:
        out = [_CELL_ROWS.empty_table()]
        for piece in _pieces(rows):
            cells = _cells(piece, size, short)
            out.append(cells.filter(pa.array(is_in(np.array(cells.column("short"), dtype=np.int64).view(np.uint64), known))))
        out = pa.concat_tables(out)
        return out.add_column(0, "slice", pa.array(np.full(len(out), slice_id)))

    repeated = sharing.shared(sharing.list_slices(parts, list_short))
    cells = tables.save(sharing.with_matches(parts, repeated, list_cells, f"slice long, {_CELLS}"))
    place = F.struct("slice", "key", "text", "first")
    by_cell = cells.groupBy("short", "cell").agg(F.count("*").alias("n"), F.min(place).alias("origin"))
    kinds = by_cell.groupBy("short").agg(F.count("*").alias("kinds"))
    marks = cells.join(by_cell, ["short", "cell"]).join(kinds, "short").select(
        "slice", "text", "first", "last",
        (F.col("origin") != place if keep_first else F.col("n") > 1).alias("whole"),
        ((F.col("origin") == place) & ((F.col("kinds") > 1) | F.col("twice"))).alias("listed"))
    marks = tables.save(marks.where("whole or listed"))

    def list_suffixes(key_: tuple, rows: pa.Table, cells_: pa.Table) -> pa.Table:
        found = np.concatenate([np.zeros(0, dtype=np.uint64), *(_suffixes(p, cells_, size)[1] for p in _pieces(rows))])
        values, n = np.unique(found, return_counts=True)
        return sharing.listing(key_[0].as_py(), values, buckets, None if keep_first else values[n > 1])

    listed = parts.groupBy("slice").cogroup(marks.where("listed").groupBy("slice")).applyInArrow(list_suffixes, sharing.LISTED)
    factors = sharing.shared(listed, earlier=keep_first)
    hints = marks.withColumn("hashes", F.lit(None).cast("binary")).unionByName(factors, allowMissingColumns=True)

    def remove(rows: pa.Table, hint: pa.Table) -> pa.Table:
        known = sharing.unpack(hint.column("hashes"))
        cells_ = hint.filter(hint.column("text").is_valid())
        whole = cells_.filter(cells_.column("whole"))
        rows = rows.sort_by("key")
        seen = np.zeros(0, dtype=np.uint64)
        out = []
        for piece in _pieces(rows):
            start, hashes = _suffixes(piece, cells_, size)
            hit = is_in(hashes, known)
            if keep_first:  # earlier places in this slice
                _, origin = np.unique(hashes, return_index=True)
                later = np.ones(len(hashes), dtype=bool)
                later[origin] = False
                hit |= later | is_in(hashes, seen)
                seen = np.union1d(seen, hashes)
            change = np.zeros(len(piece.raw) + 1, dtype=np.int32)
            mark, base = _at_texts(piece, whole)
            first, last = (np.array(whole.column(c), dtype=np.int64)[mark] + base for c in ("first", "last"))
            np.add.at(change, np.r_[start[hit], first], 1)
            np.add.at(change, np.r_[start[hit], last] + size, -1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone & ~np.r_[False, gone[:-1]]
            edge = piece.offsets[:-1][np.diff(piece.offsets) > 0]
            begins[edge] = gone[edge]
            removed, spans, kept = (np.r_[0, np.cumsum(x)][piece.offsets] for x in (gone, begins, ~gone))
            out.append(pa.table({
                "kept": pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(kept) - 1, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(piece.raw[~gone])]).cast(pa.binary()),
                "n_bytes": np.diff(piece.offsets), "n_removed": np.diff(removed), "n_spans": np.diff(spans)}))
        return pa.concat_tables(out).add_column(0, "key", rows.column("key"))

    return parts.groupBy("slice").cogroup(hints.groupBy("slice")) \
        .applyInArrow(remove, "key long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("key", key)


def document_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document without any 400-byte string that stands anywhere else."""
    out = drop_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet"), keep_first=False)
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Which hashes of one part of a corpus occur in other parts, without sending rows for each of them.

Documents are dealt into slices, ranges of the key with about the same amount of text. Each slice lists
its distinct hashes once, packed in binary runs by hash range, so that a passage that a third of all
documents share costs one entry a slice. Every hash range is then matched on its own, and each slice
gets back those of its hashes that other slices have too.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.llm.textscan import is_in

SLICE_BYTES = 8 << 20
_SLICES_A_BUCKET = 4
_KNOTS = 200
LISTED = "bucket int, slice long, hashes binary, again binary"
MATCHED = "slice long, hashes binary"


def in_slices(docs: DataFrame, key: str = "doc_id", text: str = "text", slice_bytes: int = SLICE_BYTES) -> tuple[DataFrame, int]:
    """(slice, key, text) of every row and the number of hash ranges to match; slices follow the order of the key.

    Bounds come from at most 200 approximate quantiles of the key, with even steps between them.
    Rows without a key go to slice 0.
    """
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = max(1, ceil(total / slice_bytes))
    if n == 1:
        return docs.select(F.lit(0).cast("long").alias("slice"), "key", "text"), 1
    knots = min(n, _KNOTS)
    steps = ceil(n / knots)
    marks = docs.select(F.percentile_approx("key", [i / knots for i in range(knots + 1)], 100 * knots)).first()[0]
    if not marks:
        return docs.select(F.lit(0).cast("long").alias("slice"), "key", "text"), 1
    bounds = F.array(*[F.lit(m).cast("long") for m in marks])
    at = F.least(F.greatest(F.size(F.filter(bounds, lambda m: m <= F.col("key"))), F.lit(1)), F.lit(knots))
    low, high = F.element_at(bounds, at), F.element_at(bounds, at + 1)
    step = F.floor((F.col("key") - low) / F.greatest(high - low, F.lit(1)) * steps)
    place = (at - 1) * steps + F.least(F.greatest(step, F.lit(0)), F.lit(steps - 1))
    return docs.select(F.coalesce(place, F.lit(0)).cast("long").alias("slice"), "key", "text"), ceil(knots * steps / _SLICES_A_BUCKET)


def listing(slice_id: int, hashes: np.ndarray, buckets: int, again: np.ndarray | None = None) -> pa.Table:
    """Rows of LISTED: the slice's hashes cut into even hash ranges.

    again: those hashes that already count as shared within the slice.
    """
    hashes = np.unique(hashes)
    again = np.unique(again) if again is not None else hashes[:0]
    bounds = np.array([(i << 64) // buckets for i in range(1, buckets)], dtype=np.uint64)
    parts, known = np.split(hashes, np.searchsorted(hashes, bounds)), np.split(again, np.searchsorted(again, bounds))
    rows = [(i, h.tobytes(), k.tobytes()) for i, (h, k) in enumerate(zip(parts, known)) if len(h)]
    return pa.table({"bucket": pa.array([r[0] for r in rows], pa.int32()),
                     "slice": pa.array([slice_id] * len(rows), pa.int64()),
                     "hashes": pa.array([r[1] for r in rows], pa.binary()),
                     "again": pa.array([r[2] for r in rows], pa.binary())})


def unpack(column: pa.ChunkedArray) -> np.ndarray:
    """All hashes of a column of packed runs, sorted."""
    runs = [np.frombuffer(x, dtype=np.uint64) for x in column.to_pylist() if x]
    return np.sort(np.concatenate(runs)) if runs else np.zeros(0, dtype=np.uint64)


def shared(listed: DataFrame, earlier: bool = False) -> DataFrame:
    """For each slice, its listed hashes that another slice lists too, or an earlier slice if `earlier`.

    Hashes that some slice listed under `again` count as shared everywhere.
    """

    def match(table: pa.Table) -> pa.Table:
        slices = np.array(table.column("slice"))
        runs = [np.frombuffer(x, dtype=np.uint64) for x in table.column("hashes").to_pylist()]
        order = np.argsort(slices, kind="stable")
        owner = np.repeat(slices[order], [len(runs[i]) for i in order])
        hashes = np.concatenate([runs[i] for i in order])
        by = np.argsort(hashes, kind="stable")  # a hash's slices stay in order
        hashes, owner = hashes[by], owner[by]
        same = np.r_[False, hashes[1:] == hashes[:-1]]
        hit = same if earlier else same | np.r_[same[1:], False]
        known = unpack(table.column("again"))
        if len(known):
            hit = hit | is_in(hashes, known)
        hashes, owner = hashes[hit], owner[hit]
        by = np.argsort(owner, kind="stable")
        ids, first = np.unique(owner[by], return_index=True)
        return pa.table({"slice": pa.array(ids, pa.int64()),
                         "hashes": pa.array([x.tobytes() for x in np.split(hashes[by], first[1:])][:len(ids)], pa.binary())})

    return listed.groupBy("bucket").applyInArrow(match, MATCHED)


def list_slices(slices: DataFrame, lister: Callable[[int, pa.Table], pa.Table], schema: str = LISTED) -> DataFrame:
    """Apply lister(slice id, rows) to every slice."""
    return slices.groupBy("slice").applyInArrow(lambda key, rows: lister(key[0].as_py(), rows), schema)


def with_matches(slices: DataFrame, matches: DataFrame, worker: Callable[[int, pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply worker(slice id, rows, shared hashes) to every slice."""

    def work(key: tuple, rows: pa.Table, found: pa.Table) -> pa.Table:
        return worker(key[0].as_py(), rows, unpack(found.column("hashes")))

    return slices.groupBy("slice").cogroup(matches.groupBy("slice")).applyInArrow(work, schema)

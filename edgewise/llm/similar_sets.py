"""Groups of documents whose word-shingle sets are nearly equal, by vertical partitioning.

All shingles have one global order, that of their hashes. It is cut into fragments: two sets that are
similar enough differ in so few shingles that a third of the fragments is the same in both. Documents with
fewer fragments in common with others have no partner. The rest fall into coarse groups that share a
fragment, and within a group the common shingles of every pair are counted fragment by fragment and summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import sharing
from edgewise.llm.textscan import Words, mix, slices, span_hash
from edgewise.operators.components import connected_components
from edgewise.operators.saved import SavedTables

BLOCK_BYTES = 2 << 20
_FRAGMENT_COLUMNS = 4096
_FEW_FRAGMENTS = 40
_FEW_SHINGLES = 2
#: Fragment keys that one task matches, some 50 bytes of memory for each.
_KEYS_A_BUCKET = 1_000_000


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, sorted within it, and each text's share of them as offsets."""
    words = Words(texts, lower=True)
    counts = np.diff(words.first)
    hashes, whole = words.windows(width)
    rows = np.repeat(np.arange(len(counts)), counts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    hashes = np.r_[hashes[whole], span_hash(words.hash, words.first[short], words.first[short + 1])]
    rows = np.r_[rows[whole], short]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])][:len(hashes)]
    return hashes[new], np.searchsorted(rows[new], np.arange(len(counts) + 1))


class Fragments:
    """Fragments of the shingle order for sets with a similarity of at least `percent`.

    Sets of one size class are cut into more fragments than similar ones can have differences. So they agree
    in a known number of fragments at least, and a set that has fewer in common with anyone has no partner.
    """

    def __init__(self, percent: int, largest: int) -> None:
        bounds = [1]  # sizes from one bound to the next form a class; a partner is in the same or the next class
        while bounds[-1] <= largest:
            bounds.append(max(bounds[-1] + 1, ceil(bounds[-1] * 100 / percent)))
        bounds.append(max(bounds[-1] + 1, ceil(bounds[-1] * 100 / percent)))
        self.bounds = np.array(bounds)
        # With intersection i and union u, 100 i >= percent u leaves at most this share of both sizes as differences.
        self.apart = (2 * (self.bounds[1:] - 1) * (100 - percent)) // (100 + percent)

    def _classes(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Set numbers, differences allowed, and the cut, for each set's own class and for the next one."""
        sizes = np.diff(offsets)
        own = np.searchsorted(self.bounds, sizes, side="right") - 1
        for cls in (own, own + 1):
            use = np.flatnonzero((sizes > 0) & (self.apart[np.minimum(cls, len(self.apart) - 1)] > 0))
            apart = self.apart[cls[use]]
            yield use, apart, *_cut(*_members(hashes, offsets, use), apart + 1 + apart // 2, mix(cls[use].astype(np.uint64)))

    def keys(self, hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The keys of all fragments that aren't empty."""
        return np.concatenate([key[filled > 0] for _, _, _, key, filled in self._classes(hashes, offsets)])

    def groups(self, hashes: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(set number, key) pairs of sets that can have a partner; similar sets have a key in common.

        known: the keys that more than one set has. The fullest fragment that two similar sets share is among
        the fullest of each, one more than they may have differences. Where it has hardly any shingles it
        would tie unrelated sets together; a second, independent cut then takes its place. Sets with many
        fragments have fuller ones to share, so that the few sparse ones they choose can stay as they are.
        """
        rows, out = [], []
        for use, apart, owner, key, filled in self._classes(hashes, offsets):
            hit = sharing.is_in(key, known) | (filled == 0)
            enough = np.bincount(owner, hit, minlength=len(use)) >= 1 + apart // 2
            order = np.lexsort((key, -filled, owner))
            rank = np.empty(len(order), dtype=np.int64)
            rank[order] = np.arange(len(order)) - np.searchsorted(owner, owner)[order]
            chosen = hit & enough[owner] & (rank <= apart[owner])
            few = apart[owner] <= _FEW_FRAGMENTS
            good = chosen & (filled > np.where(few, _FEW_SHINGLES, 0))
            again = np.flatnonzero(chosen & ~good & few)
            second, more, _ = _cut(*_members(hashes, offsets, use[owner[again]]), apart[owner[again]] + 1, key[again], again=True)
            rows += [use[owner[good]], use[owner[again]][second]]
            out += [key[good], more]
        return np.concatenate(rows), np.concatenate(out)


def _members(hashes: np.ndarray, offsets: np.ndarray, use: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the sets in use one after the other, and the place in `use` that each belongs to."""
    n = (offsets[1:] - offsets[:-1])[use]
    return hashes[np.arange(n.sum()) + np.repeat(offsets[use] - (np.cumsum(n) - n), n)], np.repeat(np.arange(len(use)), n)


def _cut(hashes: np.ndarray, member: np.ndarray, parts: np.ndarray, salt: np.ndarray, again: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(member, key, number of shingles) of each fragment, empty ones too; equal fragments have equal keys."""
    first = np.r_[0, np.cumsum(parts)]
    place = mix(hashes ^ salt[member]) if again else hashes
    cell = first[member] + ((place >> np.uint64(32)) * parts[member].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    total, filled = np.zeros(first[-1], dtype=np.uint64), np.bincount(cell, minlength=first[-1])
    np.add.at(total, cell, mix(hashes))
    owner = np.repeat(np.arange(len(parts)), parts)
    number = (np.arange(first[-1]) - first[owner]).astype(np.uint64)
    return owner, mix(total + mix(salt[owner] + number + np.uint64(1))), filled


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id it is tied to) within one block of sets, from the overlap of every pair."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    grams, column, used = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = used > 1
    column, owner = (np.cumsum(common) - 1)[column[common[column]]], owner[common[column]]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for start in range(0, int(common.sum()), _FRAGMENT_COLUMNS):  # partial overlaps, one fragment of the order at a time
        a, b = np.searchsorted(column, [start, start + _FRAGMENT_COLUMNS])
        has = np.zeros((len(sets), _FRAGMENT_COLUMNS), dtype=np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        overlap += has @ has.T
    overlap = overlap.astype(np.int64)
    near = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    label = np.arange(len(sets))
    while True:  # smallest linked position, until nothing changes
        least = np.where(near, label[None, :], len(sets)).min(axis=1)
        least = np.minimum(label, least)
        least = least[least]
        if (least == label).all():
            return ids, ids[label]
        label = least


def similar_sets(docs: DataFrame, percent: int = 90, width: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_shingles, and component_id, the smallest key that links lead to.

    Letters A-Z are lower-cased, words are separated by ASCII white space, and a set holds the distinct
    runs of `width` words; a shorter text is one run. Two sets are linked when their intersection is at
    least `percent` hundredths of their union. A null or blank text has an empty set and stays alone.
    Keys are expected to be unique and not null. Further columns are not read.
    """
    spark = docs.sparkSession
    tables = SavedTables(spark, "similar-sets")
    parts, _ = sharing.in_slices(docs, key, text)

    def each(rows: pa.Table):
        for batch in rows.combine_chunks().to_batches():
            for part in slices(batch, "text"):
                yield np.array(part.column("key")), *shingle_sets(part.column("text"), width)

    def describe(slice_id: int, rows: pa.Table) -> pa.Table:
        out = []
        for keys, hashes, offsets in each(rows):
            sums = [np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(s)))] for s in (1, 2)]
            a, b = (s[offsets[1:]] - s[offsets[:-1]] for s in sums)
            out.append(pa.table({"slice": np.full(len(keys), slice_id), "key": keys, "n": np.diff(offsets), "a": a.view(np.int64), "b": b.view(np.int64)}))
        return pa.concat_tables(out)

    sets = tables.save(sharing.list_slices(parts, describe, "slice long, key long, n long, a long, b long"))
    firsts = sets.where("n > 0").groupBy("n", "a", "b").agg(F.min("key").alias("same"))
    sets = tables.save(sets.join(firsts, ["n", "a", "b"], "left").select("slice", "key", "n", F.coalesce("same", "key").alias("same")))
    largest, shingles, n_sets = sets.agg(F.max("n"), F.sum("n"), F.count("*")).first()
    fragments = Fragments(percent, largest or 0)
    listed = 6 * (100 - percent) * (shingles or 0) // (100 + percent) + 2 * n_sets  # keys of both classes of every set
    buckets = ceil(listed / _KEYS_A_BUCKET) + 1
    copies = sets.where("key <> same").select("slice", F.col("key").alias("skip"), F.lit(None).cast("binary").alias("hashes"))

    def distinct(rows: pa.Table, copied: pa.Table):
        """Sets of the slice without those that equal an earlier one."""
        skip = np.sort(np.array(copied.column("skip").drop_null(), dtype=np.int64))
        for keys, hashes, offsets in each(rows):
            fresh, sizes = ~np.isin(keys, skip), np.diff(offsets)
            yield keys[fresh], hashes[np.repeat(fresh, sizes)], np.r_[0, np.cumsum(sizes[fresh])]

    def list_keys(key_: tuple, rows: pa.Table, copied: pa.Table) -> pa.Table:
        found = np.concatenate([np.zeros(0, dtype=np.uint64), *(fragments.keys(hashes, offsets) for _, hashes, offsets in distinct(rows, copied))])
        values, n = np.unique(found, return_counts=True)
        return sharing.listing(key_[0].as_py(), values, buckets, values[n > 1])

    common = sharing.shared(parts.groupBy("slice").cogroup(copies.groupBy("slice")).applyInArrow(list_keys, sharing.LISTED))
    hints = copies.union(common.select("slice", F.lit(None).cast("long"), "hashes"))

    def candidates(key_: tuple, rows: pa.Table, hint: pa.Table) -> pa.Table:
        known = sharing.unpack(hint.column("hashes"))
        out = {"key": [], "keys": [], "grams": []}
        for keys, hashes, offsets in distinct(rows, hint):
            row, found = fragments.groups(hashes, offsets, known)
            order = np.argsort(row, kind="stable")
            row, found = row[order], found[order]
            ids, first = np.unique(row, return_index=True)
            for i, k in zip(ids, np.split(found, first[1:])):
                out["key"].append(keys[i])
                out["keys"].append(np.unique(k).view(np.int64))
                out["grams"].append(hashes[offsets[i]:offsets[i + 1]].tobytes())
        return pa.table({"key": pa.array(out["key"], pa.int64()), "keys": pa.array(out["keys"], pa.list_(pa.int64())), "grams": pa.array(out["grams"], pa.binary())})

    near = tables.save(parts.groupBy("slice").cogroup(hints.groupBy("slice")).applyInArrow(candidates, "key long, keys array<long>, grams binary"))
    groups = connected_components(_gathered(tables.save(_links(near, percent))), "a", "b")
    return sets.join(groups.withColumnRenamed("id", "same"), "same", "left") \
        .select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "same").alias("component_id"))


def _gathered(links: DataFrame) -> DataFrame:
    """Links that join up the same members as the given (a, b), with hardly more than one for each member.

    Every a keeps the smallest b that it is tied to, and its other ends are tied to that one instead. The
    members of a large group have the same few ends, so that these ties fall together.
    """
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    ends = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").union(ends).distinct()


def _links(near: DataFrame, percent: int) -> DataFrame:
    """(a, b): ties that join up all similar sets, at most two for each set and block it is compared with.

    Sets that share fragment keys, directly or through others, form a coarse group. A group is cut into
    blocks of bounded size, and every pair of blocks is compared in a task of its own.
    """
    member = near.select("key", F.explode("keys").alias("k"))
    leader = member.groupBy("k").agg(F.min("key").alias("leader"), F.count("*").alias("n")).where("n > 1")
    coarse = connected_components(_gathered(member.join(leader, "k").select(F.col("key").alias("a"), F.col("leader").alias("b"))), "a", "b")
    sized = near.join(coarse.withColumnRenamed("id", "key"), "key").select("key", "grams", "component", F.length("grams").alias("size"))
    totals = sized.groupBy("component").agg(F.ceil(F.sum("size") / BLOCK_BYTES).alias("wide"), F.ceil(F.count("*") / 256).alias("long")) \
        .select("component", F.greatest("wide", "long").cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    placed = sized.join(totals, "component").withColumn("block", block) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "key", "grams")

    def compare(rows: pa.Table) -> pa.Table:
        ids = np.array(rows.column("key"))
        order = np.argsort(ids)
        grams = rows.column("grams").to_pylist()
        a, b = _linked(ids[order], [np.frombuffer(grams[i], dtype=np.uint64) for i in order], percent)
        tied = a != b
        return pa.table({"a": a[tied], "b": b[tied]})

    return placed.groupBy("component", "low", "high").applyInArrow(compare, "a long, b long").distinct()


def document_similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document at 90 % common three-word shingles."""
    return similar_sets(spark.read.parquet(f"{data_dir}/documents.parquet"))

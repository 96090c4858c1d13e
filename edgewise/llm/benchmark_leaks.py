"""Benchmark items that stand in documents, word for word or with some words changed, added or missing.

A leaked item keeps some short run of its words unchanged, since its few edits can't break every run.
Such runs place item-sized windows in the documents. The CGK random walk embeds a window and its item
into sequences whose Hamming distance follows their edit distance: both are copied out word by word, and
random bits that depend on the word decide when to step on. The walk goes from the shared run to both
ends, so that words added or missing on one side don't shift the other. Bit sampling compares some places of these
sequences, in many independent repetitions; windows that agree once are verified by their exact word
edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.textscan import Words, is_in, mix, slices

ITEMS_PER_PASS = 20_000
_REPETITIONS = 24
_SAMPLED = 2


def _walk(words: np.ndarray, lengths: np.ndarray, steps: int) -> Iterator[np.ndarray]:
    """One embedded place after the other, for each repetition and row of words; a row that is used up gives 0."""
    at, rows = np.zeros((_REPETITIONS, len(words)), dtype=np.int64), np.arange(len(words))
    seeds = np.arange(_REPETITIONS, dtype=np.uint64)[:, None] * np.uint64(100_003)
    for step in range(steps):
        out = np.where(at < lengths, words[rows, np.minimum(at, words.shape[1] - 1)], np.uint64(0))
        yield out
        at += (mix(out ^ (seeds + np.uint64(step))) & np.uint64(1)).astype(np.int64)


def _alike(windows: np.ndarray, items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether the embedded rows agree at all sampled places of some repetition; offsets: where the shared runs begin."""
    length, step = items.shape[1], np.arange(items.shape[1])
    random = np.random.Generator(np.random.PCG64(length))
    sampled = np.array([random.choice(length, min(_SAMPLED, length), replace=False) for _ in range(_REPETITIONS)])
    far = sampled[:, :, None] - offsets  # from 0 on: steps ahead; below: steps back
    same = np.ones((_REPETITIONS, len(items)), dtype=bool)
    for far, at, lengths in ((far, offsets[:, None] + step, length - offsets), (-far - 1, offsets[:, None] - 1 - step, offsets)):
        at = np.clip(at, 0, length - 1)
        pairs = zip(*(_walk(np.take_along_axis(x, at, 1), lengths, int(far.max()) + 1) for x in (windows, items)))
        for place, (a, b) in enumerate(pairs):
            same &= (a == b) | (far != place).all(axis=1)
    return same.any(axis=0)


def _edits(texts: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Smallest word edit distance between each item and any part of its text."""
    place = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(items), len(place)), dtype=np.int64)
    for i in range(items.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (texts != items[:, i:i + 1]))
        row = np.minimum.accumulate(new - place, axis=1) + place
    return row.min(axis=1)


class Items:
    """A block of benchmark items, ready to be looked up."""

    def __init__(self, ids: list[int], texts: list[str], changed: float, min_words: int) -> None:
        words = Words(pa.array(texts, pa.string()), lower=True)
        self.ids = np.array(ids, dtype=np.int64)
        self.words = [words.hash[a:b] for a, b in zip(words.first, words.first[1:])]
        self.edits = np.array([int(len(w) * changed) for w in self.words], dtype=np.int64)
        self.runs: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        by_run: dict[int, list[int]] = {}
        for i, (w, e) in enumerate(zip(self.words, self.edits)):
            if len(w) >= min_words:
                by_run.setdefault(-(-(len(w) - int(e)) // (int(e) + 1)), []).append(i)
        for run, members in by_run.items():
            grams = [words.windows(run)[0][words.first[i]:words.first[i + 1] - run + 1] for i in members]
            hashes, item = np.concatenate(grams), np.repeat(members, [len(g) for g in grams])
            order = np.argsort(hashes, kind="stable")
            self.runs[run] = hashes[order], item[order], np.concatenate([np.arange(len(g)) for g in grams])[order]

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(text number, item number, first word, edits) of every window that holds an item."""
        found = [np.zeros((0, 4), dtype=np.int64)]
        text_of = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        for run, (hashes, item, offset) in self.runs.items():
            here, whole = words.windows(run)
            hit = np.flatnonzero(whole & is_in(here, hashes))
            low, high = (np.searchsorted(hashes, here[hit], side=s) for s in ("left", "right"))
            n = high - low
            entry = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
            at = np.repeat(hit, n)
            found.append(np.stack([text_of[at], item[entry], at - offset[entry], offset[entry]], axis=1))
        places = np.unique(np.concatenate(found), axis=0)
        places = places[np.r_[True, (places[1:, :3] != places[:-1, :3]).any(axis=1)][:len(places)]]
        out = []
        for item in np.unique(places[:, 1]):
            here, target, extra = places[places[:, 1] == item], self.words[item], int(self.edits[item])
            for block in np.array_split(here, len(here) // 4096 + 1):
                at = block[:, 2:3] + np.arange(-extra, len(target) + extra)
                inside = (at >= words.first[block[:, 0]][:, None]) & (at < words.first[block[:, 0] + 1][:, None])
                near = np.where(inside, words.hash[np.clip(at, 0, len(words.hash) - 1)], np.uint64(1))
                items = np.broadcast_to(target, (len(block), len(target)))
                alike = np.flatnonzero(_alike(near[:, extra:extra + len(target)], items, block[:, 3]))
                edits = _edits(near[alike], items[alike])
                good = edits <= extra
                out.append(np.column_stack([block[alike][good][:, :3], edits[good]]))
        out = np.concatenate(out) if out else np.zeros((0, 4), dtype=np.int64)
        return out[:, 0], self.ids[out[:, 1]], np.maximum(out[:, 2] - words.first[out[:, 0]], 0), out[:, 3]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, changed: float = 0.2, min_words: int = 8, key: str = "doc_id", text: str = "text",
                    item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, edits, at_word) for each document and benchmark item that it holds.

    An item is found when at most the share `changed` of its words is edited; edits and at_word, the word
    number where it begins, are those of its best place. A-Z count as lower case and words are separated
    by ASCII white space. Items of fewer than min_words words say too little to count as leaked; null
    texts hold nothing. The items are read in blocks of bounded size, each compared with all documents.
    """
    rows = benchmark.select(F.col(item).cast("long"), F.col(item_text)).where(F.col(item_text).isNotNull()).toLocalIterator()
    texts, out = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")), None
    while block := list(islice(rows, ITEMS_PER_PASS)) or ([] if out is not None else [(None, "")]):
        items = Items([r[0] or 0 for r in block], [r[1] for r in block], changed, min_words)

        def work(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    row, ids, at, edits = items.find(Words(part.column("text"), lower=True))
                    yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(row)), pa.array(ids), pa.array(edits), pa.array(at)], names=["key", "item", "edits", "at_word"])

        found = texts.mapInArrow(work, "key long, item long, edits long, at_word long")
        out = found if out is None else out.union(found)
    best = out.groupBy("key", "item").agg(F.min(F.struct("edits", "at_word")).alias("best"))
    return best.select(F.col("key").alias(key), F.col("item").alias(item), "best.edits", "best.at_word")


def document_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items stand in which documents, with up to a fifth of their words edited."""
    return benchmark_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))

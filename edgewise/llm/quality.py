"""Quality classifier by co-training on two views of a document.

One classifier sees only the words of the text, the other only the page's metadata: language, source,
length and layout. Both start from labelled rows. In each round either one labels the unlabelled rows it
is surest of, and those become training rows of the other. In the end each view's score is calibrated on
labelled rows that were held back, and both calibrated views are combined to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.textscan import Words, byte_hash, is_in, mix, slices, text_bytes

#: Most rows that are fitted on: labelled ones, and unlabelled ones for the exchange of labels.
LABELLED_ROWS = 4_000
UNLABELLED_ROWS = 2_000
_ROUNDS = 3
_SHARE_TAUGHT = 0.1
_MOST_WORDS = 300
_LEAST_ROWS = 5
_STEM_BYTES = 5
_HASHED = 8  # columns for each of language and source

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_SEPARATORS = _PUNCTUATION.copy()
_SEPARATORS[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_KINDS = np.zeros((256, 6), dtype=np.float32)
_KINDS[0x41:0x5B, 0] = _KINDS[0x30:0x3A, 1] = _KINDS[_PUNCTUATION, 2] = _KINDS[_SEPARATORS & ~_PUNCTUATION, 3] = _KINDS[0x0A, 4] = _KINDS[0x80:, 5] = 1


def word_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every word and of every word's first letters, and two numbers a row on repetition.

    Letters A-Z are lower-cased and punctuation separates words. The numbers are the share of words that
    repeat the word before, and the same for the word two places back.
    """
    words = Words(texts, lower=True, separators=_SEPARATORS)
    rows = np.repeat(np.arange(len(texts)), np.diff(words.first))
    stems = byte_hash(words.raw)(words.start, np.minimum(words.start + _STEM_BYTES, words.end))
    n, repeats = np.maximum(np.diff(words.first), 1), []
    for back in (1, 2):
        same = (words.hash[back:] == words.hash[:-back]) & (rows[back:] == rows[:-back])
        repeats.append(np.bincount(rows[back:][same], minlength=len(texts)) / n)
    return np.r_[rows, rows], np.r_[words.hash, mix(stems + np.uint64(1))], np.stack(repeats, axis=1)


def _distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.r_[True, (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])][:len(rows)]
    return rows[new], values[new]


def page_view(texts: pa.Array, language: pa.Array, source: pa.Array) -> np.ndarray:
    """One row of numbers a page: shares of kinds of bytes, length, and hashed language and source."""
    raw, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = []
    for kind in range(_KINDS.shape[1]):
        sums = np.r_[0, np.cumsum(_KINDS[:, kind].astype(np.uint8)[raw], dtype=np.int64)]
        shares.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
    shares = np.stack(shares, axis=1)
    out = [shares, np.log(shares + 1e-3), np.log(size)[:, None]]
    for names in (language, source):
        column = np.array([sum(n.encode()) % _HASHED if n else 0 for n in names.cast(pa.string()).to_pylist()], dtype=np.int64)
        out.append(np.eye(_HASHED)[column.reshape(-1)])
    return np.concatenate(out, axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> np.ndarray:
    """Weights of a logistic regression, the last one for the constant, by accelerated gradient steps."""
    x = np.c_[x, np.ones(len(x))]
    pace = 4 / max(np.linalg.norm(x.T @ x / len(x), 2), 1e-9)
    w = look = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ look, -30, 30))) - y) / len(x)
        slope[:-1] += penalty * look[:-1]
        new = look - pace * slope / (1 + pace * penalty)
        look, w = new + step / (step + 3) * (new - w), new
    return w


@dataclass
class WordModel:
    """Weights of the words and stems that mark bad pages, and of repetition.

    Words that mark good pages are left out: a short text would lack them and look bad for it.
    """

    known: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(rows: np.ndarray, hashes: np.ndarray, repeats: np.ndarray, good: np.ndarray) -> WordModel:
        """good: class of each row, NaN for rows that are not used. A row has each hash once."""
        used = ~np.isnan(good)
        kept = used[rows]
        known, column = np.unique(hashes[kept], return_inverse=True)
        n = np.array([(good == c).sum() for c in (0, 1)]) + 1.0
        have = np.array([np.bincount(column[good[rows[kept]] == c], minlength=len(known)) for c in (0, 1)])
        share = have.sum(axis=0) / n.sum()
        bad = (have[0] / n[0] - have[1] / n[1]) / np.sqrt(share * (1 - share) * (1 / n[0] + 1 / n[1]) + 1e-9)
        chosen = np.argsort(-bad, kind="stable")[:_MOST_WORDS]
        known = np.sort(known[chosen[bad[chosen] > 4]])
        model = WordModel(known, np.zeros(len(known) + repeats.shape[1] + 1))
        model.weights = _logistic(model.table(rows, hashes, repeats)[used], good[used], 1e-4)
        return model

    def table(self, rows: np.ndarray, hashes: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        out = np.zeros((len(repeats), len(self.known)), dtype=np.float32)
        hit = is_in(hashes, self.known)
        out[rows[hit], np.searchsorted(self.known, hashes[hit])] = 1
        return np.c_[out, np.minimum(repeats * 10, 3)]

    def score(self, rows: np.ndarray, hashes: np.ndarray, repeats: np.ndarray) -> np.ndarray:
        hit = is_in(hashes, self.known)
        row, at = _distinct(rows[hit], np.searchsorted(self.known, hashes[hit]))
        k = len(self.known)
        return np.bincount(row, self.weights[at], len(repeats)) + np.minimum(repeats * 10, 3) @ self.weights[k:-1] + self.weights[-1]


@dataclass
class PageModel:
    """Weights of the standardized page numbers."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @staticmethod
    def fit(pages: np.ndarray, good: np.ndarray) -> PageModel:
        used = ~np.isnan(good)
        mean, spread = pages[used].mean(axis=0), pages[used].std(axis=0) + 1e-6
        return PageModel(mean, spread, _logistic((pages[used] - mean) / spread, good[used], 1e-4))

    def score(self, pages: np.ndarray) -> np.ndarray:
        return np.clip((pages - self.mean) / self.spread, -10, 10) @ self.weights[:-1] + self.weights[-1]


@dataclass
class QualityModel:
    """Both views' classifiers, slope and offset of each one's calibration, and the weights that combine them."""

    words: WordModel
    pages: PageModel
    slopes: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray

    @staticmethod
    def joint(views: np.ndarray) -> np.ndarray:
        """Both log odds and the lower one, as either view alone may know that a page is bad."""
        return np.clip(np.c_[views, views.min(axis=1)], -8, 8)

    def score(self, texts: pa.Array, language: pa.Array, source: pa.Array) -> np.ndarray:
        """Probability that a page is good."""
        views = np.stack([self.words.score(*word_view(texts)), self.pages.score(page_view(texts, language, source))], axis=1)
        odds = self.joint(views * self.slopes + self.offsets) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-odds))


def co_train(rows: pa.Table) -> QualityModel:
    """Fit on rows with text, lang, source and good (1, 0, or null where unlabelled)."""
    given = np.array([np.nan if g is None else g for g in rows.column("good").to_pylist()], dtype=float)
    views, begin = [], 0
    for batch in rows.combine_chunks().to_batches():
        for part in slices(batch, "text"):  # a text's words take many times its own memory
            row, hashes, repeats = word_view(part.column("text"))
            row, hashes = _distinct(row, hashes)
            views.append((row + begin, hashes, repeats, page_view(*(part.column(c) for c in ("text", "lang", "source")))))
            begin += part.num_rows
    if not views:
        raise ValueError("co-training needs labelled rows of both classes")
    row, hashes, repeats, pages = map(np.concatenate, zip(*views))
    del views
    known, n = np.unique(hashes, return_counts=True)
    often = is_in(hashes, known[n >= _LEAST_ROWS])  # most words are too rare to tell anything
    row, hashes = row[often], hashes[often]
    labelled = np.flatnonzero(~np.isnan(given))
    if len(np.unique(given[labelled])) < 2:
        raise ValueError("co-training needs labelled rows of both classes")
    held = labelled[::5]  # for calibration only
    for_words = given.copy()
    for_words[held] = np.nan
    for_pages, waiting = for_words.copy(), np.isnan(given)
    for turn in range(_ROUNDS + 1):
        words, page = WordModel.fit(row, hashes, repeats, for_words), PageModel.fit(pages, for_pages)
        scores = words.score(row, hashes, repeats), page.score(pages)
        if turn == _ROUNDS or not waiting.any():
            break
        for score, other in ((scores[0], for_pages), (scores[1], for_words)):
            free = np.flatnonzero(waiting & np.isnan(other))
            sure = free[np.argsort(-np.abs(score[free]), kind="stable")[:int(len(free) * _SHARE_TAUGHT)]]
            sure = sure[np.abs(score[sure]) > 3]
            other[sure] = score[sure] > 0
    fits = np.array([_logistic(np.clip(v[held], -30, 30)[:, None] / 10, given[held], 1e-3) for v in scores])
    slopes, offsets = fits[:, 0] / 10, fits[:, 1]
    joint = QualityModel.joint(np.stack(scores, axis=1)[held] * slopes + offsets)
    return QualityModel(words, page, slopes, offsets, _logistic(joint, given[held], 1e-3))


def training_rows(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """At most LABELLED_ROWS labelled and UNLABELLED_ROWS other documents, chosen by a hash of their key.

    A page is good if its quality is 1 and it isn't toxic; a missing toxic mark counts as not toxic, and
    labels without a quality are left out.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    known = labels.where("quality is not null").groupBy(F.col(key).alias("id")).agg(F.min(good.cast("int")).alias("good"))
    ids = docs.select(F.col(key).alias("id")).join(known, "id", "left")
    order = F.xxhash64("id", F.lit(1))
    chosen = ids.where("good is not null").orderBy(order, "id").limit(LABELLED_ROWS).union(ids.where("good is null").orderBy(order, "id").limit(UNLABELLED_ROWS))
    return docs.select(F.col(key).alias("id"), "text", "lang", "source").join(F.broadcast(chosen), "id").orderBy("id")


def fitted(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> QualityModel:
    """The model of these documents and labels."""
    return co_train(training_rows(docs, labels, key).toArrow())


def accepted_pages(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of docs that are accepted, each judged on its own, whatever its key."""
    model = fitted(docs, labels, key)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(model.score(*(part.column(c) for c in ("text", "lang", "source"))) >= 0.5))

    return docs.mapInArrow(work, docs.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document: the key, score (probability that it is good) and accepted (0.5 or more).

    docs needs text, lang and source; nulls in them count as empty, and further columns are not read.
    """
    model = fitted(docs, labels, key)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                score = model.score(*(part.column(c) for c in ("text", "lang", "source")))
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(score), pa.array(score >= 0.5)], names=["key", "score", "accepted"])

    given = docs.select(F.col(key).cast("long").alias("key"), "text", "lang", "source")
    return given.mapInArrow(work, "key long, score double, accepted boolean").withColumnRenamed("key", key)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, fitted on the labels table."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))

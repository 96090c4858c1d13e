"""Fill-in-the-middle transformation of texts, with cuts at word boundaries found by a learned index.

A text of n words has n + 1 boundaries, and a cut is asked for by the rank of its boundary. The offsets of all
boundaries grow almost evenly with their rank, so a few line segments predict each of them within a fixed error.
One signed byte a boundary stores what the prediction is off by, which makes every looked-up cut exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm.textscan import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Largest error of a segment in bytes; rounding may add one, and a signed byte holds up to 127.
_ERROR = 126
_SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], dtype=np.uint8)


class RankIndex:
    """Increasing offsets by rank: segments (first rank, its offset, slope) and one residual byte a rank."""

    def __init__(self, offsets: np.ndarray) -> None:
        ranks, slopes, at = [], [], 0
        while at < len(offsets):
            size, slope = self._segment(offsets, at)
            ranks.append(at)
            slopes.append(slope)
            at += size
        self.rank, self.slope = np.array(ranks), np.array(slopes)
        self.offset = offsets[self.rank]
        self.residual = (offsets - self._predict(np.arange(len(offsets)))).astype(np.int8)

    @staticmethod
    def _segment(offsets: np.ndarray, at: int) -> tuple[int, float]:
        """Number of ranks from `at` on that one line through its offset predicts well enough, and the slope."""
        size, low, high, step = 1, -np.inf, np.inf, 256
        while at + size < len(offsets):
            rise = offsets[at + size:at + size + step] - offsets[at]
            run = np.arange(size, size + len(rise))
            lows = np.maximum(np.maximum.accumulate((rise - _ERROR) / run), low)
            highs = np.minimum(np.minimum.accumulate((rise + _ERROR) / run), high)
            fit = len(rise) if lows[-1] <= highs[-1] else int(np.argmax(lows > highs))
            if fit:
                low, high = lows[fit - 1], highs[fit - 1]
            size += fit
            if fit < len(rise):
                break
            step *= 2
        return size, 0.0 if size == 1 else (low + high) / 2

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.rank, ranks, side="right") - 1
        return self.offset[at] + np.floor(self.slope[at] * (ranks - self.rank[at])).astype(np.int64)

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offset at each rank."""
        return self._predict(ranks) + self.residual[ranks]


def boundaries(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries of all words in texts that follow each other, and the rank of each text's first one.

    A word takes along the white space before it; white space at the end of a text is one more word.
    """
    solid = np.r_[~np.isin(raw, _SPACES), False]
    ends = solid[:-1] & ~solid[1:]
    ends[offsets[1:][np.diff(offsets) > 0] - 1] = True
    found = np.r_[0, np.flatnonzero(ends) + 1]
    return found, np.searchsorted(found, offsets)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on nothing but the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, plain_percent: int = 50,
                   suffix_first_percent: int = 80) -> DataFrame:
    """(key, n, form, prefix_chars, middle_chars, output) of every row.

    The text is cut at two boundaries drawn from the seed and the key, with equal chance for each of the n + 1.
    form: 'plain' leaves the text as it is, 'psm' gives prefix, suffix, middle, and 'spm' suffix, prefix, middle,
    each after its mark. Texts that are empty or hold a mark stay plain, and a null text counts as empty. Rows with
    equal keys are cut at the same ranks, as are all rows without a key. Other columns of docs are left out.
    """
    draws, body = _draws(F.col(f"`{key}`"), seed), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    marked = F.greatest(*[F.contains(body, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    form = F.when((body == "") | marked | (draws[2] % 100 >= 100 - plain_percent), "plain") \
        .when(draws[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    given = docs.select(F.col(f"`{key}`").alias("key"), body.alias("text"), form.alias("form"), draws[0].alias("a"), draws[1].alias("b"))
    names = ["key", "n", "form", "prefix_chars", "middle_chars", "output"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p, s, m = (x.encode() for x in (PREFIX, SUFFIX, MIDDLE))
        for part in (x for batch in batches for x in slices(batch, "text")):
            raw, offsets = text_bytes(part.column("text"))
            found, first = boundaries(raw, offsets)
            index, n = RankIndex(found), np.diff(first)
            cuts = [first[:-1] + np.array(part.column(c)) % (n + 1) for c in ("a", "b")]
            low, high = index(np.minimum(*cuts)), index(np.maximum(*cuts))
            chars = np.r_[0, np.cumsum((raw & 0xC0) != 0x80)]
            forms, out, data = part.column("form").to_pylist(), [], raw.tobytes()
            for kind, begin, x, y, end in zip(forms, offsets[:-1].tolist(), low.tolist(), high.tolist(), offsets[1:].tolist()):
                if kind == "plain":
                    out.append(data[begin:end])
                elif kind == "psm":
                    out.append(b"".join((p, data[begin:x], s, data[y:end], m, data[x:y])))
                else:
                    out.append(b"".join((s, data[y:end], p, data[begin:x], m, data[x:y])))
            plain = np.array([x == "plain" for x in forms], dtype=bool)
            yield pa.RecordBatch.from_arrays([
                part.column("key"), pa.array(n, pa.int64()), part.column("form"), pa.array(chars[low] - chars[offsets[:-1]], pa.int64(), mask=plain),
                pa.array(chars[high] - chars[low], pa.int64(), mask=plain), pa.array(out, pa.binary()).cast(pa.string())], names=names)

    kind = given.schema["key"].dataType.simpleString()
    return given.mapInArrow(work, f"key {kind}, n long, form string, prefix_chars long, middle_chars long, output string") \
        .withColumnRenamed("key", key)


def restored(output: Column, form: Column) -> Column:
    """The text that fill_in_middle made an output of."""
    parts = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))), -1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2])).otherwise(F.concat(parts[2], parts[3], parts[1]))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text rebuilt from that."""
    out = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

"""Exact deduplication with counting quotient filters.

Every partition sums its documents up in a counting quotient filter: a fingerprint's high bits, the
quotient, name a slot, and the slot holds the sorted remainders with their counts. Filters of different
partitions merge without loss, as the sorted remainders of a slot are merged and equal ones add up. Only
texts whose fingerprint was counted more than once are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SLOT_ROWS = 1 << 18
_SLOTS = "quotient long, remainders binary, counts binary"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def quotient_filter(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> pa.Table:
    """The occupied slots of a filter over the fingerprints; `bits` is the width of the quotient."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]][:len(fingerprints)])
    totals = np.add.reduceat(counts, first) if len(first) else counts
    fingerprints = fingerprints[first]
    width = np.uint64(64 - bits)
    slots, start = np.unique(fingerprints >> width, return_index=True)
    remainders = np.split(fingerprints & np.uint64((1 << (64 - bits)) - 1), start[1:])
    return pa.table({"quotient": pa.array(slots.astype(np.int64)),
                     "remainders": pa.array([r.tobytes() for r in remainders[:len(slots)]], pa.binary()),
                     "counts": pa.array([c.tobytes() for c in np.split(totals, start[1:])[:len(slots)]], pa.binary())})


def repeated_fingerprints(docs: DataFrame, column: str) -> DataFrame:
    """(fingerprint) for each 64-bit value of the column that stands in more than one row."""
    bits = max(6, (docs.count() // _SLOT_ROWS).bit_length())

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [np.array(b.column(0), dtype=np.int64).view(np.uint64) for b in batches if b.num_rows]
        if values:
            values = np.concatenate(values)
            yield from quotient_filter(values, np.ones(len(values), dtype=np.int64), bits).to_batches()

    def merge(key: tuple, slots: pa.Table) -> pa.Table:
        remainders, counts = (np.concatenate([np.frombuffer(x, dtype=t) for x in slots.column(c).to_pylist()])
                              for c, t in (("remainders", np.uint64), ("counts", np.int64)))
        merged = quotient_filter(remainders, counts, 1)
        quotient = np.uint64(key[0].as_py() << (64 - bits))
        values, totals = (np.concatenate([np.frombuffer(x, dtype=t) for x in merged.column(c).to_pylist()])
                          for c, t in (("remainders", np.uint64), ("counts", np.int64)))
        return pa.table({"fingerprint": (values[totals > 1] | quotient).view(np.int64)})

    return docs.select(column).mapInArrow(build, _SLOTS).groupBy("quotient").applyInArrow(merge, "fingerprint long")


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, keep_id, group_size, kept and text_sha256.

    Texts are equal when they are the same after lower-casing A-Z only; a null counts as empty. Of equal
    texts the row with the largest key stays. text_sha256 is the digest of the lower-cased text. Keys are
    expected to be unique. Further columns are not read.
    """
    texts = docs.select(F.col(key).alias("key"), F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER).alias("same"))
    texts = texts.withColumn("fingerprint", F.xxhash64("same"))
    again = repeated_fingerprints(texts, "fingerprint")
    verified = texts.join(again, "fingerprint", "left_semi").groupBy("fingerprint", "same").agg(F.max("key").alias("keep"), F.count("*").alias("n")) \
        .where("n > 1").select("fingerprint", F.sha2("same", 256).alias("sha"), "keep", "n")
    return texts.select("key", "fingerprint", F.sha2("same", 256).alias("sha")).join(verified, ["fingerprint", "sha"], "left").select(
        F.col("key").alias(key), F.coalesce("keep", "key").alias("keep_id"), F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (F.coalesce("keep", "key") == F.col("key")).alias("kept"), F.col("sha").alias("text_sha256"))


def document_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text up to the case of A-Z, and which of them stays."""
    return exact_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Corpus preparation from raw documents to token ids.

Each stage takes (spark, docs, data_dir) and returns the documents that go on; its result is written as
Parquet before the next stage reads it. All stages but the last keep the columns of the documents table.
The first stage adds a unique row number that follows doc_id, and the others go by it until the leaks are
out, so that documents with a null or repeated doc_id are each judged on their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.llm import benchmark_leaks, byte_bpe, quality, repeated_lines, similar_sets
from edgewise.operators.saved import SavedTables


ROW = "row_number"


def numbered(docs: DataFrame) -> DataFrame:
    """docs with numbers from 0 without gaps, in the order of doc_id."""
    spark, own = docs.sparkSession, F.monotonically_increasing_id()
    saved = SavedTables(spark, "numbered").save(docs.orderBy("doc_id", F.xxhash64("text")).withColumn(ROW, own))
    part, begins, total = F.shiftright(ROW, 33), [], 0
    for p, n in sorted(map(tuple, saved.groupBy(part).count().collect())):
        begins.append((p, total - (p << 33)))
        total += n
    begin = spark.createDataFrame(begins, "part long, begin long")
    return saved.join(F.broadcast(begin), part == F.col("part")).withColumn(ROW, F.col(ROW) + F.col("begin")).drop("part", "begin")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.accepted_pages(numbered(docs), spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out line runs that stand earlier in the corpus, and documents of which no word is left."""
    out = repeated_lines.drop_repeated_lines(docs, key=ROW).where(r"n_lines_removed = 0 or text rlike '[^\\x20\\x09-\\x0D]'")
    return out.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates: five-word shingles, 80 % in common."""
    groups = similar_sets.similar_sets(docs, percent=80, width=5, key=ROW)
    return docs.join(groups.where(F.col("component_id") != F.col(ROW)).select(ROW), ROW, "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks.benchmark_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), key=ROW)
    return docs.join(leaks.select(ROW).distinct(), ROW, "left_anti").select(docs.columns).drop(ROW)


def to_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    return byte_bpe.encode(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES = [("quality classifier", keep_good), ("line dedup", drop_lines), ("n-gram Jaccard join", one_of_each),
          ("benchmark decontamination", drop_leaks), ("byte-level BPE", to_tokens)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; returns the token ids of the documents that stay."""
    tables, docs = SavedTables(spark, "corpus"), spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = tables.save(stage(spark, docs, data_dir))
    return docs

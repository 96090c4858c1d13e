"""Intermediate tables in the session's shared checkpoint folder.

A written table cuts the plan and its lineage, survives lost executors, and is computed once. The folder
is the one named by ``spark.checkpoint.dir``, which every executor of a cluster must reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.iterate import checkpoint_dir


class SavedTables:
    """Tables of one job, each written once and read back; `drop` deletes one that is no longer read."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self.folder = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self.count = 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        out.saved_path = path
        return out

    def drop(self, df: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(df.saved_path)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

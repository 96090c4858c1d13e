"""Result sink: per-vertex tables written as parquet.

Writes replace the folder's contents (mode overwrite), so writing the same
table twice leaves the same contents as writing it once, and a re-run after a
failure never appends duplicates. Parquet keeps the column types exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_result(df: DataFrame, folder: str) -> None:
    df.write.mode("overwrite").parquet(folder)


def read_result(df_like: DataFrame, folder: str) -> DataFrame:
    return df_like.sparkSession.read.parquet(folder)


def write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` (overwriting) and return the rows read back."""
    write_result(df, folder)
    return read_result(df, folder)

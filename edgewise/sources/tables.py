"""Readers for the warehouse tables the jobs start from, and the bipartite encoding.

Only the columns a job needs are selected, so the parquet scan reads just
those (column pruning reaches the ``ReadSchema``), and the non-null filter on
ratings is pushed into the scan.

Rating graphs put users and items into one 64-bit vertex id space: user u
becomes 2u and item i becomes 2i+1, so the two sides never collide and the
side can be read back from the parity. A doubling that does not fit in 64
bits fails the job instead of wrapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HALF_MAX = 2 ** 62 - 1   # largest u with 2u + 1 <= 2^63 - 1
_HALF_MIN = -(2 ** 62)    # smallest u with 2u >= -2^63


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges src -> dst of the follow multigraph: every follows row, repeats and self-loops kept."""
    return read_table(spark, data_dir, "follows").select("src", "dst")


def trust_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trust_seeds").select(F.col("vertex_id").alias("id"), "score")


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings rows that carry a rating (null ratings are not edges)."""
    return (read_table(spark, data_dir, "ratings")
            .where(F.col("rating").isNotNull())
            .select("user_id", "item_id", "rating"))


def rating_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rating_probes").select("probe_id", "user_id", "item_id", "rating")


def user_vertex(user: Column) -> Column:
    return F.when((user > F.lit(_HALF_MAX)) | (user < F.lit(_HALF_MIN)),
                  F.raise_error(F.concat(F.lit("user id overflows 64 bits when doubled: "),
                                         user.cast("string")))
                  ).otherwise(user * F.lit(2))


def item_vertex(item: Column) -> Column:
    return F.when((item > F.lit(_HALF_MAX)) | (item < F.lit(_HALF_MIN)),
                  F.raise_error(F.concat(F.lit("item id overflows 64 bits when doubled: "),
                                         item.cast("string")))
                  ).otherwise(item * F.lit(2) + F.lit(1))


def encode_bipartite(df: DataFrame, user: str = "user_id", item: str = "item_id",
                     rating: str = "rating") -> DataFrame:
    """Rating edges (src = 2*user, dst = 2*item + 1, rating)."""
    return df.select(user_vertex(F.col(user)).alias("src"), item_vertex(F.col(item)).alias("dst"),
                     F.col(rating).alias("rating"))


def decode_vertex(vertex: Column) -> tuple[Column, Column]:
    """(side, raw_id) of an encoded vertex id: even ids are users, odd ids items."""
    side = F.when(F.pmod(vertex, F.lit(2)) == 0, F.lit("user")).otherwise(F.lit("item"))
    # An arithmetic shift is floor division by two for every 64-bit value.
    return side, F.shiftright(vertex, 1)


def rating_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rating edges of the ratings table."""
    return encode_bipartite(ratings(spark, data_dir))

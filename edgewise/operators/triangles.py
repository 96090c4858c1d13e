"""Triangles of an undirected graph, counted per vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.graph import vertex_ids
from edgewise.operators.saved import SavedTables


def triangle_counts(edges: DataFrame) -> DataFrame:
    """(id, neighbours, triangles, clustering) for every vertex of an edge table (src, dst).

    Direction and repeats don't matter and self-loops link nothing. clustering is the share of a vertex's
    pairs of neighbours that are linked, 0 with fewer than two neighbours. Every link points to its end with
    more neighbours, so a vertex has at most sqrt(2 * links) links out, however many neighbours it has, and
    only pairs of these are looked up.
    """
    tables = SavedTables(edges.sparkSession, "triangles")
    links = tables.save(edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degree = tables.save(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("neighbours")))
    ends = (links.join(degree.select(F.col("id").alias("a"), F.struct("neighbours", "id").alias("x")), "a")
            .join(degree.select(F.col("id").alias("b"), F.struct("neighbours", "id").alias("y")), "b"))
    out = tables.save(ends.select(F.least("x", "y").alias("low"), F.greatest("x", "y").alias("high")).select(F.col("low.id").alias("u"), F.col("high.id").alias("v"), F.col("high").alias("rank")))
    first, second = out.select("u", "v", "rank"), out.select("u", F.col("v").alias("w"), F.col("rank").alias("other"))
    closed = first.join(second, "u").where("rank < other").select("u", "v", "w").join(out.select(F.col("u").alias("v"), F.col("v").alias("w")), ["v", "w"])
    counts = closed.select(F.explode(F.array("u", "v", "w")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))
    n, found = F.coalesce("neighbours", F.lit(0)).cast("long"), F.coalesce("triangles", F.lit(0)).cast("long")
    return vertex_ids(edges).select("id").join(degree, "id", "left").join(counts, "id", "left").select(
        "id", n.alias("neighbours"), found.alias("triangles"),
        F.when(n > 1, found / (n * (n - 1) / 2)).otherwise(0.0).alias("clustering"))

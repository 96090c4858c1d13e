"""Connected components of an undirected graph by alternating star steps.

Each round hooks every vertex's larger neighbours, then its smaller ones, to the smallest vertex it
sees. The edge set shrinks towards one star per component in a number of rounds that grows with the
logarithm of the longest chain. All steps are joins and grouped minima, so a vertex with very many
neighbours is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.saved import SavedTables


def _hook(pairs: DataFrame, larger: bool) -> DataFrame:
    """Links from the neighbours of each vertex u to the smallest vertex among u and its neighbours."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least")).select(F.col("u").alias("at"), F.least("at", "least").alias("m"))
    linked = pairs.join(least, F.col("u") == F.col("at"))
    if larger:
        return linked.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
    return linked.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                           F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e")) \
        .select("e.*").where("u <> v").distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(id, component) for every vertex at either end of an edge; component is its smallest vertex id.

    Edges count in both directions; repeated edges change nothing, a vertex with only a self-loop is a
    component of its own, and edges with a null end are skipped.
    """
    tables = SavedTables(edges.sparkSession, "components")
    given = tables.save(edges.select(F.col(src).cast("long").alias("u"), F.col(dst).cast("long").alias("v"))
                        .where("u is not null and v is not null").distinct())
    links = given.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before, last = None, None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = tables.save(_hook(_hook(both, larger=True), larger=False))
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if last is not None:
            tables.drop(last)
        if state == before:
            break
        before, last = state, links
    vertices = given.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    return vertices.join(links.withColumnRenamed("u", "id"), "id", "left") \
        .select("id", F.coalesce("v", "id").alias("component"))

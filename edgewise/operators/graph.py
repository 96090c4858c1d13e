"""Property multigraph over two DataFrames.

A graph is an edge table ``(src, dst, <edge attrs>)`` and a vertex table
``(id, <vertex attrs>)``. Parallel edges and self-loops are kept and counted,
so every degree is a plain ``count(*)``. The vertex set of a graph built from
edges is ``distinct(src U dst)``; no vertex exists without an edge.

Degrees come from one pass over the edges: each edge is exploded into an
(src, out=1) and a (dst, in=1) record and summed per id. Partial aggregation
collapses hot ids (a celebrity account followed by a tenth of all rows) on the
map side, so the shuffle carries at most one record per id and map task.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    vertices: DataFrame
    edges: DataFrame

    @staticmethod
    def from_edges(edges: DataFrame, **defaults: Any) -> "Graph":
        """Vertex set derived from the edges, each vertex with constant attributes."""
        ids = vertex_ids(edges)
        cols = [F.lit(v).alias(k) if not isinstance(v, Column) else v.alias(k)
                for k, v in defaults.items()]
        return Graph(ids.select("id", *cols), edges)

    def map_vertices(self, **cols: Column) -> "Graph":
        return Graph(self.vertices.select("id", *[c.alias(k) for k, c in cols.items()]), self.edges)

    def partition_edges(self, strategy: str = "canonical", n: int | None = None) -> "Graph":
        return Graph(self.vertices, partition_edges(self.edges, strategy, n))


def vertex_ids(edges: DataFrame) -> DataFrame:
    """Distinct ids appearing as src or dst, column ``id``."""
    return (edges.select(F.explode(F.array(F.col("src"), F.col("dst"))).alias("id"))
            .distinct())


def degree_table(edges: DataFrame) -> DataFrame:
    """One row per vertex: id, out_degree, in_degree (both counted over all rows)."""
    sides = F.array(
        F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
    )
    return (edges.select(F.inline(sides))
            .groupBy("id")
            .agg(F.sum("o").cast("bigint").alias("out_degree"),
                 F.sum("i").cast("bigint").alias("in_degree")))


def out_degrees(edges: DataFrame) -> DataFrame:
    """Out-degree per source vertex (vertices without out-edges are absent)."""
    return edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).withColumnRenamed("src", "id")


def in_degrees(edges: DataFrame) -> DataFrame:
    return edges.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree")).withColumnRenamed("dst", "id")


def edge_weights(edges: DataFrame) -> DataFrame:
    """Every edge with weight = 1 / out-degree of its source.

    The degree table is aggregated (partially, map side) and joined back on
    src; Spark broadcasts it only when its measured size is under the session's
    broadcast threshold, and otherwise shuffles both sides by src.
    """
    deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_o"))
    return (edges.join(deg, "src")
            .select("src", "dst", (F.lit(1.0) / F.col("_o")).alias("weight")))


def graph_counts(edges: DataFrame) -> DataFrame:
    """vertices, edges, self_loops, distinct_pairs of a multigraph, one row."""
    # Several distinct counts in one aggregate would copy every edge for each of them.
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    counts = pairs.agg(F.sum("n").alias("edges"),
                       F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)).alias("self_loops"),
                       F.count(F.when(F.col("src").isNotNull() & F.col("dst").isNotNull(), 1)).alias("distinct_pairs"))
    return (vertex_ids(edges).agg(F.count("id").alias("vertices")).crossJoin(counts)
            .select("vertices", "edges", "self_loops", "distinct_pairs"))


def partition_edges(edges: DataFrame, strategy: str = "canonical", n: int | None = None) -> DataFrame:
    """Re-place edges by hash; rows are unchanged.

    ``canonical``: hash of the unordered pair, so (a, b) and (b, a) land in the
    same partition. ``random``: hash of the ordered pair. ``source``: hash of
    src, the layout the iteration helpers use for edge-state joins. ``grid``:
    the cell of ``grid_cell``, for an ``n`` that is a square number.
    """
    n = n or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if strategy == "grid":
        return edges.repartitionById(n, grid_cell(isqrt(n)))
    if strategy == "canonical":
        keys = [F.least("src", "dst"), F.greatest("src", "dst")]
    elif strategy == "random":
        keys = [F.col("src"), F.col("dst")]
    elif strategy == "source":
        keys = [F.col("src")]
    else:
        raise ValueError(f"unknown partition strategy {strategy!r}")
    return edges.repartition(n, *keys)


def grid_cell(side: int) -> Column:
    """Partition of an edge (src, dst) on a grid: its row follows from src and its column from dst.

    All edges that name a vertex lie in one row and one column, so they touch at most 2 * side - 1 of the side * side
    partitions, and no more than so many need a copy of the vertex's state.
    """
    row, column = (F.pmod(F.xxhash64(F.lit(salt), end), F.lit(side)) for salt, end in ((1, "src"), (2, "dst")))
    return (row * side + column).cast("int")


def dense_index(df: DataFrame, name: str = "index") -> DataFrame:
    """``df`` with a dense 0-based row number ``name`` (bigint), computed without a global sort.

    ``monotonically_increasing_id`` carries the partition in its upper bits
    and the position in its lower 33 bits; per-partition row counts (one row
    per partition, so their size is bounded by the partition count, never by
    the data) give each partition its start offset. The numbered rows are
    checkpointed so that a recomputed partition cannot renumber them.
    """
    from edgewise.operators.iterate import cut
    from pyspark.sql import Window

    tagged = cut(df.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), 33)
    counts = tagged.groupBy(part.alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", (F.sum("_n").over(Window.orderBy("_p").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    offsets = offsets.select("_p", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_p"), 33)
    return (tagged.join(F.broadcast(offsets), part == F.col("_p"))
            .select(*df.columns, (F.col("_off") + local).alias(name)))

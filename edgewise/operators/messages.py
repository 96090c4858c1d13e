"""Message passing over a graph: triplets, message aggregation and vertex joins.

``triplets`` attaches vertex state to edges with equi-joins on the vertex id,
joining only the endpoint sides that are read. ``aggregate_messages`` sends a
Column-valued message along every edge to its source and/or destination and
combines messages per vertex with built-in aggregates, so Spark computes them
with partial aggregation before the shuffle (no Python on the hot path).
The vertex joins mirror the property-graph API: ``outer_join_vertices`` keeps
every vertex, ``join_vertices`` keeps the old value where no update arrived and
``inner_join_vertices`` keeps ids present on both sides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Agg = Callable[[Column], Column]


def _prefixed(state: DataFrame, prefix: str, key: str) -> DataFrame:
    return state.select(*[F.col(c).alias(key if c == "id" else f"{prefix}{c}") for c in state.columns])


def triplets(edges: DataFrame, state: DataFrame, fields: str = "both") -> DataFrame:
    """Edges with endpoint state attached.

    ``fields``: 'src' joins the source's state as ``src_<col>``, 'dst' the
    destination's as ``dst_<col>``, 'both' joins both sides. Every edge row
    is kept (inner joins; every endpoint of a graph is a vertex).
    """
    out = edges
    if fields in ("src", "both"):
        out = out.join(_prefixed(state, "src_", "src"), "src")
    if fields in ("dst", "both"):
        out = out.join(_prefixed(state, "dst_", "dst"), "dst")
    if fields not in ("src", "dst", "both"):
        raise ValueError(f"fields must be src, dst or both, not {fields!r}")
    return out


def aggregate_messages(trip: DataFrame, to_src: dict[str, Column] | None = None,
                       to_dst: dict[str, Column] | None = None,
                       agg: dict[str, Agg] | None = None) -> DataFrame:
    """Combine messages per receiving vertex.

    ``to_src`` / ``to_dst`` name message columns (expressions over the triplet
    columns) sent to the source / destination of every row. Both directions
    are laid out as one exploded stream and grouped once, so one shuffle
    serves both. ``agg`` gives the combiner per message column (default sum).
    Result: ``id`` plus one column per message name. Vertices that receive no
    message have no row.
    """
    names = list((to_src or to_dst or {}).keys())
    if to_src and to_dst and set(to_src) != set(to_dst):
        raise ValueError("to_src and to_dst must send the same message columns")
    agg = agg or {}
    sides = []
    if to_src:
        sides.append(F.struct(F.col("src").alias("id"), *[to_src[n].alias(n) for n in names]))
    if to_dst:
        sides.append(F.struct(F.col("dst").alias("id"), *[to_dst[n].alias(n) for n in names]))
    if len(sides) == 1:
        flat = trip.select(F.col("src" if to_src else "dst").alias("id"),
                           *[(to_src or to_dst)[n].alias(n) for n in names])
    else:
        flat = trip.select(F.inline(F.array(*sides)))
    return flat.groupBy("id").agg(*[agg.get(n, F.sum)(F.col(n)).alias(n) for n in names])


def outer_join_vertices(vertices: DataFrame, table: DataFrame, on: str = "id", **cols: Column) -> DataFrame:
    """Every vertex, with the table's columns where it has a row (else null).

    ``cols`` computes new vertex columns from both sides; the table's presence
    can be tested with ``F.col('_matched')``.
    """
    t = table.withColumn("_matched", F.lit(True))
    if on != "id":
        t = t.withColumnRenamed(on, "id")
    joined = vertices.join(t, "id", "left").withColumn("_matched", F.coalesce(F.col("_matched"), F.lit(False)))
    if not cols:
        return joined
    return joined.select("id", *[c.alias(k) for k, c in cols.items()])


def join_vertices(vertices: DataFrame, table: DataFrame, value: str, new: Column) -> DataFrame:
    """Replace column ``value`` by ``new`` where the table has a row; keep the old value elsewhere.

    ``new`` may read the vertex columns and the table's columns. Adds the
    boolean column ``updated``.
    """
    t = table.withColumn("_matched", F.lit(True))
    joined = vertices.join(t, "id", "left")
    hit = F.coalesce(F.col("_matched"), F.lit(False))
    keep = [c for c in vertices.columns if c not in ("id", value)]
    return joined.select("id", *keep, F.when(hit, new).otherwise(F.col(value)).alias(value),
                         hit.alias("updated"))


def inner_join_vertices(a: DataFrame, b: DataFrame, **cols: Column) -> DataFrame:
    """Ids present in both tables, with columns computed from both sides."""
    joined = a.join(b, "id", "inner")
    if not cols:
        return joined
    return joined.select("id", *[c.alias(k) for k, c in cols.items()])


def threshold(trip: DataFrame, value: Column, tol: float) -> DataFrame:
    """Triplets whose source value exceeds ``tol`` strictly (the only senders)."""
    return trip.where(value > F.lit(tol))


def active_edges(trip: DataFrame, src_active: Column, dst_active: Column | None = None,
                 direction: str = "out") -> DataFrame:
    """Edges still live in a superstep.

    'out': the source received a message in the previous superstep.
    'either': the source or the destination did. 'in': the destination did.
    """
    if direction == "out":
        return trip.where(src_active)
    if direction == "in":
        return trip.where(dst_active)
    if direction == "either":
        return trip.where(src_active | dst_active)
    raise ValueError(f"unknown direction {direction!r}")

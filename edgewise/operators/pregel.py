"""Vertex-centric supersteps (Pregel) as joins and grouped aggregates.

Semantics: every vertex starts active. In each superstep the considered edges
are all edges (first superstep) or, later, the edges touching vertices that
received a message in the previous superstep: the source for direction
'out', the source or the destination for 'either'. A considered edge whose
``send_when`` holds sends ``send`` (an expression over the source state
``src_<col>`` and the edge's columns) to its destination. Messages are
combined per destination with a built-in aggregate; each receiving vertex
applies ``vprog`` and becomes active, the others keep their state and turn
inactive. The run stops after ``max_iter`` supersteps or when nothing is sent.

Plan shape per superstep: the edges are hash-partitioned by src once and the
state stays hash-partitioned by id with the same partition count, so the
edge-state join needs no exchange; the only shuffle is the message
aggregation on dst, with partial (map-side) aggregation so a destination with
millions of in-edges ships one partial per map task. For direction 'either'
the destination's activity is applied after aggregation: each destination
gets the combined message over all sending edges and over edges from active
sources, and its own flag picks one. That keeps the edge side to one join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.operators.iterate import cut, materialize, partitions_for
from edgewise.operators.placement import PlacedEdges

Agg = Callable[[Column], Column]


def pregel(edges: DataFrame, vertices: DataFrame, *, max_iter: int, send: Column,
           vprog: dict[str, Column], direction: str = "either",
           send_when: Column | None = None, merge: Agg = F.sum,
           partitions: int | None = None, cut_every: int = 1) -> DataFrame:
    """Run supersteps; returns the vertex table with its final state columns.

    ``vertices``: ``id`` plus state columns. ``vprog`` maps each state column
    to its new value, an expression over the state columns and ``msg``.
    """
    if direction not in ("out", "either"):
        raise ValueError(f"direction must be 'out' or 'either', not {direction!r}")
    spark = edges.sparkSession
    n = partitions or partitions_for(edges)
    state_cols = [c for c in vertices.columns if c != "id"]
    sends = F.lit(True) if send_when is None else send_when

    edge_part = materialize(edges.repartition(n, "src"))
    state = materialize(vertices.withColumn("active", F.lit(True)).repartition(n, "id"))

    def src_view(st: DataFrame) -> DataFrame:
        return st.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in state_cols],
                         F.col("active").alias("src_active"))

    previous = [edge_part, state]
    for step in range(1, max_iter + 1):
        trip = edge_part.join(src_view(state), "src").where(sends)
        if direction == "out":
            msgs = (trip.where(F.col("src_active"))
                    .groupBy("dst").agg(merge(send).alias("msg"))
                    .withColumnRenamed("dst", "id")
                    .withColumn("_got", F.lit(True)))
            joined = state.join(msgs, "id", "left")
            got = F.coalesce(F.col("_got"), F.lit(False))
        else:
            act = F.col("src_active")
            msgs = (trip.groupBy("dst")
                    .agg(merge(send).alias("_m_all"),
                         merge(F.when(act, send)).alias("_m_act"),
                         F.count(F.lit(1)).alias("_n_all"),
                         F.count(F.when(act, 1)).alias("_n_act"))
                    .withColumnRenamed("dst", "id"))
            joined = state.join(msgs, "id", "left")
            got = F.coalesce(F.when(F.col("active"), F.col("_n_all") > 0)
                             .otherwise(F.col("_n_act") > 0), F.lit(False))
            joined = joined.withColumn("msg", F.when(F.col("active"), F.col("_m_all"))
                                       .otherwise(F.col("_m_act")))
        new_state = joined.select(
            "id", *[F.when(got, vprog[c]).otherwise(F.col(c)).alias(c) for c in state_cols],
            got.alias("active"))
        if step % cut_every == 0:
            new_state = cut(new_state)
            received = new_state.where("active").count()
        else:
            new_state = new_state.persist()
            received = new_state.where("active").count()
        for p in previous[1:]:
            p.unpersist()
        previous = [edge_part, new_state]
        state = new_state
        if received == 0:
            break
    edge_part.unpersist()
    return state.drop("active")


def exchange(edges: DataFrame, vertices: DataFrame, *, vprog: dict[str, Column], to_dst: Column | None = None,
             to_dst_when: Column | None = None, to_src: Column | None = None, to_src_when: Column | None = None,
             merge: Agg = F.sum, direction: str = "either", max_iter: int | None = None,
             partitions: int | None = None) -> DataFrame:
    """Supersteps in which an edge sees the state of both its ends and may send a message to either or both.

    ``to_dst`` and ``to_src`` are the messages to the two ends, each sent where its condition holds; all four may
    read ``src_<col>``, ``dst_<col>`` and the edge's columns. ``vertices``, ``vprog`` and ``merge`` are as in ``pregel``.
    The first superstep considers all edges, later ones those with an end that got a message in the one before: the
    source for direction 'out', the destination for 'in', any for 'either'. The run ends when nothing is sent, or
    after ``max_iter`` supersteps.

    Edges are kept twice, placed by source and by destination. Active vertices find their edges on either side
    without a shuffle, and only those edges travel to the state of their other end. So a search that reaches each
    vertex once moves each edge a few times in all, however many supersteps it takes.
    """
    if direction not in ("out", "in", "either"):
        raise ValueError(f"direction must be 'out', 'in' or 'either', not {direction!r}")
    n = partitions or partitions_for(edges)
    cols = [c for c in vertices.columns if c != "id"]
    by_src, by_dst = PlacedEdges(edges, "src", n), PlacedEdges(edges, "dst", n)
    messages = [F.struct(F.col(end).alias("id"), message.alias("msg"), (F.lit(True) if when is None else when).alias("sent"))
                for end, message, when in (("dst", to_dst, to_dst_when), ("src", to_src, to_src_when)) if message is not None]

    def at(state: DataFrame, end: str) -> DataFrame:
        return state.select(F.col("id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in cols], F.col("active").alias(f"{end}_active"))

    state = materialize(vertices.withColumn("active", F.lit(True)).repartition(n, "id"))
    step = 0
    while max_iter is None or step < max_iter:
        trip = None
        if direction != "in" or step == 0:
            trip = by_dst.attach(by_src.join(at(state, "src").where("src_active")), at(state, "dst"))
        if direction != "out" and step > 0:
            back = by_src.attach(by_dst.join(at(state, "dst").where("dst_active")), at(state, "src"))
            trip = back if trip is None else trip.unionByName(back.where("not src_active"))
        sent = trip.select(F.inline(F.array(*messages))).where("sent").groupBy("id").agg(merge(F.col("msg")).alias("msg"), F.lit(True).alias("got"))
        got = F.coalesce("got", F.lit(False))
        new = cut(state.join(sent, "id", "left").select("id", *[F.when(got, vprog[c]).otherwise(F.col(c)).alias(c) for c in cols], got.alias("active")).repartition(n, "id"))
        state.unpersist()
        state, step = new, step + 1
        if state.where("active").isEmpty():
            break
    by_src.unpersist()
    by_dst.unpersist()
    return state.drop("active")

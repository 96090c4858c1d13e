"""Published tables over the follow graph (the ``follows`` and ``trust_seeds`` tables).

Each public function takes a SparkSession and the folder holding the tables
and returns a DataFrame; none of them collects rows to the driver. Where a
table has an exact definition in SQL, the SQL is kept next to it as a
constant named ``<FUNCTION>_SQL`` so tests can run it on DuckDB over the same
parquet files and compare.

Building blocks used throughout: the edge list is every follows row
(repeats and self-loops kept), vertices are distinct ids in src or dst, and
o(v) is the number of rows with src = v.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgewise.functions.standins import probe_state
from edgewise.operators.graph import (degree_table, edge_weights, graph_counts, grid_cell, in_degrees,
                                      out_degrees, partition_edges, vertex_ids)
from edgewise.operators.iterate import scratch_folder
from edgewise.operators.messages import (active_edges, aggregate_messages, inner_join_vertices,
                                         join_vertices, outer_join_vertices, threshold, triplets)
from edgewise.operators.pregel import pregel
from edgewise.operators.triangles import triangle_counts
from edgewise.plans import rank
from edgewise.sources.sink import write_and_read_back
from edgewise.sources.tables import follow_edges, read_table, trust_seeds

RANK_ROUNDS = 20

# ---------------------------------------------------------------------------
# Graph construction and degrees


def follow_vertex_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account that follows or is followed, with the default attribute 1."""
    return vertex_ids(follow_edges(spark, data_dir)).select("id", F.lit(1).alias("attr"))


FOLLOW_VERTEX_SET_SQL = """
select id, 1::int as attr from (select src as id from follows union select dst from follows) v
"""


def follow_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every vertex, 0 for accounts that only get followed."""
    return degree_table(follow_edges(spark, data_dir)).select("id", "out_degree")


FOLLOW_OUT_DEGREES_SQL = """
with v as (select src as id from follows union select dst from follows),
d as (select src, count(*) as n from follows group by src)
select v.id, coalesce(d.n, 0)::bigint as out_degree from v left join d on d.src = v.id
"""


def follow_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follows row with weight 1 / out-degree of its source."""
    return edge_weights(follow_edges(spark, data_dir))


FOLLOW_EDGE_WEIGHTS_SQL = """
with d as (select src, count(*) as n from follows group by src)
select f.src, f.dst, 1.0::double / d.n as weight from follows f join d on d.src = f.src
"""


def follow_initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start state of the rank jobs: every vertex at the reset value 0.15."""
    return vertex_ids(follow_edges(spark, data_dir)).select("id", F.lit(rank.RESET).alias("rank"))


FOLLOW_INITIAL_RANKS_SQL = """
select id, 0.15::double as rank from (select src as id from follows union select dst from follows) v
"""


def follow_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices, edges, self-loops and distinct pairs of the follow multigraph."""
    return graph_counts(follow_edges(spark, data_dir))


FOLLOW_GRAPH_COUNTS_SQL = """
select (select count(*) from (select src as id from follows union select dst from follows) v) as vertices,
       count(*) as edges,
       count(*) filter (where src = dst) as self_loops,
       (select count(*) from (select distinct src, dst from follows) p) as distinct_pairs
from follows
"""


def follow_edges_placed(spark: SparkSession, data_dir: str, partitions: int = 200) -> DataFrame:
    """Follows rows re-placed by the canonical vertex cut: both directions of a
    pair share a partition. ``part`` is the partition each row landed in."""
    placed = partition_edges(follow_edges(spark, data_dir), "canonical", partitions)
    return placed.select("src", "dst", F.spark_partition_id().alias("part"))


def follow_edges_on_grid(spark: SparkSession, data_dir: str, side: int = 16) -> DataFrame:
    """Follows rows placed on a grid of side * side partitions, in which even the most followed account touches few."""
    return partition_edges(follow_edges(spark, data_dir), "grid", side * side).withColumn("part", grid_cell(side))


def follow_out_degree_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Out-degree per source written to a folder (overwriting) and read back."""
    table = out_degrees(follow_edges(spark, data_dir)).select("id", "out_degree")
    folder = folder or scratch_folder(spark, "out-degrees")
    return write_and_read_back(table, folder)


FOLLOW_OUT_DEGREE_ROUNDTRIP_SQL = """
select src as id, count(*) as out_degree from follows group by src
"""

# ---------------------------------------------------------------------------
# Messages and vertex joins


def follow_total_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge messages 1 to both endpoints: degree = in + out per vertex."""
    e = follow_edges(spark, data_dir)
    ones = {"degree": F.lit(1), "in_count": F.lit(0), "out_count": F.lit(1)}
    to_dst = {"degree": F.lit(1), "in_count": F.lit(1), "out_count": F.lit(0)}
    agg = aggregate_messages(e, to_src=ones, to_dst=to_dst)
    return agg.select("id", *[F.col(c).cast("bigint").alias(c) for c in ("degree", "in_count", "out_count")])


FOLLOW_TOTAL_DEGREES_SQL = """
with s as (select src as id, 1 as o, 0 as i from follows union all select dst, 0, 1 from follows)
select id, count(*) as degree, sum(i)::bigint as in_count, sum(o)::bigint as out_count from s group by id
"""


def follow_first_round_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank messages of one round from the start state 0.15, summed per destination."""
    w = edge_weights(follow_edges(spark, data_dir))
    return (w.groupBy("dst")
            .agg(F.sum(F.lit(rank.RESET) * F.col("weight")).alias("msg"),
                 F.count(F.lit(1)).alias("in_edges"))
            .withColumnRenamed("dst", "id"))


FOLLOW_FIRST_ROUND_MASS_SQL = """
with d as (select src, count(*) as n from follows group by src)
select f.dst as id, sum(0.15::double * (1.0::double / d.n)) as msg, count(*) as in_edges
from follows f join d on d.src = f.src group by f.dst
"""


def _probe_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return vertex_ids(follow_edges(spark, data_dir)).select("id", probe_state(F.col("id")).alias("state"))


def follow_source_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follows row with the stand-in state of its source attached."""
    trip = triplets(follow_edges(spark, data_dir), _probe_states(spark, data_dir), "src")
    return trip.select("src", "dst", "src_state")


FOLLOW_SOURCE_TRIPLETS_SQL = """
select src, dst, ((src * 7919 + 104729) % 1000) / 1000.0::double as src_state from follows
"""


def follow_threshold_messages(spark: SparkSession, data_dir: str, tol: float = 0.5) -> DataFrame:
    """Messages 0.85 * x(src) / o(src) along rows whose source state exceeds ``tol``."""
    trip = triplets(edge_weights(follow_edges(spark, data_dir)), _probe_states(spark, data_dir), "src")
    sent = threshold(trip, F.col("src_state"), tol)
    return (sent.groupBy("dst")
            .agg(F.sum(F.lit(1.0 - rank.RESET) * F.col("src_state") * F.col("weight")).alias("msg"),
                 F.count(F.lit(1)).alias("senders"))
            .withColumnRenamed("dst", "id"))


FOLLOW_THRESHOLD_MESSAGES_SQL = """
with d as (select src, count(*) as n from follows group by src),
t as (select f.src, f.dst, ((f.src * 7919 + 104729) % 1000) / 1000.0::double as x, 1.0::double / d.n as w
      from follows f join d on d.src = f.src)
select dst as id, sum(0.85::double * x * w) as msg, count(*) as senders from t where x > 0.5 group by dst
"""


def _mod3_active(col: str) -> F.Column:
    return F.pmod(F.col(col), F.lit(3)) == 0


def follow_active_out_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose source is in the stand-in active set (id divisible by 3)."""
    return active_edges(follow_edges(spark, data_dir), _mod3_active("src"), direction="out")


FOLLOW_ACTIVE_OUT_EDGES_SQL = "select src, dst from follows where src % 3 = 0"


def follow_active_either_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose source or destination is in the stand-in active set."""
    return active_edges(follow_edges(spark, data_dir), _mod3_active("src"), _mod3_active("dst"),
                        direction="either")


FOLLOW_ACTIVE_EITHER_EDGES_SQL = "select src, dst from follows where src % 3 = 0 or dst % 3 = 0"


def follow_seeded_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its optional seed score and the prior rank 0.15 + 0.15 * score."""
    verts = vertex_ids(follow_edges(spark, data_dir))
    return outer_join_vertices(
        verts, trust_seeds(spark, data_dir),
        has_seed=F.col("_matched"), score=F.col("score"),
        rank=F.lit(rank.RESET) + F.lit(rank.RESET) * F.coalesce(F.col("score"), F.lit(0.0)))


FOLLOW_SEEDED_VERTICES_SQL = """
with v as (select src as id from follows union select dst from follows)
select v.id, s.vertex_id is not null as has_seed, s.score,
       0.15::double + 0.15::double * coalesce(s.score, 0.0::double) as rank
from v left join trust_seeds s on s.vertex_id = v.id
"""


def follow_one_rank_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One static rank round from 0.15, keeping the old value where no message arrived."""
    e = follow_edges(spark, data_dir)
    state = vertex_ids(e).select("id", F.lit(rank.RESET).alias("rank"))
    m = rank.rank_messages(edge_weights(e), state)
    return join_vertices(state, m, "rank", F.lit(rank.RESET) + F.lit(1.0 - rank.RESET) * F.col("m"))


FOLLOW_ONE_RANK_ROUND_SQL = """
with v as (select src as id from follows union select dst from follows),
d as (select src, count(*) as n from follows group by src),
m as (select f.dst, sum(0.15::double * (1.0::double / d.n)) as m from follows f join d on d.src = f.src
      group by f.dst)
select v.id, case when m.dst is null then 0.15::double else 0.15::double + 0.85::double * m.m end as rank,
       m.dst is not null as updated
from v left join m on m.dst = v.id
"""


def follow_one_trust_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trust-rank round from 0.15: propagated rank (or the old value) plus 0.15 * score."""
    e = follow_edges(spark, data_dir)
    scores = rank.trust_scores(vertex_ids(e), trust_seeds(spark, data_dir))
    state = scores.select("id", F.lit(rank.RESET).alias("rank"))
    return rank.trustrank_step(edge_weights(e), scores)(state, 0)


FOLLOW_ONE_TRUST_ROUND_SQL = """
with v as (select src as id from follows union select dst from follows),
d as (select src, count(*) as n from follows group by src),
m as (select f.dst, sum(0.15::double * (1.0::double / d.n)) as m from follows f join d on d.src = f.src
      group by f.dst)
select v.id, case when m.dst is null then 0.15::double else 0.85::double * m.m end
             + 0.15::double * coalesce(s.score, 0.0::double) as rank
from v left join m on m.dst = v.id left join trust_seeds s on s.vertex_id = v.id
"""


def follow_in_out_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that both follow and are followed: out- and in-degree and their ratio."""
    e = follow_edges(spark, data_dir)
    return inner_join_vertices(out_degrees(e), in_degrees(e),
                               out_degree=F.col("out_degree"), in_degree=F.col("in_degree"),
                               ratio=F.col("in_degree").cast("double") / F.col("out_degree"))


FOLLOW_IN_OUT_RATIO_SQL = """
with o as (select src as id, count(*) as out_degree from follows group by src),
i as (select dst as id, count(*) as in_degree from follows group by dst)
select o.id, o.out_degree, i.in_degree, i.in_degree::double / o.out_degree as ratio
from o join i on i.id = o.id
"""


def follow_triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tightly knit each account's surroundings are: its triangles and the share of linked neighbours."""
    return triangle_counts(follow_edges(spark, data_dir))


FOLLOW_TRIANGLE_COUNTS_SQL = """
with l as materialized (select src as a, dst as b from follows where src <> dst
                        union select dst, src from follows where src <> dst),
v as (select src as id from follows union select dst from follows),
n as (select a, count(*) as n from l group by a),
t as (select x.a, count(*) as t from l x join l y on y.a = x.a and x.b < y.b join l z on z.a = x.b and z.b = y.b
      group by x.a)
select v.id, coalesce(n.n, 0)::bigint as neighbours, coalesce(t.t, 0)::bigint as triangles,
       case when n.n > 1 then coalesce(t.t, 0) / (n.n * (n.n - 1) / 2.0::double) else 0.0::double end as clustering
from v left join n on n.a = v.id left join t on t.a = v.id
"""


def follow_trust_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior trust per vertex: the seed score, 0 without a seed row or with a null score."""
    return rank.trust_scores(vertex_ids(follow_edges(spark, data_dir)), trust_seeds(spark, data_dir))


FOLLOW_TRUST_SCORES_SQL = """
with v as (select src as id from follows union select dst from follows)
select v.id, coalesce(s.score, 0.0::double) as score from v left join trust_seeds s on s.vertex_id = v.id
"""

# ---------------------------------------------------------------------------
# Rank jobs


def follow_pagerank(spark: SparkSession, data_dir: str, rounds: int = RANK_ROUNDS) -> DataFrame:
    """Static, unnormalized PageRank over the follow multigraph (20 rounds, reset 0.15)."""
    return rank.pagerank(follow_edges(spark, data_dir), rounds)


def follow_pagerank_distinct(spark: SparkSession, data_dir: str, rounds: int = RANK_ROUNDS) -> DataFrame:
    """Static PageRank over the cleaned follow graph: one edge per distinct (src, dst), no self-follows.

    Repeated loads and re-follows then count once, and an account cannot
    raise its own rank. Accounts whose only follow is a self-follow are not
    vertices of the cleaned graph.
    """
    e = follow_edges(spark, data_dir)
    cleaned = e.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    return rank.pagerank(cleaned, rounds)


def follow_trustrank(spark: SparkSession, data_dir: str, rounds: int = RANK_ROUNDS) -> DataFrame:
    """TrustRank with seed scores as prior; vertices without in-edges grow by 0.15 * score a round."""
    return rank.trustrank(follow_edges(spark, data_dir), trust_seeds(spark, data_dir), rounds)


def follow_trustrank_reviewed(spark: SparkSession, data_dir: str, before: str = "2026-01-01 00:00:00 UTC", rounds: int = RANK_ROUNDS) -> DataFrame:
    """TrustRank as of a past time: follows loaded and seeds reviewed before it."""
    cut = F.to_timestamp(F.lit(before))
    edges = read_table(spark, data_dir, "follows").where(F.col("loaded_at") < cut).select("src", "dst")
    seeds = read_table(spark, data_dir, "trust_seeds").where(F.col("reviewed_at") < cut)
    return rank.trustrank(edges, seeds.select(F.col("vertex_id").alias("id"), "score"), rounds)


def follow_top_accounts(spark: SparkSession, data_dir: str, k: int = 100, rounds: int = RANK_ROUNDS) -> DataFrame:
    """The k accounts of highest PageRank with place and number of follows received; equal ranks go by id."""
    edges = follow_edges(spark, data_dir)
    best = rank.pagerank(edges, rounds).select("id", F.round("rank", 9).alias("rank")).orderBy(F.desc("rank"), "id").limit(k)
    placed = best.withColumn("place", F.row_number().over(Window.orderBy(F.desc("rank"), "id")))  # k rows only
    received = edges.join(F.broadcast(placed.select(F.col("id").alias("dst"))), "dst").groupBy("dst").agg(F.count("*").alias("in_degree"))
    return placed.join(received, placed.id == received.dst, "left").select("place", "id", "rank", F.coalesce("in_degree", F.lit(0)).cast("long").alias("in_degree"))


def follow_trustrank_textbook(spark: SparkSession, data_dir: str, rounds: int = RANK_ROUNDS) -> DataFrame:
    """TrustRank where vertices without in-edges hold only their prior share 0.15 * score."""
    return rank.trustrank(follow_edges(spark, data_dir), trust_seeds(spark, data_dir), rounds,
                          on_no_message="zero")


def follow_pagerank_resumed(spark: SparkSession, data_dir: str, rounds: int = RANK_ROUNDS,
                            stop_at: int = 10, folder: str | None = None) -> DataFrame:
    """PageRank run that is stopped after ``stop_at`` rounds and restarted.

    The first start saves its state and stops; the second start finds the
    saved round, runs only the missing rounds and reports rounds_done.
    """
    e = follow_edges(spark, data_dir)
    folder = folder or scratch_folder(spark, "pagerank-state")
    rank.saved_rank_run(e, folder, rounds, save_every=5, stop_after=stop_at)
    state, done, _ = rank.saved_rank_run(e, folder, rounds, save_every=5)
    return state.select("id", "rank", F.lit(done).cast("int").alias("rounds_done"))


def follow_accumulating_rank(spark: SparkSession, data_dir: str, supersteps: int = 6) -> DataFrame:
    """Pregel rank, direction either: values accumulate, 6 supersteps."""
    return rank.accumulating_rank(follow_edges(spark, data_dir), supersteps, direction="either")


def follow_thresholded_rank(spark: SparkSession, data_dir: str, tol: float = 0.1,
                            supersteps: int = 20) -> DataFrame:
    """Pregel rank, direction out, sources send only while their value exceeds ``tol``."""
    return rank.accumulating_rank(follow_edges(spark, data_dir), supersteps, direction="out", tol=tol)


def follow_thresholded_rank_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The thresholded rank with tol 0.5, above every start value: nothing is ever sent."""
    return follow_thresholded_rank(spark, data_dir, tol=0.5)


def follow_state_flow(spark: SparkSession, data_dir: str, direction: str = "either",
                      supersteps: int = 6) -> DataFrame:
    """Generic supersteps: state starts at 1.0 and each receiver adds the sum of its sources' states."""
    e = follow_edges(spark, data_dir)
    verts = vertex_ids(e).select("id", F.lit(1.0).alias("state"))
    out = pregel(e, verts, max_iter=supersteps, direction=direction, send=F.col("src_state"),
                 vprog={"state": F.col("state") + F.col("msg")})
    return out.select("id", "state")


def follow_state_flow_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic supersteps where only sources that just received messages keep sending."""
    return follow_state_flow(spark, data_dir, direction="out")


# ---------------------------------------------------------------------------
# SQL models of the iterative jobs, one CTE per round


def _rank_rounds_sql(rounds: int, trust: str | None) -> str:
    parts = [
        "v as materialized (select src as id from follows union select dst from follows)",
        "d as materialized (select src, count(*) as n from follows group by src)",
        "e as materialized (select f.src, f.dst, 1.0::double / d.n as w from follows f join d on d.src = f.src)",
        "s as materialized (select v.id, coalesce(t.score, 0.0::double) as score from v "
        "left join trust_seeds t on t.vertex_id = v.id)",
        "r0 as materialized (select id, 0.15::double as rank from v)",
    ]
    for i in range(1, rounds + 1):
        m = (f"(select e.dst, sum(p.rank * e.w) as m from e join r{i - 1} p on p.id = e.src group by e.dst)")
        if trust is None:
            new = "0.15::double + 0.85::double * coalesce(m.m, 0.0::double)"
        elif trust == "keep":
            new = "case when m.dst is null then r.rank else 0.85::double * m.m end + 0.15::double * s.score"
        else:
            new = "0.85::double * coalesce(m.m, 0.0::double) + 0.15::double * s.score"
        parts.append(f"r{i} as materialized (select r.id, {new} as rank from r{i - 1} r "
                     f"join s on s.id = r.id left join {m} m on m.dst = r.id)")
    return "with " + ",\n".join(parts) + f"\nselect id, rank from r{rounds}"


def _superstep_sql(steps: int, start: float, direction: str, tol: float | None,
                   weighted: bool, scale: float, state: str) -> str:
    parts = [
        "v as materialized (select src as id from follows union select dst from follows)",
        "d as materialized (select src, count(*) as n from follows group by src)",
        "e as materialized (select f.src, f.dst, 1.0::double / d.n as w from follows f join d on d.src = f.src)",
        f"s0 as materialized (select id, {start}::double as x, true as active from v)",
    ]
    send = "p.x * e.w" if weighted else "p.x"
    for i in range(1, steps + 1):
        live = "p.active" if direction == "out" else "(p.active or q.active)"
        cond = live if tol is None else f"{live} and p.x > {tol}::double"
        msgs = (f"(select e.dst, sum({send}) as m from e join s{i - 1} p on p.id = e.src "
                f"join s{i - 1} q on q.id = e.dst where {cond} group by e.dst)")
        parts.append(f"s{i} as materialized (select s.id, case when m.dst is null then s.x "
                     f"else s.x + {scale}::double * m.m end as x, m.dst is not null as active "
                     f"from s{i - 1} s left join {msgs} m on m.dst = s.id)")
    return "with " + ",\n".join(parts) + f"\nselect id, x as {state} from s{steps}"


FOLLOW_PAGERANK_SQL = _rank_rounds_sql(RANK_ROUNDS, None)
FOLLOW_TRUSTRANK_SQL = _rank_rounds_sql(RANK_ROUNDS, "keep")
FOLLOW_PAGERANK_DISTINCT_SQL = (
    _rank_rounds_sql(RANK_ROUNDS, None)
    .replace("from follows", "from g")
    .replace("with ", "with g as materialized (select distinct src, dst from follows where src <> dst),\n", 1))
FOLLOW_TRUSTRANK_TEXTBOOK_SQL = _rank_rounds_sql(RANK_ROUNDS, "zero")
FOLLOW_PAGERANK_RESUMED_SQL = (f"select id, rank, {RANK_ROUNDS}::int as rounds_done from "
                               f"({_rank_rounds_sql(RANK_ROUNDS, None)}) r")
FOLLOW_ACCUMULATING_RANK_SQL = _superstep_sql(6, 0.3, "either", None, True, 0.85, "rank")
FOLLOW_THRESHOLDED_RANK_SQL = _superstep_sql(20, 0.3, "out", 0.1, True, 0.85, "rank")
FOLLOW_THRESHOLDED_RANK_STRICT_SQL = _superstep_sql(20, 0.3, "out", 0.5, True, 0.85, "rank")
FOLLOW_STATE_FLOW_SQL = _superstep_sql(6, 1.0, "either", None, False, 1.0, "state")
FOLLOW_STATE_FLOW_OUT_SQL = _superstep_sql(6, 1.0, "out", None, False, 1.0, "state")

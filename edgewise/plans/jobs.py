"""Whole jobs from raw text to written result tables.

Every job follows the same shape:

1. parse the text lines with the validating reader, writing the typed rows
   and a quarantine table (file, line number, reason) under the job folder;
2. write the sizes it is about to iterate over to ``<folder>/graph`` or
   ``<folder>/load/report``;
3. run the iterative model with its state saved every ``save_every``
   rounds, so a job that is stopped (or loses its driver) and is started
   again over the same input resumes at the last saved round instead of
   round 0; a run over other input never takes that state;
4. write the result table to ``<folder>/result`` (overwriting), delete the
   saved rounds, and return the table as read back from there.

Without a job folder, tables go to a fresh folder under the session's
checkpoint directory, and saved rounds to a place there that a restarted
job finds again.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.operators.components import connected_components
from edgewise.operators.graph import graph_counts
from edgewise.operators.hops import nearest_start
from edgewise.operators.iterate import SavedRounds, materialize, runs_folder, scratch_folder
from edgewise.operators.reach import reach
from edgewise.plans import factor, rank
from edgewise.plans.text_loads import follow_lines, load_edge_list, load_ratings, rating_lines
from edgewise.sources.sink import write_and_read_back, write_result
from edgewise.sources.tables import follow_edges, read_table, trust_seeds
from edgewise.streaming.current_follows import current_follows, pair_times

log = logging.getLogger(__name__)

JOB_ROUNDS = 2000
D = factor.D


def _finish(result: DataFrame, folder: str, saved: SavedRounds) -> DataFrame:
    """Write the result table, then delete the run's saved rounds, which nothing needs any more."""
    out = write_and_read_back(result, f"{folder}/result")
    saved.clear()
    return out


def _load_follow_graph(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    load = load_edge_list(follow_lines(spark, data_dir), f"{folder}/load")
    edges = load.edges.select("src", "dst")
    counts = graph_counts(edges).first().asDict()
    write_result(spark.createDataFrame([counts]), f"{folder}/graph")
    log.info("follow graph from text: %s lines %s, graph %s", folder, load.report, counts)
    return edges


def pagerank_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                 rounds: int = JOB_ROUNDS, save_every: int = 100) -> DataFrame:
    """Edge-list text -> validated follow multigraph -> static PageRank -> rank table (id, rank)."""
    saves, folder = folder or runs_folder(spark), folder or scratch_folder(spark, "pagerank-job")
    edges = _load_follow_graph(spark, data_dir, folder)
    state, done, saved = rank.saved_rank_run(edges, f"{saves}/state", rounds, save_every=save_every)
    log.info("pagerank job: %d rounds done", done)
    return _finish(state.select("id", "rank"), folder, saved)


def trustrank_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                  rounds: int = JOB_ROUNDS, save_every: int = 100) -> DataFrame:
    """Edge-list text plus vetted seeds -> TrustRank -> trust table (id, rank)."""
    saves, folder = folder or runs_folder(spark), folder or scratch_folder(spark, "trustrank-job")
    edges = _load_follow_graph(spark, data_dir, folder)
    state, done, saved = rank.saved_rank_run(edges, f"{saves}/state", rounds, seeds=trust_seeds(spark, data_dir),
                                      save_every=save_every)
    log.info("trustrank job: %d rounds done", done)
    return _finish(state.select("id", "rank"), folder, saved)


def trust_hops(spark: SparkSession, data_dir: str, folder: str | None = None, least: float = 0.5) -> DataFrame:
    """Edge-list text plus vetted seeds -> hops from each account to the nearest one with a score of ``least`` or more, and that one."""
    edges = load_edge_list(follow_lines(spark, data_dir), f"{folder or scratch_folder(spark, 'trust-hops')}/load").edges
    trusted = trust_seeds(spark, data_dir).where(F.col("score") >= least)
    return nearest_start(edges, trusted).withColumnRenamed("start", "seed")


def _settled_ranks(edges: DataFrame, folder: str, name: str) -> DataFrame:
    """Final ranks of the edges' accounts, written to ``folder/name``, next to the size of the graph."""
    write_result(graph_counts(edges), f"{folder}/{name}-graph")
    state, _, saved = rank.saved_rank_run(edges, f"{folder}/state", JOB_ROUNDS)
    out = write_and_read_back(state, f"{folder}/{name}")
    saved.clear()
    return out


def rank_refresh_job(spark: SparkSession, data_dir: str, folder: str | None = None, until: str = "2026-01-01 00:00:00 UTC") -> DataFrame:
    """Final ranks over the follows loaded before ``until``, then over all, in one folder: (id, old_rank, rank)."""
    folder = folder or scratch_folder(spark, "rank-refresh")
    follows = read_table(spark, data_dir, "follows")
    old = _settled_ranks(follows.where(F.col("loaded_at") < F.lit(until).cast("timestamp")).select("src", "dst"), folder, "before")
    new = _settled_ranks(follows.select("src", "dst"), folder, "after")
    return new.join(old.withColumnRenamed("rank", "old_rank"), "id", "left").select("id", "old_rank", "rank")


def current_rank_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Final ranks of the accounts that follows which haven't ended connect."""
    times = pair_times(read_table(spark, data_dir, "follows"), read_table(spark, data_dir, "unfollows"))
    return _settled_ranks(materialize(current_follows(times).select("src", "dst")), folder or scratch_folder(spark, "current-rank"), "ranks")


def post_reach_job(spark: SparkSession, data_dir: str, folder: str | None = None, hops: int = 3) -> DataFrame:
    """About how many accounts see an account's post when its followers pass it on, ``hops`` times in all (id, reach)."""
    return write_and_read_back(reach(follow_edges(spark, data_dir), hops), f"{folder or scratch_folder(spark, 'post-reach')}/result")


def components_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Edge-list text -> validated follow graph -> groups of accounts that follows connect (id, component, size)."""
    folder = folder or scratch_folder(spark, "components-job")
    edges = load_edge_list(follow_lines(spark, data_dir), f"{folder}/load").edges
    members = connected_components(edges)
    sizes = members.groupBy("component").agg(F.count("*").alias("size"))
    return write_and_read_back(members.join(sizes, "component").select("id", "component", "size"), f"{folder}/result")


def _load_rating_graph(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    load = load_ratings(rating_lines(spark, data_dir), f"{folder}/load")
    log.info("rating graph from text: %s lines %s", folder, load.report)
    return load.edges.select("src", "dst", "rating")


def sgd_job(spark: SparkSession, data_dir: str, folder: str | None = None,
            rounds: int = JOB_ROUNDS, save_every: int = 100) -> DataFrame:
    """Ratings text -> full-batch gradient factorization (d = 8, gamma = lambda = 0.001) -> factors."""
    saves, folder = folder or runs_folder(spark), folder or scratch_folder(spark, "sgd-job")
    edges = _load_rating_graph(spark, data_dir, folder)
    state, done, _, saved = factor.saved_factor_run("sgd", edges, f"{saves}/state", rounds, d=D,
                                             save_every=save_every, gamma=0.001, lam=0.001)
    log.info("sgd job: %d rounds done", done)
    return _finish(state.select(F.col("id").alias("vertex_id"), "factors"), folder, saved)


def als_job(spark: SparkSession, data_dir: str, folder: str | None = None,
            rounds: int = JOB_ROUNDS, save_every: int = 100) -> DataFrame:
    """Ratings text -> alternating least squares (d = 8, lambda = 0.01 per own count) -> factors."""
    saves, folder = folder or runs_folder(spark), folder or scratch_folder(spark, "als-job")
    edges = _load_rating_graph(spark, data_dir, folder)
    state, done, _, saved = factor.saved_factor_run("als", edges, f"{saves}/state", rounds, d=D,
                                             save_every=save_every, lam=0.01)
    log.info("als job: %d rounds done", done)
    return _finish(state.select(F.col("id").alias("vertex_id"), "factors"), folder, saved)


SVDPP_JOB_RATE = 1e-40


def svdpp_job(spark: SparkSession, data_dir: str, folder: str | None = None,
              rounds: int = JOB_ROUNDS, save_every: int = 100, rate: float = SVDPP_JOB_RATE) -> DataFrame:
    """Ratings text -> SVD++ (d = 8, every learning rate ``rate``, clamp 0..5) -> model table."""
    saves, folder = folder or runs_folder(spark), folder or scratch_folder(spark, "svdpp-job")
    edges = _load_rating_graph(spark, data_dir, folder)
    state, done, mu, saved = factor.saved_factor_run(
        "svdpp", edges, f"{saves}/state", rounds, d=D, save_every=save_every, lo=0.0, hi=5.0,
        gamma1=rate, gamma2=rate, gamma6=rate, gamma7=rate)
    log.info("svdpp job: %d rounds done", done)
    model = state.select(F.col("id").alias("vertex_id"), "v1", "v2", "bias", "norm",
                         F.lit(mu).cast("double").alias("mu"))
    return _finish(model, folder, saved)

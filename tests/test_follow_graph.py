"""Follow-graph tables against their SQL models on DuckDB (sf0.01)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edgewise.operators.graph import graph_counts
from edgewise.plans import follow_graph as fg
from tests.compare import assert_same_rows, duck

CASES = [
    (fg.follow_vertex_set, fg.FOLLOW_VERTEX_SET_SQL, ["id"]),
    (fg.follow_out_degrees, fg.FOLLOW_OUT_DEGREES_SQL, ["id"]),
    (fg.follow_edge_weights, fg.FOLLOW_EDGE_WEIGHTS_SQL, None),
    (fg.follow_initial_ranks, fg.FOLLOW_INITIAL_RANKS_SQL, ["id"]),
    (fg.follow_graph_counts, fg.FOLLOW_GRAPH_COUNTS_SQL, None),
    (fg.follow_out_degree_roundtrip, fg.FOLLOW_OUT_DEGREE_ROUNDTRIP_SQL, ["id"]),
    (fg.follow_total_degrees, fg.FOLLOW_TOTAL_DEGREES_SQL, ["id"]),
    (fg.follow_first_round_mass, fg.FOLLOW_FIRST_ROUND_MASS_SQL, ["id"]),
    (fg.follow_source_triplets, fg.FOLLOW_SOURCE_TRIPLETS_SQL, None),
    (fg.follow_threshold_messages, fg.FOLLOW_THRESHOLD_MESSAGES_SQL, ["id"]),
    (fg.follow_active_out_edges, fg.FOLLOW_ACTIVE_OUT_EDGES_SQL, None),
    (fg.follow_active_either_edges, fg.FOLLOW_ACTIVE_EITHER_EDGES_SQL, None),
    (fg.follow_seeded_vertices, fg.FOLLOW_SEEDED_VERTICES_SQL, ["id"]),
    (fg.follow_one_rank_round, fg.FOLLOW_ONE_RANK_ROUND_SQL, ["id"]),
    (fg.follow_one_trust_round, fg.FOLLOW_ONE_TRUST_ROUND_SQL, ["id"]),
    (fg.follow_in_out_ratio, fg.FOLLOW_IN_OUT_RATIO_SQL, ["id"]),
    (fg.follow_trust_scores, fg.FOLLOW_TRUST_SCORES_SQL, ["id"]),
    (fg.follow_triangle_counts, fg.FOLLOW_TRIANGLE_COUNTS_SQL, ["id"]),
    (fg.follow_pagerank, fg.FOLLOW_PAGERANK_SQL, ["id"]),
    (fg.follow_pagerank_distinct, fg.FOLLOW_PAGERANK_DISTINCT_SQL, ["id"]),
    (fg.follow_trustrank, fg.FOLLOW_TRUSTRANK_SQL, ["id"]),
    (fg.follow_trustrank_textbook, fg.FOLLOW_TRUSTRANK_TEXTBOOK_SQL, ["id"]),
    (fg.follow_pagerank_resumed, fg.FOLLOW_PAGERANK_RESUMED_SQL, ["id"]),
    (fg.follow_accumulating_rank, fg.FOLLOW_ACCUMULATING_RANK_SQL, ["id"]),
    (fg.follow_thresholded_rank, fg.FOLLOW_THRESHOLDED_RANK_SQL, ["id"]),
    (fg.follow_thresholded_rank_strict, fg.FOLLOW_THRESHOLDED_RANK_STRICT_SQL, ["id"]),
    (fg.follow_state_flow, fg.FOLLOW_STATE_FLOW_SQL, ["id"]),
    (fg.follow_state_flow_out, fg.FOLLOW_STATE_FLOW_OUT_SQL, ["id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_model(spark, small_dir, fn, sql, key):
    assert_same_rows(fn(spark, small_dir), duck(small_dir, sql), key)


def test_canonical_placement_keeps_rows_and_pairs_together(spark, small_dir):
    placed = fg.follow_edges_placed(spark, small_dir)
    edges = spark.read.parquet(f"{small_dir}/follows.parquet").select("src", "dst")
    assert placed.select("src", "dst").exceptAll(edges).count() == 0
    assert edges.exceptAll(placed.select("src", "dst")).count() == 0
    per_pair = (placed.groupBy(F.least("src", "dst"), F.greatest("src", "dst"))
                .agg(F.countDistinct("part").alias("parts")))
    assert per_pair.where("parts > 1").count() == 0
    assert placed.where("part < 0 or part >= 200").count() == 0


def test_roundtrip_twice_same_contents(spark, small_dir, tmp_path):
    folder = str(tmp_path / "deg")
    once = fg.follow_out_degree_roundtrip(spark, small_dir, folder).collect()
    twice = fg.follow_out_degree_roundtrip(spark, small_dir, folder).collect()
    assert sorted(once) == sorted(twice)


def test_counting_a_graph_copies_no_edge_for_each_count(spark):
    got = graph_counts(spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1)], "src long, dst long"))
    assert tuple(got.first()) == (3, 4, 1, 3)
    assert "Expand" not in got._jdf.queryExecution().optimizedPlan().toString()

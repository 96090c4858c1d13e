"""Connectivity, past-date trust rank, the top-accounts report and the strict readers."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from edgewise.operators.components import connected_components
from edgewise.operators.triangles import triangle_counts
from edgewise.plans import follow_graph
from edgewise.sources.text_lines import classify_rating_lines, strict_edges, strict_ratings


def smallest_reachable(edges):
    label = {v: v for e in edges for v in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (7, 3), (7, 3), (-5, 300)]
    got = connected_components(spark.createDataFrame(edges + [(None, 1)], "src long, dst long"))
    assert {r["id"]: r["component"] for r in got.collect()} == smallest_reachable(edges)


def test_components_without_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_trustrank_of_a_late_date_is_trustrank(spark, tiny_dir):
    late = follow_graph.follow_trustrank_reviewed(spark, tiny_dir, "2100-01-01 00:00:00 UTC", rounds=3)
    now = {r["id"]: r["rank"] for r in follow_graph.follow_trustrank(spark, tiny_dir, rounds=3).collect()}
    assert {r["id"]: r["rank"] for r in late.collect()} == pytest.approx(now)


def test_top_accounts(spark, tiny_dir):
    ranks = sorted((-round(r["rank"], 9), r["id"]) for r in follow_graph.follow_pagerank(spark, tiny_dir).collect())
    followed = Counter(r["dst"] for r in spark.read.parquet(f"{tiny_dir}/follows.parquet").select("dst").collect())
    got = follow_graph.follow_top_accounts(spark, tiny_dir, k=20).orderBy("place").collect()
    assert [(r["place"], r["id"], r["in_degree"]) for r in got] == [(n, i, followed[i]) for n, (_, i) in enumerate(ranks[:20], 1)]


def lines(spark, *texts):
    return spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts)], "line_id long, file string, line_no int, text string")


@pytest.mark.parametrize("read, bad", [(strict_edges, "1"), (strict_ratings, "1\t2")])
def test_strict_readers_fail_whatever_is_read(spark, read, bad):
    for use in (lambda df: df.count(), lambda df: df.select("dst").collect()):
        with pytest.raises(SparkRuntimeException, match="malformed"):
            use(read(lines(spark, "1\t2\t3", bad)))


def test_rating_ids_may_not_end_in_a_line_break(spark):
    got = classify_rating_lines(lines(spark, "12\r\t3\t4", "12\t3\r\t4", "12\t3\t4\r")).orderBy("line_id").collect()
    assert [r["reason"] for r in got] == ["bad_user", "bad_item", None]


def test_triangles_ignore_direction_repeats_and_loops(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 5)], "src long, dst long")
    got = [tuple(r) for r in triangle_counts(edges).orderBy("id").collect()]
    assert got == [(1, 2, 1, 1.0), (2, 2, 1, 1.0), (3, 3, 1, pytest.approx(1 / 3)), (4, 1, 0, 0.0), (5, 0, 0, 0.0)]
    assert triangle_counts(edges.limit(0)).count() == 0

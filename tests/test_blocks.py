"""Long runs over edges in blocks against the numpy versions, on small graphs with repeats, loops, sinks and a hub."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from edgewise.operators.blocks import LinkBlocks, arrays, joined
from edgewise.plans import factor, rank
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def follows():
    rng = np.random.default_rng(5)
    src, dst = rng.integers(1, 60, 400), rng.integers(1, 80, 400)
    dst[:120] = 7
    return pd.DataFrame({"src": src, "dst": dst})


@pytest.fixture(scope="module")
def ratings():
    rng = np.random.default_rng(6)
    return pd.DataFrame({"src": 2 * rng.integers(1, 40, 300), "dst": 2 * rng.integers(1, 12, 300) + 1, "rating": rng.integers(1, 11, 300) / 2})


def test_pagerank_ends_once_no_round_changes_a_bit(spark, follows):
    run = rank.RankRounds(spark.createDataFrame(follows), partitions=3)
    run.start()
    assert not run.advance(10)
    assert run.advance(1990)
    assert_same_rows(run.table(), brute.pagerank(follows, 2000), ["id"], rel=1e-12)


def test_trustrank_of_many_rounds(spark, follows):
    seeds = pd.DataFrame({"vertex_id": np.arange(1, 40), "score": np.linspace(0, 1, 39)})
    given = spark.createDataFrame(seeds).withColumnRenamed("vertex_id", "id")
    assert_same_rows(rank.trustrank(spark.createDataFrame(follows), given, 150, partitions=3), brute.trustrank(follows, seeds, 150), ["id"], rel=1e-11)


@pytest.mark.parametrize("partitions", [1, 3])
@pytest.mark.parametrize("model", ["sgd", "als", "svdpp"])
def test_factors_of_many_rounds(spark, ratings, model, partitions, tmp_path):
    got = factor.saved_factor_run(model, spark.createDataFrame(ratings), str(tmp_path), 60, partitions=partitions)[0]
    expected = brute.svdpp(ratings, 60)[0].drop(columns="mu") if model == "svdpp" else getattr(brute, model)(ratings, 60)
    assert_same_rows(got.withColumnRenamed("id", "vertex_id"), expected, ["vertex_id"], rel=1e-6, abs_=1e-8)


def test_rounds_of_a_single_block_share_a_stage(spark, follows):
    run = rank.RankRounds(spark.createDataFrame(follows), partitions=1)
    run.start()
    spark.sparkContext.setJobGroup("rounds", "60 rounds")
    run.advance(60)
    tracker = spark.sparkContext.statusTracker()
    ran = {s for job in tracker.getJobIdsForGroup("rounds") for s in tracker.getJobInfo(job).stageIds if (i := tracker.getStageInfo(s)) and i.numCompletedTasks}
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(ran) < 10


def test_each_task_deals_a_block_one_record_and_no_row_is_lost(spark):
    rows = spark.range(0, 10_000, numPartitions=2).selectExpr("id", "id * 0.5D as half")
    blocks = arrays(rows, "id", 3, "rows").groupByKey(3).mapValues(list).collect()
    assert len(blocks) == 3 and all(len(found) == 2 for _, found in blocks)
    parts = [joined(dict(found), "rows") for _, found in blocks]
    ids = np.concatenate([p["id"] for p in parts])
    assert sorted(ids) == list(range(10_000)) and (np.concatenate([p["half"] for p in parts]) == ids / 2).all()


def test_an_svdpp_round_sends_an_item_only_what_differs_between_its_ratings(spark, ratings):
    links = LinkBlocks(spark.createDataFrame(ratings), "rating", 1)
    run = factor.svdpp_rounds(links, 2.5)
    run.start()
    block, own = links.blocks.first()[1][1], run.state.first()[1][1]
    own, sent = run.opening(block, own, {})
    _, sent = run.works[0](block, own, dict(sent))
    assert [sums.shape for _, sums in sent] == [(ratings["dst"].nunique(), 8 + 3)]


@pytest.mark.parametrize("model", ["als", "svdpp"])
def test_what_is_made_anew_in_a_round_does_not_travel_between_its_steps(spark, ratings, model):
    links = LinkBlocks(spark.createDataFrame(ratings), "rating", 1)
    run = factor.als_rounds(links) if model == "als" else factor.svdpp_rounds(links, 2.5)
    run.start()
    block, own = links.blocks.first()[1][1], run.state.first()[1][1]
    own, sent = run.opening(block, own, {})
    for work in run.works:
        own, sent = work(block, own, dict(sent))
        assert len(own.get("v2" if model == "svdpp" else "factors", ())) <= ratings["dst"].nunique()


def test_a_state_made_in_blocks_equals_the_table(spark, ratings):
    edges = spark.createDataFrame(ratings)
    run = factor.svdpp_rounds(LinkBlocks(edges, "rating", 3), 2.5)
    run.start()
    assert_same_rows(run.table(), factor.svdpp_initial(edges, 2.5).toPandas(), ["id"], rel=1e-12)

"""Jobs on the follow graph as it stands: current follows from streams, settled ranks, hops to trusted accounts, grid placement."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from edgewise.plans import follow_graph, jobs
from edgewise.plans.text_loads import EDGE_LIST_LOAD_SQL
from tests import brute
from tests.compare import assert_same_rows, duck
from tests.test_supersteps import breadth_first


def _made(folder):
    folder.mkdir(parents=True, exist_ok=True)
    return folder


def test_refreshed_ranks_do_not_depend_on_the_first_run(spark, tiny_dir, tmp_path):
    got = jobs.rank_refresh_job(spark, tiny_dir, str(tmp_path))
    old = brute.pagerank(duck(tiny_dir, "select src, dst from follows where loaded_at < '2026-01-01'"), 600).rename(columns={"rank": "old_rank"})
    new = brute.pagerank(duck(tiny_dir, "select src, dst from follows"), 600)
    expected = new.merge(old, on="id", how="left")[["id", "old_rank", "rank"]]
    assert expected["old_rank"].isna().any()
    assert_same_rows(got.fillna(-1.0), expected.fillna(-1.0), ["id"], rel=1e-9)
    assert not [f for f in (tmp_path / "state").rglob("*.parquet")]


def test_hops_to_trusted_accounts(spark, tiny_dir):
    edges = list(duck(tiny_dir, EDGE_LIST_LOAD_SQL)[["src", "dst"]].itertuples(index=False, name=None))
    trusted = duck(tiny_dir, "select vertex_id from trust_seeds where score >= 0.5")["vertex_id"].tolist()
    got = jobs.trust_hops(spark, tiny_dir)
    assert got.dtypes == [("id", "bigint"), ("hops", "int"), ("seed", "bigint")]
    rows = got.collect()
    assert {r["id"]: (r["hops"], r["seed"]) for r in rows} == breadth_first(edges, trusted) and len(rows) == len({r["id"] for r in rows})


def test_grid_bounds_the_partitions_of_every_account(spark, small_dir):
    placed = follow_graph.follow_edges_on_grid(spark, small_dir).withColumn("lies in", F.spark_partition_id()).toPandas()
    assert (placed["part"] == placed["lies in"]).all() and placed["part"].between(0, 255).all()
    assert sorted(zip(placed["src"], placed["dst"])) == sorted(duck(small_dir, "select src, dst from follows").itertuples(index=False, name=None))
    touched = pd.concat([placed[["src", "part"]].rename(columns={"src": "id"}), placed[["dst", "part"]].rename(columns={"dst": "id"})])
    assert touched.groupby("id")["part"].nunique().max() <= 31
    for end, cell in (("src", placed["part"] // 16), ("dst", placed["part"] % 16)):
        assert (cell.groupby(placed[end]).nunique() == 1).all()
        sizes = placed.groupby(cell)[end].nunique()
        assert len(sizes) == 16 and (placed[end].nunique() < 2000 or sizes.between(placed[end].nunique() / 32, placed[end].nunique() / 8).all())

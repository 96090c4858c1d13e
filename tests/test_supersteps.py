"""Supersteps with messages to both ends of an edge, and the search for the nearest start."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from edgewise.operators.hops import nearest_start
from edgewise.operators.pregel import exchange


def breadth_first(edges, starts):
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    found, edge = {s: (0, s) for s in starts if s in near}, set(starts) & set(near)
    while edge:
        reached = defaultdict(list)
        for v in edge:
            for w in near[v]:
                if w not in found:
                    reached[w].append((found[v][0] + 1, found[v][1]))
        found |= {w: min(x) for w, x in reached.items()}
        edge = set(reached)
    return {v: found.get(v, (None, None)) for v in near}


@pytest.mark.parametrize("seed", range(3))
def test_nearest_start_on_chains_loops_and_random_graphs(spark, seed):
    rng = random.Random(seed)
    edges = [(i + 1, i) if rng.random() < 0.5 else (i, i + 1) for i in range(12)]  # a chain with edges of either direction
    edges += [(100 + i, 100 + (i + 1) % 9) for i in range(9)] + [(200, 201), (201, 202), (300, 300)]
    edges += [(rng.randrange(400, 480), rng.randrange(400, 480)) for _ in range(70)]
    starts = [0, 104, 101, 300, 999, *rng.sample(range(400, 480), 4)]
    got = nearest_start(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame([(s,) for s in starts], "id long"))
    rows = got.collect()
    assert len(rows) == len({r["id"] for r in rows}) and {r["id"]: (r["hops"], r["start"]) for r in rows} == breadth_first(edges, starts)


def test_a_search_over_a_long_chain_takes_fewer_jobs_than_hops(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    spark.sparkContext.setJobGroup("chain", "40 hops")
    got = nearest_start(edges, spark.createDataFrame([(0,)], "id long"), partitions=3)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("chain")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < 40 and sorted(tuple(r) for r in got.collect()) == [(i, i, 0) for i in range(41)]


def plain_exchange(edges, x, direction, steps):
    """The same supersteps as below over dictionaries."""
    active = set(x)
    for _ in range(steps):
        inbox = defaultdict(int)
        for a, b in edges:
            if {"out": a in active, "in": b in active, "either": a in active or b in active}[direction]:
                if x[a] > x[b]:
                    inbox[b] += x[a] - x[b]
                if x[b] % 2:
                    inbox[a] += x[b] % 3
        x = {v: (x[v] + inbox[v]) % 1000 if v in inbox else x[v] for v in x}
        active = set(inbox)
    return x


@pytest.mark.parametrize("direction", ["out", "in", "either"])
def test_exchange_matches_a_plain_version(spark, direction):
    rng = random.Random(4)
    edges = [(rng.randrange(30), rng.randrange(30)) for _ in range(60)]
    x = {v: (v * 37) % 50 for e in edges for v in e}
    s, d = F.col("src_x"), F.col("dst_x")
    got = exchange(spark.createDataFrame(edges, "src long, dst long"), spark.createDataFrame(list(x.items()), "id long, x long"),
                   vprog={"x": (F.col("x") + F.col("msg")) % 1000}, to_dst=s - d, to_dst_when=s > d, to_src=d % 3, to_src_when=d % 2 == 1,
                   direction=direction, max_iter=4, partitions=3)
    assert {r["id"]: r["x"] for r in got.collect()} == plain_exchange(edges, x, direction, 4)

"""Reach of a post, against a search over all accounts."""

from __future__ import annotations

from collections import defaultdict
from edgewise.plans import jobs
from tests.compare import duck


def exact_reach(edges, hops):
    followers = defaultdict(set)
    for a, b in edges:
        followers[b].add(a)
    out = {}
    for v in {x for e in edges for x in e}:
        seen, last = {v}, {v}
        for _ in range(hops):
            last = set().union(*(followers[x] for x in last)) - seen
            seen |= last
        out[v] = len(seen) - 1
    return out


def test_reach_of_all_accounts(spark, small_dir, tmp_path):
    got = jobs.post_reach_job(spark, small_dir, str(tmp_path))
    assert got.dtypes == [("id", "bigint"), ("reach", "double")]
    exact = exact_reach(list(duck(small_dir, "select src, dst from follows").itertuples(index=False, name=None)), 3)
    rows = {r["id"]: r["reach"] for r in got.collect()}
    assert rows.keys() == exact.keys()
    assert all(abs(rows[v] - n) <= 0.2 * n for v, n in exact.items())

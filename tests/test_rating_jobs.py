"""Recommendations and the choice of a model against plain versions over all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from edgewise.operators.best_products import best_products
from edgewise.plans import factor
from tests.compare import duck

EDGES = "select user_id * 2 as src, item_id * 2 + 1 as dst, rating from ratings where rating is not null"


@pytest.mark.parametrize("block_items, queries_a_task", [(7, 10), (40, 1000), (1000, 1000)])
def test_best_products_of_all_pairs_with_ties(spark, block_items, queries_a_task):
    rng = np.random.default_rng(5)
    users = {int(u): rng.integers(-2, 3, 3).astype(float) for u in rng.choice(10**12, 60, replace=False)}
    items = {int(i): rng.integers(-2, 3, 3) * float(rng.choice([0, 1, 1, 5])) for i in rng.choice(10**12, 90, replace=False)}
    first, ids = next(iter(users)), list(items)
    skip = [(first, i) for i in ids[:85]] + [(u, i) for u in users for i in rng.choice(ids, 9)] + [(first, ids[0]), (4, ids[0]), (first, 5)]
    skip = [(int(u), int(i)) for u, i in skip]
    got = defaultdict(list)
    for r in best_products(*(spark.createDataFrame([(k, v.tolist()) for k, v in t.items()], f"{name} long, factors array<double>") for name, t in (("query", users), ("item", items))),
                           spark.createDataFrame(skip, "query long, item long"), 10, 6, block_items, queries_a_task).collect():
        got[r["query"]].append((r["place"], r["item"], r["score"]))
    for u, v in users.items():
        ranked = sorted((-float(v @ w), i) for i, w in items.items() if (u, i) not in set(skip))[:10]
        assert sorted(got[u]) == [(n + 1, i, -s) for n, (s, i) in enumerate(ranked)]
    assert len(got[first]) <= 5


def test_best_products_without_items_or_queries(spark):
    none, one = (spark.createDataFrame(rows, "query long, factors array<double>") for rows in ([], [(1, [2.0])]))
    skip = spark.createDataFrame([], "query long, item long")
    assert best_products(one, none.withColumnRenamed("query", "item"), skip).count() == 0
    assert best_products(none, one.withColumnRenamed("query", "item"), skip).count() == 0


def test_models_trained_together_equal_models_trained_alone(spark, tiny_dir):
    sizes, ridges = (4, 8), (0.1, 1.0)
    edges = spark.createDataFrame(duck(tiny_dir, EDGES))
    together = factor.als_models(edges, sizes, ridges, 2, partitions=3).toPandas()
    assert len(together) == 4 * edges.selectExpr("explode(array(src, dst)) as id").distinct().count()
    for (d, reg), rows in together.groupby(["d", "reg"]):
        alone = factor.als(edges, 2, d, reg).toPandas().set_index("id")["factors"]
        for v, f in zip(rows["id"], rows["factors"]):
            assert np.allclose(f, alone[v], rtol=1e-7, atol=1e-9)

"""Factorization and supersteps where one vertex has half of all edges."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from edgewise.plans import factor
from tests import brute
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def ratings():
    """Made-up ratings, half of them of one item and a third by one user."""
    rng = random.Random(8)
    rows = [(2 * (7 if rng.random() < 0.33 else rng.randrange(60)), 2 * (5 if rng.random() < 0.5 else rng.randrange(40)) + 1, rng.randrange(1, 11) / 2)
            for _ in range(2000)]
    return pd.DataFrame(rows, columns=["src", "dst", "rating"])


def test_models_do_not_depend_on_how_hot_vertices_are_split(spark, ratings):
    edges = spark.createDataFrame(ratings)
    for got, expected in ((factor.sgd(edges, 2, partitions=8), brute.sgd(ratings, 2)), (factor.als(edges, 2, partitions=8), brute.als(ratings, 2)),
                          (factor.svdpp(edges, 2, partitions=8)[0], brute.svdpp(ratings, 2)[0])):
        expected = expected.drop(columns=[c for c in expected.columns if c == "mu"])
        assert_same_rows(got.withColumnRenamed("id", "vertex_id"), expected, ["vertex_id"], rel=1e-7)

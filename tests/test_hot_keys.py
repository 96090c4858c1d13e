"""Joins and running totals where one key holds most rows."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from edgewise.operators.hot_keys import join_lookup, running_totals


def test_lookup_join_equals_a_plain_one_with_hot_and_missing_keys(spark):
    rng = random.Random(1)
    keys = [7] * 500 + [None] * 40 + [rng.randrange(300) for _ in range(400)]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    table = spark.createDataFrame([(k, k * 2) for k in range(200)], "key long, value long")
    for how in ("inner", "left"):
        got = join_lookup(rows, table, "key", how, share=50).select("row", "key", "value")
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, rows.join(table, "key", how).select("row", "key", "value").collect()))


def test_running_totals_of_keys_that_span_tasks(spark):
    rng = random.Random(2)
    given = [(rng.choice([1, 1, 1, 2, 3, None]), i, rng.randrange(100)) for i in range(3000)]
    rng.shuffle(given)
    rows = spark.createDataFrame(given, "key long, at long, value long")
    got = running_totals(rows, "key", ["at"], {"position": F.lit(1), "total": F.col("value")})
    assert got.columns == ["key", "at", "value", "position", "total"]
    sums, counts = defaultdict(int), defaultdict(int)
    for key, at, value, position, total in sorted(got.collect(), key=lambda r: r["at"]):
        sums[key] += value
        counts[key] += 1
        assert (position, total) == (counts[key], sums[key])
    assert sum(counts.values()) == len(given)

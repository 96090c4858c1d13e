"""Joins and running totals for keys that may hold a large share of all rows.

A plain join or window sends all rows of a key to one task. These operators bound what a task gets: the few keys
above a set share of the rows are told apart first, or a key's rows are spread over many tasks by their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.saved import SavedTables

#: A key is hot with more than one row in so many, so that fewer than this many keys can be hot.
SHARE = 1000


def hot_keys(rows: DataFrame, key: str, share: int = SHARE) -> DataFrame:
    """(key, n) of the keys with more than 1/share of all rows, fewer than `share` of them; null is no key."""
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n"))
    total = rows.agg((F.count("*") / share).alias("most")).first()["most"]
    return counts.where(F.col("n") > total)


def join_lookup(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", share: int = SHARE) -> DataFrame:
    """rows joined with a table that has at most one row a key, however many rows share one.

    The table's rows for hot keys are fewer than `share` and go to every task; the other keys are joined by a
    shuffle. `rows` is read several times, so it should be a saved table.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    hot = hot_keys(rows, key, share).select(key, F.lit(True).alias("is hot"))
    marked = rows.join(F.broadcast(hot), key, "left").withColumn("is hot", F.coalesce("is hot", F.col(key).isNull()))  # no key, no match
    few = table.join(F.broadcast(hot), key, "left_semi")
    split = marked.where("`is hot`").join(F.broadcast(few), key, how)
    return split.unionByName(marked.where("not `is hot`").join(table, key, how)).drop("is hot")


def running_totals(rows: DataFrame, key: str, order: list[str], totals: dict[str, Column]) -> DataFrame:
    """rows with a running total for each of `totals`, over the rows of the same key up to and including the own.

    Rows are sorted by key and order over all tasks, nulls first, so that those of a hot key lie in several. Each task adds
    up its own share, and the sums of the tasks before it follow from one row a task and key. Rows that are equal in
    key and order come in any order, but in one and the same for all totals. The sums are written to a table.
    """
    placed = SavedTables(rows.sparkSession, "totals").save(rows.orderBy(key, *order).withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("share", F.shiftright("place", 33))
    sums = placed.select(key, "share", *[c.alias(n) for n, c in totals.items()]).groupBy(key, "share").agg(*[F.sum(n).alias(f"{n} before") for n in totals])
    earlier = Window.partitionBy(key).orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(F.col(key).alias("their key"), F.col("share").alias("their share"), *[F.coalesce(F.sum(f"{n} before").over(earlier), F.lit(0)).alias(f"{n} before") for n in totals])
    upto = Window.partitionBy(key, "share").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({n: F.sum(c).over(upto) for n, c in totals.items()})
    joined = summed.join(before, F.col(key).eqNullSafe(F.col("their key")) & (F.col("share") == F.col("their share")))
    return joined.select(*[F.col(f"`{c}`") for c in rows.columns if c not in totals], *[(F.col(n) + F.col(f"{n} before")).alias(n) for n in totals])

"""The items whose vectors have the highest dot products with each query's vector, without listing all pairs.

Items are numbered by falling length of their vectors and cut into blocks. Every query meets the first block, which
has the longest ones. A dot product is no more than the product of the two lengths, so the worst of the k items found
there tells which further blocks may hold a better one. Most queries need few of them. What a task gets is bounded: one
block of items and a share of the queries that need it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.graph import dense_index
from edgewise.operators.iterate import cut

BLOCK_ITEMS = 1 << 14
QUERIES_A_TASK = 1 << 16
_TILE = 256


def _length(v: Column) -> Column:
    return F.sqrt(F.aggregate(F.transform(v, lambda x: x * x), F.lit(0.0), lambda a, b: a + b))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def highest(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k highest scores of each row, of equal ones those further left; -inf never counts."""
    taken = scores > -np.inf
    if scores.shape[1] > k:
        least = np.partition(scores, -k, axis=1)[:, -k, None]
        equal = scores == least
        over = scores > least
        room = k - over.sum(axis=1, keepdims=True)
        taken &= over | equal & (np.cumsum(equal, axis=1, dtype=np.int32) <= room)
    return np.nonzero(taken)


def _search(asks: DataFrame, items: DataFrame, k: int, digits: int, queries_a_task: int) -> DataFrame:
    """(query, item, score) of the k best items for each of `asks`, which name a query, its vector, a block and items to skip there."""
    shares = asks.groupBy("block").agg(F.ceil(F.count("*") / queries_a_task).alias("shares"))  # one row a block
    asked = asks.join(F.broadcast(shares), "block").withColumn("share", F.pmod(F.xxhash64("query"), "shares"))
    copied = items.join(F.broadcast(shares), "block").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))

    def best(some: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("item")
        ids, vectors, wanted = block["item"].to_numpy(), _matrix(block["vector"]), some["query"].to_numpy()
        out = [(wanted[:0], ids[:0], np.zeros(0))]
        for begin in range(0, len(wanted), _TILE):
            tile = some.slice(begin, _TILE)
            scores = np.round(_matrix(tile["factors"]) @ vectors.T, digits)
            scores[~np.isfinite(scores)] = -np.inf
            sizes = pc.fill_null(pc.list_value_length(tile["skip"]), 0).to_numpy()
            scores[np.repeat(np.arange(len(tile)), sizes), np.searchsorted(ids, pc.list_flatten(tile["skip"]).to_numpy())] = -np.inf
            row, column = highest(scores, k)
            out.append((wanted[begin + row], ids[column], scores[row, column]))
        return pa.table(dict(zip(("query", "item", "score"), map(np.concatenate, zip(*out)))))

    left = asked.select("block", "share", "query", "factors", "skip").groupBy("block", "share")
    right = copied.select("block", "share", "item", "vector").groupBy("block", "share")
    return left.cogroup(right).applyInArrow(best, "query long, item long, score double")


def best_products(queries: DataFrame, items: DataFrame, skip: DataFrame, k: int = 10, digits: int = 6,
                  block_items: int = BLOCK_ITEMS, queries_a_task: int = QUERIES_A_TASK) -> DataFrame:
    """(query, place, item, score): for each query the k items of highest score, without those that `skip` names for it.

    queries: (query, factors), items: (item, factors), skip: (query, item), where rows may repeat. score is the dot
    product rounded to `digits`; equal scores go by the smaller item, and those that are no finite number are left out. A
    query has fewer rows where fewer items are left. The driver holds one number for each block of items.
    """
    by_length = items.select("item", F.col("factors").alias("vector"), _length(F.col("factors")).alias("length")).orderBy(F.desc("length"), "item")
    items = cut(dense_index(by_length, "at").withColumn("block", F.floor(F.col("at") / block_items)))
    lengths = [r["most"] for r in items.groupBy("block").agg(F.max("length").alias("most")).orderBy("block").collect()]
    if not lengths:
        return queries.select("query", F.lit(1).alias("place"), F.col("query").alias("item"), F.lit(0.0).alias("score")).where("false")
    skipped = cut(skip.select("query", "item").distinct().join(items.select("item", "block"), "item").groupBy("query", "block").agg(F.collect_list("item").alias("skip")))

    def search(asks: DataFrame) -> DataFrame:
        return cut(_search(asks.join(skipped, ["query", "block"], "left"), items, k, digits, queries_a_task))

    found = search(queries.withColumn("block", F.lit(0).cast("long")))
    if len(lengths) > 1:
        least = found.groupBy("query").agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
        most = _length(F.col("factors")) * (1 + 1e-9)
        may_hold = F.filter(F.lit(lengths), lambda longest: F.col("least").isNull() | (longest * most + 10.0 ** -digits >= F.col("least")))
        further = queries.join(least, "query", "left").withColumn("blocks", F.size(may_hold).cast("long")).where("blocks > 1")
        found = found.unionByName(search(further.select("query", "factors", F.explode(F.sequence(F.lit(1).cast("long"), F.col("blocks") - 1)).alias("block"))))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "item"))
    return found.withColumn("place", place).where(F.col("place") <= k).select("query", "place", "item", "score")

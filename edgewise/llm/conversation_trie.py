"""The trie of conversation openings: which turns conversations share from the start, and what sharing them saves.

Identical conversations are collapsed into one sequence with a weight first. Sequences that another one continues
are told apart by an anti-join, which leaves those that end in a leaf. What a node sums up then follows from the
weighted prefixes of the distinct sequences, whose number grows with the input and not with its square.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.operators.hot_keys import join_lookup, running_totals
from edgewise.operators.saved import SavedTables

_PARTS = range(4)
_ROOT = "-".join("0" * (1 + len(_PARTS)))
_IDS_BITS = 12


def numbered_turns(turns: DataFrame, key: str = "conv_id", order: tuple[str, ...] = ("turn", "role", "text")) -> DataFrame:
    """turns with their position in the conversation, from 1; nulls come first, and equal rows each count."""
    return running_totals(turns, key, list(order), {"position": F.lit(1).cast("long")})


def _node(depth: Column, sums: list[Column]) -> Column:
    return F.concat_ws("-", depth, *sums)


def _prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, node, parent, chars, upto) of each turn; node names the turns up to it, upto counts their characters.

    A name holds the sums of four 32-bit digest parts of the turns with their places, and the depth.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", "position", F.length(role), F.concat(role, text)), 256)
    parts = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"part{i}") for i in _PARTS]
    slim = turns.where("conv_id is not null").select("conv_id", F.col("position").cast("long").alias("depth"), F.length(text).cast("long").alias("chars"), *parts)
    sums = running_totals(slim, "conv_id", ["depth"], {f"sum{i}": F.col(f"part{i}") for i in _PARTS} | {"upto": F.col("chars")})
    return sums.select("conv_id", "depth", _node(F.col("depth"), [F.col(f"sum{i}") for i in _PARTS]).alias("node"),
                       _node(F.col("depth") - 1, [F.col(f"sum{i}") - F.col(f"part{i}") for i in _PARTS]).alias("parent"), "chars", "upto")


def _end_digests(whole: DataFrame) -> DataFrame:
    """(node, ends_sha256): digest of the ids of the conversations that end there, ascending and joined by commas.

    Ids are joined in blocks of at most 4096. The blocks of a node then pass one task in order, which holds one at a time.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = whole.groupBy("node", F.shiftright("conv_id", _IDS_BITS).alias("block")).agg(ids.alias("ids"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if name == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = name, hashlib.sha256()
                digest.update(text.as_py().encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], names=["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(work, "node string, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    turns: (conv_id, position, role, text), positions from 1 without gaps as numbered_turns gives them. A null role or
    text counts as empty, and rows without a conv_id are left out. conversations: conv_ids that take part even
    without turns. Columns of the result, all numbers but the last:

    * conv_id, depth: the smallest of the conversations that start with the sequence, and its number of turns
    * parent_conv_id: conv_id of the sequence without its last turn, null for the empty one
    * n_convs, n_children, n_leaves: conversations that start with it, sequences one turn longer, and those at or
      below it that none continues
    * saved_tokens: characters of turns that need not be stored again, as this node and those below it share them
    * ends_sha256: digest of the ids of the conversations that end here
    """
    tables = SavedTables(turns.sparkSession, "trie")
    rows = tables.save(_prefixes(turns))
    last = rows.groupBy("conv_id").agg(F.max_by(F.struct("node", "depth", "upto"), "depth").alias("last")).select("conv_id", "last.*")
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct().join(last, "conv_id", "left_anti")
        last = last.unionByName(silent.select("conv_id", F.lit(_ROOT).alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("upto")))
    whole = tables.save(last)

    # identical conversations become one sequence, named after the smallest of them
    distinct = whole.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.max("depth").alias("length"), F.max("upto").alias("total"))
    distinct = tables.save(distinct.withColumnRenamed("node", "whole"))
    below = join_lookup(rows, distinct, "conv_id")
    top = distinct.select("*", F.lit(0).cast("long").alias("depth"), F.lit(_ROOT).alias("node"), F.lit(None).cast("string").alias("parent"),
                          F.lit(0).cast("long").alias("chars"), F.lit(0).cast("long").alias("upto"))
    prefixes = tables.save(below.unionByName(top))
    continued = prefixes.where("depth < length").select(F.col("node").alias("whole")).distinct()
    leaves = distinct.join(continued, "whole", "left_anti").select("conv_id", F.lit(1).alias("leaf"))

    nodes = tables.save(prefixes.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.max("chars").alias("chars")))
    # A node belongs to the sequence it is named after. Those of one sequence are the last of its prefixes, from some
    # depth on, so each sequence can take its own nodes' characters off the sums of all nodes above them.
    own = nodes.groupBy("conv_id").agg(F.min("depth").alias("own_from"), F.sum("chars").alias("own_chars"))
    traits = tables.save(distinct.select("conv_id").join(leaves, "conv_id", "left").join(own, "conv_id", "left"))
    rest = F.col("total") - F.col("upto") + F.col("chars")
    once = F.when(F.col("depth") >= F.col("own_from"), rest).otherwise(F.coalesce("own_chars", F.lit(0)))
    sums = join_lookup(prefixes, traits, "conv_id").groupBy("node").agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.sum(F.col("weight") * rest - once).alias("saved_tokens"))

    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")).withColumnRenamed("parent", "node")
    joined = join_lookup(nodes, parents, "parent", "left").join(sums, "node").join(children, "node", "left").join(_end_digests(whole), "node", "left")
    return joined.select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                         "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))

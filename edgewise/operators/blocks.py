"""Long runs of short rounds over a graph that is kept as blocks of numpy arrays.

Planning a round as joins and aggregates costs Spark far more than a small graph's arithmetic, and a round's messages
carry the ids of the vertices they are for. Here the edges are dealt to blocks once, and each block learns at which places
of which other blocks its sums belong. After that a round is one or two stages of a Spark job, its shuffle moves bare
numbers, and many rounds run as one job. A graph of a single block has nothing to deliver, so its rounds follow each
other within a stage. An edge lies with its source, where its message is added to the others for
the same destination, so a destination with very many edges gets one sum from each block.

Records are (block, (name, content)). Those of one block meet in one task, which gets them as a dictionary by name.
"""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from edgewise.operators.iterate import checkpoint_dir

#: Edges in a block, on average, where there are more blocks than cores. Every block sends a sum to most of the vertices
#: that many edges name, so twice the blocks are twice the messages.
MOST_EDGES = 5_000_000
#: Rows of a table that a task deals to the blocks at a time.
ROWS_DEALT = 1 << 20

#: Edges whose messages are held at a time.
EDGES_AT_ONCE = 1 << 17
#: Rows of a state table that leave a task at a time.
ROWS_A_BATCH = 50_000

Records = Iterator[tuple[int, tuple[object, object]]]
Sent = Iterator[tuple[int, np.ndarray]]
Work = Callable[[dict, dict, dict], tuple[dict, Sent]]


def blocks_for(edges: DataFrame, least: int) -> int:
    """A block for each core, but none of less than ``least`` edges, for which a task of its own doesn't pay."""
    rows = edges.count()
    return max(1, -(-rows // MOST_EDGES), min(rows // least, edges.sparkSession.sparkContext.defaultParallelism))


def block_of(vertex: Column, n: int) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(n)).cast("int")


def _own_number(block: int) -> int:
    return block


@cache
def _leave_modules_out() -> None:
    """Python workers look for garbage after every task. What is there before the first, mostly imported modules, needs no search."""
    gc.freeze()


def deliver(records: RDD, n: int) -> RDD:
    """Every record in the partition of its block."""
    return records.partitionBy(n, _own_number)


def _numbers(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(column.type):
        return pc.list_flatten(column).to_numpy().reshape(len(column), -1)
    return column.to_numpy()


def _coded(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, and for each place the number of its value in as few bytes as that takes."""
    kinds, number = np.unique(values, return_inverse=True)
    return kinds, number.astype(np.min_scalar_type(len(kinds)))


def arrays(rows: DataFrame, key: str, n: int, name: str) -> RDD:
    """The rows whose ``key`` belongs to a block, as dictionaries of arrays by column: one from each task that read some. ``joined`` puts them together.

    Rows become arrays before they are shuffled, which is then done once and without a sort of single rows.
    """
    columns = rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= ROWS_DEALT:
                yield from deal(held)
                held = []
        yield from deal(held)

    def deal(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sum(map(len, held)):
            table = pa.Table.from_batches(held)
            block = table["block"].to_numpy()
            order = np.argsort(block, kind="stable")
            cuts, values = np.searchsorted(block[order], np.arange(n + 1)), {c: _numbers(table[c])[order] for c in columns}
            for k in np.flatnonzero(np.diff(cuts)):
                packed = pickle.dumps({c: v[cuts[k]:cuts[k + 1]] if v.ndim > 1 else _coded(v[cuts[k]:cuts[k + 1]]) for c, v in values.items()}, protocol=5)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([packed], pa.binary())], ["block", "packed"])

    def named(place: int, dealt: Iterator[Row]) -> Records:
        return ((r["block"], ((name, place, k), pickle.loads(r["packed"]))) for k, r in enumerate(dealt))

    dealt = rows.withColumn("block", block_of(F.col(key), n)).mapInArrow(pack, "block int, packed binary")
    return deliver(dealt.rdd.mapPartitionsWithIndex(named), n)


def joined(found: dict, name: str) -> dict[str, np.ndarray]:
    """All that ``arrays`` dealt to a block under a name, in one and the same order every time."""
    parts = [found.pop(k) for k in sorted(k for k in found if isinstance(k, tuple) and k[0] == name)]
    return {c: np.concatenate([p[c][0][p[c][1]] if isinstance(p[c], tuple) else p[c] for p in parts]) for c in parts[0]} if parts else {}


def _column(values: np.ndarray) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], np.ascontiguousarray(values).ravel())


class LinkBlocks:
    """A graph in blocks. Each holds the edges of its sources, and the state of all its vertices.

    A block is a dictionary: ``ids`` of its vertices; ``home``, where its sources stand among them, and ``degree``, how many edges each has; for each edge, in order of
    the destination, ``source`` (a place in home) and ``value``; ``by_source``, the edges' order by source, where they have values; ``begins``, where the edges of the next destination start;
    ``cuts``, which divides those destinations by their own blocks; and ``places``, by block of sources, where the
    destinations that it names stand in ids.
    """

    def __init__(self, edges: DataFrame, value: str | None = None, n: int | None = None, least: int = 250_000) -> None:
        self.spark, self.n = edges.sparkSession, n or blocks_for(edges, least)
        self.edges, n, columns = edges, self.n, ["src", "dst", block_of(F.col("dst"), self.n).alias("to")]

        def split(block: int, found: dict) -> Records:
            e = joined(found, "edges")
            ids, source, degree = np.unique(e["src"], return_inverse=True, return_counts=True)
            order = np.lexsort((source, e["dst"], e["to"]))
            dst, to = e["dst"][order], e["to"][order]
            begins = np.flatnonzero(np.append(True, dst[1:] != dst[:-1]))
            cuts = np.searchsorted(to[begins], np.arange(n + 1))
            yield block, ("sources", {"source": source[order].astype(np.int32), "begins": begins.astype(np.int32), "cuts": cuts, "value": e[value][order] if value else None,
                                       "degree": degree.astype(np.int32), "sources": ids})
            yield block, ("named", dst[begins])

        def tell(block: int, found: dict) -> Records:
            cuts = found["sources"]["cuts"]
            for other in np.flatnonzero(np.diff(cuts)):
                yield int(other), (block, found["named"][cuts[other]:cuts[other + 1]])

        def join(block: int, found: dict) -> Records:
            none = np.zeros(0, np.int64)
            found.pop("named", None)
            b = found.pop("sources", {"source": none, "begins": none, "cuts": np.zeros(n + 1, np.int64), "value": none, "degree": none, "sources": none})
            ids = np.unique(np.concatenate([b["sources"], *found.values()]))
            by_source = np.argsort(b["source"], kind="stable").astype(np.int32) if value else None
            places = {k: np.searchsorted(ids, found[k]).astype(np.int32) for k in sorted(found)}
            yield block, ("block", b | {"ids": ids, "by_source": by_source, "home": np.searchsorted(ids, b.pop("sources")).astype(np.int32), "places": places})

        dealt = arrays(edges.select(*columns, *([F.col(value).cast("double")] if value else [])), "src", n, "edges")
        sources = self._work([dealt], split).persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks = self._step([sources, self._step([sources], tell)], join).persist(StorageLevel.MEMORY_AND_DISK)
        self.blocks.count()
        sources.unpersist()

    def _work(self, records: list[RDD], work: Callable[[int, dict], Records], stays: bool = True) -> RDD:
        """What ``work(block, contents by name)`` yields, all for the block itself; ``records`` were delivered before and don't move."""
        def run(found: Records) -> Records:
            _leave_modules_out()
            block, contents = None, {}
            for block, (name, content) in found:
                contents[name] = content
            if block is not None:
                yield from work(block, contents)

        return self.spark.sparkContext.union(records).mapPartitions(run, preservesPartitioning=stays)

    def _step(self, records: list[RDD], work: Callable[[int, dict], Records]) -> RDD:
        """The same for any blocks, delivered to them."""
        return deliver(self._work(records, work, stays=False), self.n)

    def state(self, rows: DataFrame) -> RDD:
        """The vertices' state from a table with one row for each ``id``: a dictionary of arrays in the order of ``ids``."""
        def align(block: int, found: dict) -> Records:
            given = joined(found, "given")
            order = np.argsort(given["id"])
            order = order[np.searchsorted(given["id"], found["block"]["ids"], sorter=order)]
            yield block, ("own", {c: v[order] for c, v in given.items() if c != "id"})

        return self._step([self.blocks, arrays(rows, "id", self.n, "given")], align)

    def begin(self, works: list[Work]) -> RDD:
        """A state that ``works`` make from the blocks alone, without a table of the vertices; the first gets an empty one."""
        return self._after(None, works)

    def run(self, state: RDD, works: list[Work]) -> RDD:
        """The state after all of ``works``, one after the other, as one Spark job; the result is checkpointed.

        Each gets a block, its state and the messages by sending block, and returns the new state and new messages by
        receiving block. The first gets no messages, and those of the last go nowhere.
        """
        checkpoint_dir(self.spark)
        records = self._after(state, works).persist(StorageLevel.MEMORY_AND_DISK)
        records.checkpoint()
        records.count()
        return records

    def _after(self, records: RDD | None, works: list[Work]) -> RDD:
        def step(work: Work, last: bool) -> Callable[[int, dict], Records]:
            def run(block: int, found: dict) -> Records:
                own, sent = work(found.pop("block"), found.pop("own", {}), found)
                yield block, ("own", own)
                if not last:
                    yield from ((to, (block, what)) for to, what in sent)
            return run

        def one_after_the_other(block: int, found: dict) -> Records:
            """All steps of a graph that is a single block, which has only itself to send to."""
            edges, own, received = found["block"], found.get("own", {}), {}
            for k, work in enumerate(works, 1):
                own, sent = work(edges, own, received)
                received = dict(sent) if k < len(works) else {}
            yield block, ("own", own)

        for run in [one_after_the_other] if self.n == 1 else [step(work, k == len(works)) for k, work in enumerate(works, 1)]:
            records = self._step([self.blocks] if records is None else [self.blocks, records], run)
        return records

    def table(self, state: RDD, schema: str) -> DataFrame:
        """The state as a table (id, then its columns in the order of ``schema``)."""
        names = [c.split()[0] for c in schema.split(",")]

        def pack(found: Records) -> Iterator[tuple[bytearray]]:
            contents = {name: content for _, (name, content) in found}
            if contents:
                yield (bytearray(pickle.dumps({"id": contents["block"]["ids"]} | contents["own"], protocol=5)),)

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for packed in batch.column(0):
                    columns = pickle.loads(packed.as_py())
                    for begin in range(0, len(columns["id"]), ROWS_A_BATCH):
                        yield pa.RecordBatch.from_arrays([_column(columns[c][begin:begin + ROWS_A_BATCH]) for c in names], names)

        packed = self.spark.sparkContext.union([self.blocks, state]).mapPartitions(pack)
        return self.spark.createDataFrame(packed, "packed binary").mapInArrow(unpack, schema)

    def release(self) -> None:
        self.blocks.unpersist()


def group_sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The sum of each group of rows, where ``begins`` says at which row a group starts."""
    return np.add.reduceat(values, begins, axis=0) if len(begins) else values[:0]


def to_targets(block: dict, sums: np.ndarray) -> Sent:
    """A row for each destination that the block's edges name, sent to the destinations' own blocks."""
    cuts = block["cuts"]
    return ((int(to), sums[cuts[to]:cuts[to + 1]]) for to in np.flatnonzero(np.diff(cuts)))


def at_targets(block: dict, received: dict, like: tuple[int, ...] = ()) -> np.ndarray:
    """The sum of what ``to_targets`` sent for each vertex of the block, added up in one and the same order every time."""
    total = np.zeros((len(block["ids"]), *like))
    for sender, places in block["places"].items():
        total[places] += received[sender]
    return total


def to_sources(block: dict, state: np.ndarray) -> Sent:
    """The state of destinations, sent to the blocks whose edges name them."""
    return ((sender, state[places]) for sender, places in block["places"].items())


def at_sources(received: dict, like: tuple[int, ...]) -> np.ndarray:
    """What ``to_sources`` sent, a row for each destination that the block's edges name."""
    return np.concatenate([np.zeros((0, *like)), *(received[k] for k in sorted(received))])


def edge_sums(block: dict, end: str, messages: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum of the edges' messages for each ``end``: each 'source', or each 'target' that the block's edges name.

    ``messages`` gets the places of some edges' sources and targets and their values, and returns ``width`` columns.
    """
    source, begins = block["source"], block["begins"]
    target = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(np.append(begins, len(source))))
    total = np.zeros((len(block["home"] if end == "source" else begins), width))
    for begin in range(0, len(source), EDGES_AT_ONCE):
        part = slice(begin, begin + EDGES_AT_ONCE)
        if end == "source":
            part = block["by_source"][part]
        s, t = source[part], target[part]
        at = s if end == "source" else t
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        total[at[first]] += group_sums(messages(s, t, block["value"][part]), first)
    return total


def edge_values(block: dict, value: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """A number for each edge, which ``value`` computes from the places of some edges' sources and targets and their values."""
    source, begins, out = block["source"], block["begins"], np.empty(len(block["source"]))
    target = np.repeat(np.arange(len(begins), dtype=np.int32), np.diff(np.append(begins, len(source))))
    for begin in range(0, len(source), EDGES_AT_ONCE):
        part = slice(begin, begin + EDGES_AT_ONCE)
        out[part] = value(source[part], target[part], block["value"][part])
    return out

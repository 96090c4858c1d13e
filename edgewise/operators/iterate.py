"""Parts of iterative jobs: bounded lineage and restartable state.

``cut`` checkpoints a table to the session's checkpoint directory
(``spark.checkpoint.dir``, a shared folder on a cluster), which truncates both
the logical plan and the lineage, so the plan stays small no matter how many
rounds run.

For long jobs ``run_saved`` also writes the state with its round number to a
folder every ``save_every`` rounds; a restarted job reads the last committed
round back and performs only the missing rounds. Saved rounds are tied to the
input and settings they came from.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid
from typing import Protocol

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints.

    On a cluster ``spark.checkpoint.dir`` must name a folder every executor
    can reach; it is an error to leave it unset there. A local-mode session
    without the setting (a notebook or a test) gets a fresh folder of its own
    under the system temporary folder.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if not d and spark.sparkContext.master.startswith("local"):
            d = tempfile.mkdtemp(prefix="edgewise-checkpoints-")
        if d:
            spark.sparkContext.setCheckpointDir(d)
    if not d:
        raise RuntimeError("iterative jobs need spark.checkpoint.dir (a folder every executor can reach)")
    return d


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory for this run's tables."""
    return f"{checkpoint_dir(spark).rstrip('/')}/edgewise-{name}-{uuid.uuid4().hex[:12]}"


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


ROWS_PER_PARTITION = 2_000_000


def partitions_for(edges: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Partition count for an iterative layout, sized from the edge count.

    Iterative jobs fix their layout once and reuse it every round, so the
    count is chosen from the data (about ``rows_per_partition`` edges per
    partition, tens of MB) rather than from a session default: a small graph
    runs each round in a few tasks, and a graph of billions of edges gets
    thousands of partitions that each fit comfortably in executor memory.
    """
    rows = edges.count()
    return max(1, -(-rows // rows_per_partition))


def materialize(df: DataFrame) -> DataFrame:
    """Persist and compute every partition now."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def cut(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: write to the checkpoint folder, drop the lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------
# Saved, restartable state


def run_key(inputs: list[DataFrame], **settings: object) -> str:
    """A name for a run that only a run over the same rows with the same settings shares.

    It comes from the count and a hash sum of each input's rows, whatever their order, and from the settings.
    """
    seen = [str(settings)]
    for df in inputs:
        rows = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)")), F.sum(F.xxhash64(F.lit(1), *df.columns).cast("decimal(38,0)"))).first()
        seen.append(f"{df.dtypes} {tuple(map(str, rows))}")
    return hashlib.sha256("\n".join(seen).encode()).hexdigest()[:32]


def runs_folder(spark: SparkSession) -> str:
    """Where jobs without a folder of their own save their rounds: one place for all sessions with the same setting."""
    return f"{(spark.conf.get('spark.checkpoint.dir', None) or checkpoint_dir(spark)).rstrip('/')}/edgewise-runs"


class SavedRounds:
    """The saved states of one run, in a subfolder that is named after its ``run_key``.

    A run of other input or settings has another subfolder, so it neither finds these states nor disturbs them. A state
    counts once its mark is written, which follows the rows. Saving a round deletes the one before it, and ``clear``
    the last one, but only rounds that this object wrote: those of an earlier, stopped run stay where they are.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str) -> None:
        self.spark, self.folder, self.written = spark, f"{folder.rstrip('/')}/{key}", None
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def last(self, most: int) -> int | None:
        """The highest saved round up to ``most``, or None."""
        if not self.files.exists(self.path(self.folder)):
            return None
        marks = [f.getPath().getName() for f in self.files.listStatus(self.path(self.folder))]
        rounds = [int(m.removesuffix(".done")) for m in marks if m.endswith(".done")]
        return max((r for r in rounds if r <= most), default=None)

    def load(self, round_no: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{round_no}")

    def save(self, state: DataFrame, round_no: int) -> DataFrame:
        """Write the state of a round; returns it as read back, so that its lineage starts there."""
        state.write.mode("overwrite").parquet(f"{self.folder}/{round_no}")
        self.files.create(self.path(f"{self.folder}/{round_no}.done")).close()
        before, self.written = self.written, round_no
        if before not in (None, round_no):
            self._delete(before)
        return self.load(round_no)

    def clear(self) -> None:
        """Delete the last round saved here, for when the run's result is written."""
        if self.written is not None:
            self._delete(self.written)
            self.written = None

    def _delete(self, round_no: int) -> None:
        self.files.delete(self.path(f"{self.folder}/{round_no}.done"), False)
        self.files.delete(self.path(f"{self.folder}/{round_no}"), True)


class Rounds(Protocol):
    """A run of rounds that can start from a saved state."""

    def start(self, saved: DataFrame | None = None) -> None: ...

    def advance(self, rounds: int) -> bool:
        """Do so many rounds; True if no later one would change anything."""

    def table(self) -> DataFrame: ...


def run_saved(saved: SavedRounds, run: Rounds, rounds: int, *, save_every: int = 50,
              stop_after: int | None = None) -> tuple[DataFrame, int]:
    """Restartable loop: goes on from the last round in ``saved``.

    The state is saved every ``save_every`` rounds and after the last one. ``stop_after`` ends
    the run after that round (as a stopped job would), leaving the saved
    state behind. A state that no later round changes is that of the last round. Returns (state, rounds done).
    """
    target = rounds if stop_after is None else min(rounds, stop_after)
    done = saved.last(target)
    if done is not None:
        log.info("resuming %s at round %d", saved.folder, done)
    state = None if done is None else saved.load(done)
    if done == target:
        return state, done
    run.start(state)
    done = done or 0
    while done < target:
        end = min(target, (done // save_every + 1) * save_every)
        if run.advance(end - done):
            log.info("nothing changes any more after round %d", end)
            end = target
        state = saved.save(run.table(), end)
        done = end
    return cut(run.table()) if state is None else state, done

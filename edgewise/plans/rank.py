"""Rank algorithms over a directed multigraph: PageRank, TrustRank, accumulating Pregel rank.

Conventions shared by every job here: edges are the rows of the edge table,
repeats and self-loops kept; o(v) is the number of rows with src = v; an edge
carries weight 1/o(src); M(v) = sum over edges into v of state(src) * weight.

* Static PageRank: r0 = reset; r' = reset + (1 - reset) * M(v). A vertex
  without in-edges stays at reset. Not normalized: mass reaching sinks is lost.
* TrustRank: r0 = 0.15; r' = (1 - reset) * M(v) + reset * score(v) where v has
  in-edges; elsewhere ``keep`` mode (the default) gives r + reset * score(v),
  so such vertices grow linearly, and ``zero`` mode gives reset * score(v).
* Accumulating rank: x0 = 2 * reset; each superstep a receiving vertex adds
  (1 - reset) * (sum of x(src) * weight) to x; see operators.pregel for the
  active-set rules. A run whose messages end keeps its values.

Runs of static rank keep the edges as blocks of arrays (``operators.blocks``). A
round is one stage: every block adds up the ranks that its edges carry to each
destination, and the only shuffle moves one number for each destination and
block of sources, so a destination with very many edges is no burden.

PageRank starts at its lowest possible values, which then never fall. Sums are
added up in one and the same order each time, so after some 250 rounds a round
returns the very bits it was given. All later rounds would do the same, and the
run ends there with the result of any number of rounds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.blocks import LinkBlocks, Sent, Work, at_targets, group_sums, to_targets
from edgewise.operators.graph import vertex_ids
from edgewise.operators.iterate import SavedRounds, cut, run_key, run_saved

RESET = 0.15
#: Rounds that run as one Spark job, where they take stages of their own.
ROUNDS_PER_JOB = 25


def trust_scores(vertices: DataFrame, seeds: DataFrame) -> DataFrame:
    """score per vertex from a seed table (id, score); 0 without a row or with a null score.

    Seeds whose id is not a vertex are dropped by the left join from the
    vertex side.
    """
    return (vertices.select("id").join(seeds.select("id", F.col("score").alias("_s")), "id", "left")
            .select("id", F.coalesce(F.col("_s"), F.lit(0.0)).alias("score")))


def rank_messages(w: DataFrame, state: DataFrame) -> DataFrame:
    """Per destination id: m = sum of rank(src) * weight over its in-edges."""
    return (w.join(state.select(F.col("id").alias("src"), "rank").hint("shuffle_hash"), "src")
            .groupBy(F.col("dst").alias("id")).agg(F.sum(F.col("rank") * F.col("weight")).alias("m")))


def trustrank_step(w: DataFrame, base: DataFrame, reset: float = RESET, on_no_message: str = "keep"):
    """One trust-rank round; ``base`` is the vertex table (id, score). A vertex without in-edges gains
    reset * score in every round, so its value follows from the round number and not from the old state."""
    if on_no_message not in ("keep", "zero"):
        raise ValueError("on_no_message must be 'keep' or 'zero'")

    def step(state: DataFrame, i: int) -> DataFrame:
        m = rank_messages(w, state)
        propagated = F.lit(1.0 - reset) * F.col("m")
        otherwise = F.lit(RESET) + F.lit(i * reset) * F.col("score") if on_no_message == "keep" else F.lit(0.0)
        new = F.when(F.col("m").isNotNull(), propagated).otherwise(otherwise) + F.lit(reset) * F.col("score")
        return base.join(m.hint("shuffle_hash"), "id", "left").select("id", new.alias("rank"))
    return step


class RankRounds:
    """Rounds of PageRank, or of TrustRank with ``seeds``, over edges in blocks."""

    def __init__(self, edges: DataFrame, seeds: DataFrame | None = None, reset: float = RESET, on_no_message: str = "keep",
                 partitions: int | None = None) -> None:
        if on_no_message not in ("keep", "zero"):
            raise ValueError("on_no_message must be 'keep' or 'zero'")
        self.links, self.first = LinkBlocks(edges, n=partitions), reset if seeds is None else RESET
        self.scores = None if seeds is None else trust_scores(vertex_ids(edges), seeds)
        self.trust, self.reset, self.keep = seeds is not None, reset, on_no_message == "keep"

    def start(self, saved: DataFrame | None = None) -> None:
        """From the first round, or from a state (id, rank)."""
        first = self.first
        if self.scores is not None:
            self.state = self.links.state(self.scores.withColumn("rank", F.lit(first)) if saved is None else self.scores.join(saved, "id"))
        elif saved is not None:
            self.state = self.links.state(saved.select("id", "rank"))
        else:
            self.state = self.links.begin([lambda block, _own, _received: ({"rank": np.full(len(block["ids"]), first)}, iter(()))])

    def advance(self, rounds: int) -> bool:
        """Do so many rounds; True if the last one changed nothing, so that no later one will."""
        send, update = _send_ranks, self._update()
        while rounds > 0:
            now = min(rounds, ROUNDS_PER_JOB) if self.links.n > 1 else rounds
            before, self.state = self.state, self.links.run(self.state, [send, *[update] * now])
            before.unpersist()
            rounds -= now
            if self.state.map(lambda record: int(record[1][1]["moved"])).sum() == 0:
                return True
        return False

    def _update(self) -> Work:
        reset, trust, keep = self.reset, self.trust, self.keep

        def update(block: dict, own: dict, received: dict) -> tuple[dict, Sent]:
            rank, passed_on = own["rank"], (1.0 - reset) * at_targets(block, received)
            if trust:
                followed = np.zeros(len(rank), bool)
                for places in block["places"].values():
                    followed[places] = True
                new = np.where(followed, passed_on, rank if keep else 0.0) + reset * own["score"]
            else:
                new = reset + passed_on
            return _send_ranks(block, own | {"rank": new, "moved": np.count_nonzero(new != rank)}, {})
        return update

    def table(self) -> DataFrame:
        return self.links.table(self.state, "id long, rank double")

    def release(self) -> None:
        self.state.unpersist()
        self.links.release()


def _send_ranks(block: dict, own: dict, _received: dict) -> tuple[dict, Sent]:
    share = own["rank"][block["home"]] / block["degree"]
    return own, to_targets(block, group_sums(share[block["source"]], block["begins"]))


def _ranks(run: RankRounds, rounds: int) -> DataFrame:
    run.start()
    run.advance(rounds)
    out = cut(run.table())
    run.release()
    return out


def pagerank(edges: DataFrame, rounds: int = 20, reset: float = RESET, partitions: int | None = None) -> DataFrame:
    """Static PageRank after a fixed number of rounds: (id, rank)."""
    return _ranks(RankRounds(edges, reset=reset, partitions=partitions), rounds)


def trustrank(edges: DataFrame, seeds: DataFrame, rounds: int = 20, reset: float = RESET,
              on_no_message: str = "keep", partitions: int | None = None) -> DataFrame:
    """Score-biased rank: (id, rank). ``seeds`` is (id, score).    """
    return _ranks(RankRounds(edges, seeds, reset, on_no_message, partitions), rounds)


def saved_rank_run(edges: DataFrame, folder: str, rounds: int, *, seeds: DataFrame | None = None,
                   reset: float = RESET, save_every: int = 50, stop_after: int | None = None,
                   partitions: int | None = None) -> tuple[DataFrame, int, SavedRounds]:
    """PageRank (or TrustRank with ``seeds``) that saves its state under ``folder``
    every ``save_every`` rounds and resumes from the last saved round of the same input and settings.

    Returns (id, rank), the number of rounds done, and the saved rounds, to clear once the result is written.
    """
    saved = SavedRounds(edges.sparkSession, folder, run_key([edges, *([] if seeds is None else [seeds])], reset=reset))
    run = RankRounds(edges, seeds, reset, partitions=partitions)
    state, done = run_saved(saved, run, rounds, save_every=save_every, stop_after=stop_after)
    run.release()
    return state.select("id", "rank"), done, saved


def accumulating_rank(edges: DataFrame, supersteps: int = 6, reset: float = RESET,
                      direction: str = "either", tol: float | None = None,
                      partitions: int | None = None) -> DataFrame:
    """Pregel rank whose value accumulates: (id, rank).

    Start x = 2 * reset (the reset value plus the initial message applied to
    every vertex). With ``tol`` an edge sends only while x(src) > tol.
    """
    if direction not in ("out", "either"):
        raise ValueError(f"direction must be 'out' or 'either', not {direction!r}")
    links, either = LinkBlocks(edges, n=partitions), direction == "either"

    def send(block: dict, own: dict, _received: dict) -> tuple[dict, Sent]:
        """Sum and number of the messages from active sources; for 'either', then those from all sources."""
        source, x = block["source"], own["x"][block["home"]]
        sends = np.ones(len(x), bool) if tol is None else x > tol
        live = sends & own["active"][block["home"]]
        share = x / block["degree"]
        messages = np.column_stack([part for who in ([live, sends] if either else [live]) for part in (np.where(who, share, 0.0), who)])
        return own, to_targets(block, group_sums(messages[source], block["begins"]))

    def receive(block: dict, own: dict, received: dict) -> tuple[dict, Sent]:
        heard = at_targets(block, received, (4 if either else 2,))
        if either:  # an active vertex hears from all its sources
            heard = np.where(own["active"][:, None], heard[:, 2:], heard[:, :2])
        return send(block, {"x": own["x"] + (1.0 - reset) * heard[:, 0], "active": heard[:, 1] > 0}, {})

    start = links.state(vertex_ids(edges).select("id", F.lit(2 * reset).alias("x"), F.lit(True).alias("active")))
    state = links.run(start, [send, *[receive] * supersteps])
    out = cut(links.table(state, "id long, x double").withColumnRenamed("x", "rank"))
    state.unpersist()
    links.release()
    return out

"""Distances to the nearest of many starting vertices, found in one search from all of them at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.blocks import LinkBlocks, Sent, to_targets
from edgewise.operators.graph import vertex_ids
from edgewise.operators.iterate import cut

#: Hops that the search takes as one Spark job.
HOPS_PER_JOB = 10
#: The hops of a vertex that isn't reached yet.
FAR = 2 ** 63 - 1


def _tell(block: dict, own: dict, _received: dict) -> tuple[dict, Sent]:
    """The fewest hops and the smallest start among the sources of each destination."""
    found = np.column_stack([own["hops"], own["start"]])[block["home"]]
    return own, to_targets(block, np.minimum.reduceat(found[block["source"]], block["begins"], axis=0) if len(block["begins"]) else found)


def _one_further(block: dict, own: dict, received: dict) -> tuple[dict, Sent]:
    """All neighbours that a vertex first hears from are equally far, so the smallest start among them is its own."""
    heard = np.full((len(block["ids"]), 2), FAR)
    for sender, places in block["places"].items():
        heard[places] = np.minimum(heard[places], received[sender])
    news = (own["hops"] == FAR) & (heard[:, 0] < FAR)
    hops, start = own["hops"].copy(), own["start"].copy()
    hops[news], start[news] = heard[news, 0] + 1, heard[news, 1]
    return _tell(block, {"hops": hops, "start": start, "news": np.count_nonzero(news)}, {})


def nearest_start(edges: DataFrame, starts: DataFrame, partitions: int | None = None) -> DataFrame:
    """(id, hops, start) for every vertex of the edges, which count in both directions.

    hops is the fewest edges to any of ``starts`` (a table with a column id), and start the smallest one at that distance;
    both are null where none can be reached. Starts that are no vertex are left out. The edges are kept in blocks, and
    each round takes the search one hop further, until it reaches no new vertex.
    """
    there, back = F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    links = LinkBlocks(edges.select(F.inline(F.array(there, back))), n=partitions)
    given = vertex_ids(edges).join(starts.select("id", F.lit(0).cast("long").alias("at")).distinct(), "id", "left")
    state = links.state(given.select("id", F.coalesce("at", F.lit(FAR)).alias("hops"), F.when(F.col("at") == 0, F.col("id")).otherwise(F.lit(FAR)).alias("start")))
    while True:
        before, state = state, links.run(state, [_tell, *[_one_further] * HOPS_PER_JOB])
        before.unpersist()
        if state.map(lambda record: int(record[1][1]["news"])).sum() == 0:
            break
    reached = F.col("hops") < FAR
    out = cut(links.table(state, "id long, hops long, start long").select("id", F.when(reached, F.col("hops")).cast("int").alias("hops"), F.when(reached, F.col("start")).alias("start")))
    state.unpersist()
    links.release()
    return out

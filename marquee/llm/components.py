"""Connected components of a graph whose edges are rows, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.scratch import Scratch

EDGES_PER_TASK = 1_000_000


def _ranked(node: str, turn: int) -> Column:
    """A node with its rank in a round's order: by number first, then at random."""
    rank = F.xxhash64(node, F.lit(turn)) if turn else F.lit(0).cast("long")
    return F.struct(rank.alias("rank"), F.col(node).alias("id"))


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find within a task: edges from the smallest node of each group to the others."""
    ends = [(batch["a"].to_numpy(), batch["b"].to_numpy()) for batch in batches if batch.num_rows]
    if not ends:
        return
    a, b = (np.concatenate(x) for x in zip(*ends))
    nodes, place = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, root = place[: len(a)], place[len(a) :], np.arange(len(nodes))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        still = root[a] != root[b]
        a, b = a[still], b[still]
    others = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([pa.array(nodes[root[others]]), pa.array(nodes[others])], ["a", "b"])


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest node each node can reach: ``node``, ``component`` (both long).

    ``edges`` has the columns ``a`` and ``b``; repeated edges, both directions and loops are
    fine, edges with a null end are ignored. Nodes without an edge to another don't appear.

    Every round runs union-find within tasks of at most ``EDGES_PER_TASK`` edges, which leaves at most
    one edge for each node there. Where one task holds them all, that is the result. Otherwise the round
    maps each node to the first of its neighbourhood and keeps the edges that still join different
    nodes. The first round orders nodes by number, which settles stars around their smallest node at once;
    later ones order them at random, so that long chains shrink by a constant factor. Only one minimum for
    each node leaves a task, however many edges it has.
    """
    edges = edges.where("a <> b").select("a", "b").distinct()
    steps: list[DataFrame] = []
    while True:
        edges = scratch.keep(edges)
        tasks = -(-edges.count() // EDGES_PER_TASK)
        if not tasks:
            break
        edges = scratch.keep(edges.coalesce(tasks).mapInArrow(_forest, "a long, b long"))
        if tasks == 1:
            roots = edges.select(F.col("a").alias("node"), F.col("a").alias("to")).distinct()
            steps.append(edges.select(F.col("b").alias("node"), F.col("a").alias("to")).union(roots))
            break
        turn = len(steps)
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = both.groupBy(F.col("a").alias("node")).agg(F.min(_ranked("b", turn)).alias("other"))
        steps.append(scratch.keep(first.select("node", F.least(_ranked("node", turn), "other")["id"].alias("to"))))
        to = steps[-1]
        edges = (
            edges.join(to.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(to.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[-1]
    for step in reversed(steps[:-1]):
        later = found.select(F.col("node").alias("to"), F.col("to").alias("last"))
        found = step.join(later, "to", "left").select("node", F.coalesce("last", "to").alias("to"))
    if steps[1:]:
        found = scratch.keep(found)
    smallest = found.groupBy("to").agg(F.least(F.min("node"), F.col("to")).alias("component"))
    return found.join(smallest, "to").select("node", "component")

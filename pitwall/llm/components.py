"""Connected components of a link table: in one task while the links are few, else by alternating star contractions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.storage import stored


# Up to this many links (16 MB) one task is quicker than any exchange.
ONE_TASK_LINKS = 1_000_000


def _smallest_reachable(batches):
    """(node, component) for all nodes of the links (u, v) in ``batches``, by passing the smaller label along every link."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
    if not parts:
        return
    nodes, ends = np.unique(np.concatenate([np.concatenate(column) for column in zip(*parts)]), return_inverse=True)
    u, v = np.split(ends, 2)
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[u], label[v])
        after = label.copy()
        for end in (label[u], label[v], u, v):  # the labels' own nodes follow too, so long chains take few rounds
            np.minimum.at(after, end, least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest reachable node.

    Beyond ``ONE_TASK_LINKS``, each round points nodes at the smallest node around them (first among
    larger neighbours, then among smaller ones), so paths shrink to stars in
    about log(n) rounds.  Every round is an aggregation and a join, and its
    result is stored, so a lost executor repeats one round at most.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    if edges.count() <= ONE_TASK_LINKS:
        return stored(edges.coalesce(1).mapInArrow(_smallest_reachable, "node long, component long"))
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.join(least, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        below = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(below, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(below.select("u", F.col("m").alias("v"))).distinct())
        after = stored(small)
        # A star forest: every node has one link, and no node linked to is itself linked onwards.
        ends = after.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
        roles = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.max("end.down").alias("down"))
        edges = after
        if not roles.where("up > 1 OR (up = 1 AND down = 1)").count():
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from herdbook.session import ensure_checkpoint_dir


def _stars(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest among them and the node
    itself: only larger neighbours (large star) or only smaller ones (small
    star).  Both keep the components and bring them closer to stars."""
    if larger_only:
        around = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = around.join(least.withColumnRenamed("a", "node"), F.col("a") == F.col("node"))
    if larger_only:
        new = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.select("b", "least").unionAll(least.select(F.col("a").alias("b"), "least"))
        new = new.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return new.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node
    of ``links`` (columns ``a`` and ``b``) that is not the smallest itself.

    Large and small stars alternate until nothing changes, which takes a number
    of rounds that grows with the logarithm of the longest chain.  Each round
    is checkpointed to the cluster's shared folder, so a lost executor costs
    one round at most.  No node's neighbours are gathered in one place.  Links
    with a null end and links of a node to itself have no effect.
    """
    ensure_checkpoint_dir(links.sparkSession)

    def settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
        frame = frame.checkpoint()
        return frame, tuple(frame.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    stars, mark = settled(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while mark != before and mark[0]:
        before = mark
        stars, mark = settled(_stars(_stars(stars, True), False))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.reuse import reuse
from quarry.session import run_folder


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to the smallest
    node it knows, then its smaller ones. Edges never grow in number, and after a few rounds each
    component is a star around its smallest node. Every round is written, which cuts the lineage, and
    minima are combined before the shuffle, so a node with very many edges costs no more than others.
    """
    folder = run_folder(edges.sparkSession, "components")
    both = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi > lo")
    stars, state, step = reuse(both.distinct(), "checkpoint", f"{folder}/0"), None, 0
    while True:
        now = stars.agg(F.count("*").alias("n"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)")).alias("sum")).first()
        if now == state:
            break
        state, step = now, step + 1
        # Larger neighbours of a node go to the smallest of its neighbours and itself.
        around = stars.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionAll(stars.select("lo", "hi"))
        least = around.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
        large = stars.join(least, stars["lo"] == least["node"]).select("hi", F.col("least").alias("lo")).where("hi > lo").distinct()
        # Smaller neighbours of a node, and the node, go to the smallest of them.
        least = large.groupBy("hi").agg(F.min("lo").alias("least"))
        joined = large.join(least, "hi")
        small = joined.select(F.col("lo").alias("hi"), F.col("least").alias("lo")).unionAll(
            least.select("hi", F.col("least").alias("lo"))).where("hi > lo").distinct()
        stars = reuse(small, "checkpoint", f"{folder}/{step}")
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionAll(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())

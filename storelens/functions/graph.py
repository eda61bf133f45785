"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import discard, materialize


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(``node``, ``component``) for every node that ``links`` names; a component is called by
    its smallest node. Direction, repeats and order of the links do not matter.

    In each round a node takes the smallest label among its neighbours, and then the label
    of the node that label names, so labels travel along chains in doubling steps. Labels are
    stored between rounds: lineage stays short, and a lost executor cannot change them. No
    step gathers a node's links: minima are combined before each shuffle.
    """
    ends = links.select(F.col(a).alias("x"), F.col(b).alias("y")).where("x <> y")
    both = materialize(ends.unionByName(ends.select(F.col("y").alias("x"), F.col("x").alias("y"))).distinct(), "links")
    labels = materialize(both.groupBy(F.col("x").alias("node")).agg(
        F.least(F.min("y"), F.first("x")).alias("component")).withColumn("moved", F.lit(True)), "labels")
    while labels.where("moved").limit(1).count():
        offered = (both.join(labels.select(F.col("node").alias("x"), "component"), "x")
                   .groupBy(F.col("y").alias("node")).agg(F.min("component").alias("offer")))
        taken = labels.join(offered, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = taken.join(target, "component").select(
            "node", F.least("component", "next").alias("component"),
            (F.least("component", "next") < F.col("old")).alias("moved"))
        following = materialize(jumped, "labels")
        discard(labels)
        labels = following
    discard(both)
    return labels.select("node", "component")

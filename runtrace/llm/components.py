"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runtrace.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every `node` in the links (`a`, `b`), the smallest node it can reach.

    In each turn a node takes the smallest label among its neighbours, and then the
    label of that label, so that long chains shorten by half.  Each turn is written to
    the checkpoint folder.  No links give an empty result.
    """
    links = materialize(links.filter("a <> b").distinct())
    both = materialize(links.select(F.col("a").alias("node"), F.col("b").alias("next"))
                       .union(links.select("b", "a")))
    labels = materialize(both.groupBy("node").agg(F.min("next").alias("smallest"))
                         .select("node", F.least("node", "smallest").alias("smallest")))
    while True:
        near = (both.join(labels.withColumnRenamed("node", "next"), "next")
                .groupBy("node").agg(F.min("smallest").alias("near")))
        new = labels.join(near, "node").select(
            "node", F.col("smallest").alias("old"), F.least("smallest", "near").alias("smallest"))
        further = new.select(F.col("node").alias("smallest"), F.col("smallest").alias("further"))
        new = materialize(new.join(further, "smallest").select(
            "node", "old", F.least("smallest", "further").alias("smallest")))
        labels = new.drop("old")
        if new.filter("old <> smallest").isEmpty():
            return labels

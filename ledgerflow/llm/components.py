"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import shuffled, store


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id: ``id, component`` from links ``a, b``.

    Every step gives each id the smallest label among its neighbours and then
    the label of that label, so long chains halve with each step. Labels are
    stored between steps; joins read them back directly, so Spark can split a
    key that many links share. An empty table of links gives an empty result.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = store(both.where("a <> b").distinct(), "links")
    labels = store(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        offers = both.join(shuffled(labels), both["b"] == labels["id"]).select(F.col("a").alias("id"), "component")
        lowest = labels.union(offers).groupBy("id").agg(F.min("component").alias("component"))
        heads = labels.select(F.col("id").alias("component"), F.col("component").alias("beyond"))
        after = lowest.join(shuffled(heads), "component").select("id", F.least("component", "beyond").alias("component"))
        after = store(after, "labels")
        changed = after.join(shuffled(labels), ["id", "component"], "left_anti").limit(1).count()
        labels = after
        if not changed:
            return labels

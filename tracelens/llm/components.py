"""Connected groups of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.materialize import materialize


def connected(links: DataFrame) -> DataFrame:
    """For links (a, b) between ids: one row per id with the smallest id it is connected to.

    Every round gives each id the smallest label among its neighbours and then that label's own
    label, so chains shorten by jumps. Rounds are written to the shared folder; the only thing that
    reaches Spark's driver is how many labels changed.
    """
    links = links.where("a != b")
    both = materialize(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("label")))
    while True:
        offered = both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("offer"))
        nearer = labels.join(offered, labels["id"] == offered["a"]).select("id", "label", F.least("label", "offer").alias("next"))
        jump = labels.select(F.col("id").alias("next"), F.col("label").alias("jumped"))
        moved = materialize(nearer.join(jump, "next").select("id", F.least("next", "jumped").alias("new"), "label"))
        labels = moved.select("id", F.col("new").alias("label"))
        if moved.where("new != label").isEmpty():
            return labels

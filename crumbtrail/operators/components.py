"""Connected groups of linked ids, found by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crumbtrail.session import saved


def label_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(id, label)`` for every id of ``nodes``: the smallest id that links reach from it.

    ``links`` holds pairs ``(a, b)`` in both directions.  Each round an id takes
    the smallest label among its neighbours', and then the label of that
    label, so labels travel twice as far from round to round.
    """
    links = saved(links.select("a", "b"), "links")
    labels = saved(nodes.select("id", F.col("id").alias("label")), "labels")
    while True:
        near = links.join(labels, links["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near"))
        hooked = labels.join(near, labels["id"] == near["a"], "left").select(
            "id", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        target = hooked.select(F.col("id").alias("target"), F.col("label").alias("further"))
        labelled = hooked.join(target, F.col("label") == F.col("target"))
        moved = saved(labelled.select("id", "old", F.least("label", "further").alias("label")), "labels")
        if not moved.filter("label != old").take(1):
            return moved.select("id", "label")
        labels = moved.select("id", "label")

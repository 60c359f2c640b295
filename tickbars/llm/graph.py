"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.llm.text import saved


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's smallest node.

    Every round takes the smallest label among the neighbours and then jumps
    to that label's own label, so long chains shrink by more than half.  Only
    aggregates and equi-joins of narrow rows are used and each round is
    written to shared storage.  No links give no rows.
    """
    both = saved(
        links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(),
        "links",
    )
    labels = saved(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select("node", F.least("node", "low").alias("root")),
        "labels",
    )
    while True:
        seen = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("root").alias("near"))
        step = labels.join(seen, labels["node"] == seen["a"]).select("node", F.col("root").alias("was"), F.least("root", "near").alias("to"))
        step = saved(step, "labels")
        jump = step.select(F.col("node").alias("at"), F.col("to").alias("further"))
        step = saved(
            step.join(jump, step["to"] == jump["at"]).select("node", "was", F.least("to", "further").alias("root")), "labels"
        )
        labels = step.select("node", "root")
        if step.where(F.col("root") != F.col("was")).isEmpty():
            return labels

"""Connected components of a graph of links, by tables alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starspark.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for the nodes of ``links`` (``a, b``); a component is named by its smallest node.

    Every round, a node takes the smallest name among its neighbours and then that name's own name, so even long chains
    need few rounds. Each round is stored, which keeps its plan short.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))),
                  "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("component")),
                   "names")
    while True:
        heard = (both.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("heard")))
        nearer = names.join(heard, F.col("node") == F.col("a")).select(
            "node", "component", F.least("component", "heard").alias("next"))
        jump = names.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        after = stored(nearer.join(jump, "next", "left").select(
            "node", F.coalesce("beyond", "next").alias("component"),
            (F.coalesce("beyond", "next") != F.col("component")).alias("changed")), "names")
        names = after.drop("changed")
        if after.where("changed").isEmpty():
            return names

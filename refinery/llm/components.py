"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``root``.

    ``links`` has the columns ``a`` and ``b``, of one sortable type, in either order, repeats and
    self-links included. Each step hangs the neighbours of every node below the smallest among them,
    first the larger neighbours, then the smaller ones, until every link leads to a root. Only
    minima are gathered for a node, so a node with very many links is no burden for a task. Each
    step is written to the checkpoint folder. A node without a link to another one isn't returned.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = _content(links)
    while True:
        both = links.union(links.select("b", "a")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        large = both.join(lowest, "node").where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b").union(lowest.select("a", "low"))
        links = small.distinct().checkpoint()
        found = _content(links)
        if found == state:
            return links.toDF("node", "root")
        state = found


def _content(links: DataFrame):
    """A count and a sum of hashes, which tell whether a step changed the links."""
    return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

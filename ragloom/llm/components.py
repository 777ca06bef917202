"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ragloom.llm.tables import saved


def _to_least(links: DataFrame, job: str) -> DataFrame:
    """Each link with the least neighbour of its first end (or that end itself): ``a, b, least``."""
    least = saved(links.groupBy("a").agg(F.min("b").alias("least")), job)
    return links.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))


def component_labels(links: DataFrame, job: str) -> DataFrame:
    """The least member of the component of each linked node: ``node, component`` for nodes that aren't it themselves.

    ``links`` has long columns ``a`` and ``b``. Alternating steps tie every node's larger neighbours, then its smaller
    ones, to the least neighbour, until the links form stars around each component's least node. No step makes more
    links than there were, and the number of rounds follows the logarithm of the graph's size.
    """
    links = saved(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), job)
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = saved(_to_least(both, job).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), job)
        small = _to_least(large, job)
        links = saved(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                     F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                      .select("link.*").filter("a <> b").distinct(), job)
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state

"""Connected components of a link table, entirely in joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked id the smallest id that it reaches: columns ``id`` and ``component``.

    ``links`` has two columns of one comparable type; direction and repeats don't matter, and
    links with a null are ignored. Alternating star steps hang every id on the smallest
    neighbour known so far until only stars are left, which takes a logarithmic number of
    rounds. Each round is stored in the session's shared folder, and a very connected id costs
    one row for each of its links, never a collected list.
    """
    a, b = links.columns
    edges = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        # Large step: neighbours above an id move to the smallest id next to it.
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small step: an id and its smaller neighbours move to the smallest of them.
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        edges = edges.join(low, "a").select("b", "low").where("b != low").union(low.select("a", "low")).distinct()
        edges = cut_lineage(edges.toDF("a", "b"), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state

"""Connected components of a large graph, as rounds of joins over its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasarlytics.llm.common import merged, saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two bigint columns. Each round links the larger neighbours of
    a node to its smallest one, then the smaller ones, until all links lead
    straight to the smallest node of their component; the number of rounds grows
    with the logarithm of a component's size. Aggregation before each join keeps
    one row a node on that side, so nodes with very many links do no harm. Nulls
    and links of a node to itself are left out. No side of a join is broadcast, so
    the driver holds none of the links.
    """
    left, right = (F.col(name) for name in links.columns[:2])
    stars = saved(links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
                  .where(left.isNotNull() & right.isNotNull() & (left != right)).distinct(), "links")
    seen = None
    while True:
        both = stars.unionByName(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        stars = merged(both, least, "node").where("to > node and to != least") \
            .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = stars.groupBy("node").agg(F.min("to").alias("least"))
        stars = merged(stars, least, "node").select(
            F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"),
            F.col("least").alias("to")).distinct()
        stars = saved(stars, "links")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen:
            return stars.select("node", F.col("to").alias("component")).unionByName(
                stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        seen = state

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id: columns ``id`` and ``component``.

    ``links`` has two id columns. Large-star and small-star steps (Kiveris et al.
    2014) alternate until every id points straight at its component's smallest:
    each step groups by an id, with minima taken before the shuffle, so a node of
    very many links is no single task's burden. Steps are checkpointed.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id > to").distinct()
    state = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.col("id"), F.min("to")).alias("least"))
        # Larger neighbours of each id now point at its smallest neighbour.
        links = both.where("to > id").join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        # Then each id and its smaller neighbours point at the smallest of them.
        least = links.groupBy("id").agg(F.min("to").alias("least"))
        smaller = links.join(least, "id").where("to > least").select(F.col("to").alias("id"), F.col("least").alias("to"))
        links = cut_lineage(least.withColumnRenamed("least", "to").unionByName(smaller).distinct())
        new = links.agg(F.count("*"), F.sum("to"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if new == state:
            return links.select("id", F.col("to").alias("component"))
        state = new

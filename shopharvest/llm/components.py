"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopharvest.session import write_once


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in a link (a, b).

    Each round hangs the neighbours of a node on the smallest of them, alternately for larger and
    for smaller neighbours, so that paths shrink to stars in a number of rounds that grows with
    the logarithm of the path length. Every round is written to shared storage.
    """
    current, before = write_once(_ordered(links), "links"), None
    while True:
        larger = _hang(current.union(current.select(F.col("low"), F.col("high")).toDF("high", "low")), larger=True)
        current = write_once(_hang(larger, larger=False), "links")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("high", "low") % (1 << 40))).first()
        if state == before:
            break
        before = state
    # Every link now joins a node to the smallest of its component.
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        current.select("low", "low").distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    a, b = links.columns[:2]
    return links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).distinct()


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node (``high``) to its smallest neighbour or itself."""
    least = links.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    joined = links.join(least, "high")
    if larger:
        hung = joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("low").alias("a"), F.col("least").alias("b")).union(least.select("high", "least"))
    return _ordered(hung)

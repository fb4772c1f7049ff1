"""Connected components of a table of links, by alternating star contractions.

Each round ties the neighbours of every node to the smallest of them, first the larger
neighbours and then the smaller, until the links form stars.  A round moves no more rows
than there are links, takes minima before it shuffles, and never gathers the neighbours of
a node in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm import tables


def connected_components(links: DataFrame) -> DataFrame:
    """node and component_id, the smallest node it reaches by ``links`` (a, b).

    The smallest nodes themselves are not listed.
    """
    now = tables.stored(_down(links), "component-links")
    seen = _mark(now)
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = tables.stored(_down(larger), "component-links")
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        now = tables.stored(_down(smaller.unionByName(
            least.select("a", F.col("least").alias("b")))), "component-links")
        if (mark := _mark(now)) == seen:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component_id"))
        seen = mark


def _down(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

"""Connected components of links between texts, by alternating star contractions.

Each round moves links towards the least id that a node can see: first from a
node's larger neighbours, then from its smaller ones.  Nodes with many links
are only ever reduced to a minimum, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.joins import SHARES
from marquee.llm.storage import stored


def _with_least(links: DataFrame, node: str, other: str) -> DataFrame:
    """``links`` with the least ``other`` of their ``node`` as ``_least``.

    A node's links are dealt into shares, and its least neighbour is copied to the shares that occur, so a node with
    very many links is not the work of one task and there are never more copies than links.
    """
    shared = links.withColumn("_share", F.pmod(F.xxhash64(other), F.lit(SHARES)).cast("int"))
    least = shared.groupBy(node).agg(F.min(other).alias("_least"), F.collect_set("_share").alias("_shares"))
    copies = least.select(node, "_least", F.explode("_shares").alias("_share"))
    return shared.join(copies, [node, "_share"]).drop("_share")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("_high", "_low").union(links.select("_low", "_high")).toDF("_node", "_other")
    moved = _with_least(both, "_node", "_other").filter(F.col("_other") > F.col("_node"))
    return moved.select(F.col("_other").alias("_high"), F.least("_node", "_least").alias("_low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    moved = _with_least(links, "_high", "_low")
    # The least neighbour keeps its own link to the node; the others are linked to it.
    return moved.select(F.when(F.col("_low") > F.col("_least"), F.col("_low")).otherwise(F.col("_high")).alias("_high"),
                        F.col("_least").alias("_low")).distinct()


def components(links: DataFrame) -> DataFrame:
    """The least id (``_low``) that every linked id (``_high``) can reach.

    ``links`` has the columns ``_high`` and ``_low`` with ``_low`` < ``_high``.
    Ids that are the least of their component have no row.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("_high", "_low"))).first())

    links = stored(links.distinct(), "links")
    before, now = None, state(links)
    while now != before:
        links = stored(_small_star(_large_star(links)), "links")
        before, now = now, state(links)
    return links

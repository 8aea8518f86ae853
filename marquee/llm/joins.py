"""Joins in which one key may hold a large part of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 32


def spread_join(rows: DataFrame, small: DataFrame, on: list[str], by: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``small``, which has one row per key, in ``SHARES`` shares of every key.

    ``by`` names columns of ``rows`` that differ within a key.
    """
    shared = rows.withColumn("_share", F.pmod(F.xxhash64(*by), F.lit(SHARES)).cast("int"))
    copies = small.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return shared.join(copies, [*on, "_share"], how).drop("_share")

"""Served recommendation lists, one row per shown movie."""

from __future__ import annotations

from pyspark.sql import DataFrame


def served_impressions(impressions: DataFrame) -> DataFrame:
    """One row per (request_id, rank): requests logged twice collapse."""
    return impressions.dropDuplicates(["request_id", "rank"])

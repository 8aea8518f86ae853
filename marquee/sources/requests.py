"""Logged recommendation requests read as profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_COUNT = 10
MIN_COUNT = 1
MAX_COUNT = 50


def validate_requests(requests: DataFrame) -> DataFrame:
    """Profiles with defaults applied and a reject reason.

    Null lists become empty lists, a null count becomes 10.  reject_reason is
    'missing_user' when user_id is null, else 'bad_count' when the count is
    outside 1 to 50, else null (a valid request).
    """
    empty = F.array().cast("array<string>")
    n = F.coalesce(F.col("num_recommendations"), F.lit(DEFAULT_COUNT))
    return requests.select(
        "request_id", "user_id",
        F.coalesce("liked_movies", empty).alias("liked_movies"),
        F.coalesce("preferred_genres", empty).alias("preferred_genres"),
        n.cast("int").alias("num_recommendations"),
        "requested_at",
        F.when(F.col("user_id").isNull(), F.lit("missing_user"))
         .when(~n.between(MIN_COUNT, MAX_COUNT), F.lit("bad_count"))
         .alias("reject_reason"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Accepted requests only; ``num_recommendations`` is the list length n."""
    return validate_requests(requests).filter(F.col("reject_reason").isNull()).drop("reject_reason")

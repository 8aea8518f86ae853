"""The ratings export: validation and one current rating per user and movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_RATING = 1.0
MAX_RATING = 5.0


def rating_reject_reason(col: str = "rating"):
    """'missing_rating' or 'out_of_range' for an unusable rating, else null."""
    r = F.col(col)
    return (F.when(r.isNull(), F.lit("missing_rating"))
            .when(~r.between(MIN_RATING, MAX_RATING), F.lit("out_of_range")))


def rejected_ratings(ratings: DataFrame) -> DataFrame:
    """Rows of the export that cannot be used, with the reason."""
    return (ratings.withColumn("reject_reason", rating_reject_reason())
            .filter(F.col("reject_reason").isNotNull()))


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """One rating per (user_id, movie_id): latest ``rated_at``, then the larger
    rating, among rows with a rating in [1, 5].  Movie ids unknown to the
    catalog are kept.  Columns: user_id, movie_id, rating, rated_at.

    Re-ratings and repeats are a few percent of the rows, so one shuffle on
    the pair followed by a per-pair ranking is cheaper than a map-side
    partial aggregate (which would need a sort in every task).
    """
    valid = ratings.filter(F.col("rating").between(MIN_RATING, MAX_RATING)).select(
        "user_id", "movie_id", "rating", "rated_at")
    w = Window.partitionBy("user_id", "movie_id").orderBy(F.col("rated_at").desc(), F.col("rating").desc())
    return valid.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def rating_counts(clean: DataFrame) -> DataFrame:
    """Clean ratings per user.  Columns: user_id, rating_count."""
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))


def eligible_ratings(clean: DataFrame, min_ratings: int = 5) -> DataFrame:
    """Clean ratings of users with at least ``min_ratings`` of them, unchanged."""
    counts = rating_counts(clean).filter(F.col("rating_count") >= min_ratings)
    return clean.join(counts.select("user_id"), "user_id", "left_semi")

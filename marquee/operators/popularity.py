"""Popularity and quality scores of catalog movies, and trending lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import minmax_scaled, round6
from marquee.operators.ranking import global_top_k, top_k

# Weights of scaled trending, vote average and vote count in the popularity score.
POPULARITY_WEIGHTS = (0.4, 0.3, 0.3)
QUALITY_FLOOR = 6.0


def popularity_scores(catalog: DataFrame, weights=POPULARITY_WEIGHTS) -> DataFrame:
    """Adds popularity_score: weighted min-max scaled trending, vote_average and
    vote_count, rounded half-even to 6 places.

    The minima and maxima are one aggregated row joined to every movie, a
    broadcast whose size is fixed at one row.
    """
    cols = ["trending", "vote_average", "vote_count"]
    stats = catalog.agg(*[F.min(c).cast("double").alias(f"{c}_lo") for c in cols],
                        *[F.max(c).cast("double").alias(f"{c}_hi") for c in cols])
    w_t, w_r, w_c = weights
    scored = catalog.crossJoin(F.broadcast(stats)).withColumn(
        "popularity_score",
        round6(F.lit(w_t) * minmax_scaled("trending", F.col("trending_lo"), F.col("trending_hi"))
               + F.lit(w_r) * minmax_scaled("vote_average", F.col("vote_average_lo"),
                                            F.col("vote_average_hi"))
               + F.lit(w_c) * minmax_scaled("vote_count", F.col("vote_count_lo"),
                                            F.col("vote_count_hi"))))
    return scored.drop(*[f"{c}_{s}" for c in cols for s in ("lo", "hi")])


def quality_score(vote_average: str = "vote_average", vote_count: str = "vote_count"):
    """vote_average * ln(max(vote_count, 1)); a null count counts as 0."""
    return F.col(vote_average) * F.log(F.greatest(F.coalesce(F.col(vote_count), F.lit(0)),
                                                  F.lit(1)).cast("double"))


def quality_scores(catalog: DataFrame, floor: float = QUALITY_FLOOR) -> DataFrame:
    """movie_id, quality_score, passes_quality (vote_average >= floor, null fails)."""
    return catalog.select(
        "movie_id", quality_score().alias("quality_score"),
        F.coalesce(F.col("vote_average") >= floor, F.lit(False)).alias("passes_quality"))


def popularity_order():
    return [F.col("popularity_score").desc(), F.col("movie_id").asc()]


def overall_trending(scored: DataFrame, k: int = 20) -> DataFrame:
    """The k most popular movies: rank, movie_id, title, popularity_score."""
    return global_top_k(scored.select("movie_id", "title", "popularity_score"), k,
                        popularity_order()).select("rank", "movie_id", "title",
                                                   "popularity_score")


def genre_trending(scored: DataFrame, k: int = 10) -> DataFrame:
    """The k most popular movies of each genre: genre, rank, movie_id, popularity_score."""
    per_genre = scored.select("movie_id", "popularity_score",
                              F.explode(F.array_distinct("genres")).alias("genre"))
    return top_k(per_genre, k, ["genre"], popularity_order()).select(
        "genre", "rank", "movie_id", "popularity_score")

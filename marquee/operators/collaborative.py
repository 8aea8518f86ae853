"""Collaborative filtering: user and item neighbours, neighbour-based scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k
from marquee.operators.similarity import DEFAULT_BLOCK_SIZE, RANK_DECIMALS, cosine_top_k
from marquee.sources.ratings import rating_counts

USER_NEIGHBOURS = 20
ITEM_NEIGHBOURS = 50
MIN_USER_RATINGS = 3


def active_raters(clean: DataFrame, min_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    """Clean ratings of users with at least ``min_ratings`` of them."""
    keep = rating_counts(clean).filter(F.col("rating_count") >= min_ratings).select("user_id")
    return clean.join(keep, "user_id", "left_semi")


def user_similarity(clean: DataFrame, k: int = USER_NEIGHBOURS,
                    min_ratings: int = MIN_USER_RATINGS,
                    block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Each user's k nearest neighbours by cosine of raw rating vectors.

    Columns: user_id, rank, neighbor_id, similarity.
    """
    top = cosine_top_k(active_raters(clean, min_ratings), k, id_col="user_id", dim_col="movie_id",
                       value_col="rating", block_size=block_size)
    return top.select(F.col("id").alias("user_id"), F.col("rank").cast("int"),
                      F.col("other_id").alias("neighbor_id"), "similarity")


def item_cf_similarity(clean: DataFrame, k: int = ITEM_NEIGHBOURS,
                       block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Each rated movie's k most similar movies by cosine of rating columns.

    Columns: movie_id, rank, similar_movie_id, similarity.
    """
    top = cosine_top_k(clean, k, id_col="movie_id", dim_col="user_id", value_col="rating",
                       block_size=block_size)
    return top.select(F.col("id").alias("movie_id"), F.col("rank").cast("int"),
                      F.col("other_id").alias("similar_movie_id"), "similarity")


def _unseen_means(found: DataFrame, clean: DataFrame, score: str) -> DataFrame:
    """sum(similarity * rating) / sum(similarity) of each (user_id, movie_id) in ``found`` that the user has not rated.

    ``found`` is many times longer than the ratings, so it is shuffled once, by
    user, together with what the users have rated; sums, the choice of unseen
    movies and any later ranking per user stay in those partitions.
    """
    rated = clean.select("user_id", "movie_id", F.lit(None).cast("double").alias("similarity"),
                         F.lit(None).cast("double").alias("rating"), F.lit(True).alias("seen"))
    rows = found.select("user_id", "movie_id", "similarity", "rating", F.lit(False).alias("seen")).unionByName(rated)
    return rows.repartition("user_id").groupBy("user_id", "movie_id").agg(
        (F.sum(F.col("similarity") * F.col("rating")) / F.sum("similarity")).alias(score),
        F.max("seen").alias("seen")).filter(~F.col("seen")).drop("seen")


def neighbour_scores(neighbours: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """collab_score(u, m) = sum(sim * r) / sum(sim) over u's neighbours who rated m,
    for catalog movies u has not rated.  Columns: user_id, movie_id, collab_score.

    Each user meets at most k neighbours' ratings.
    """
    nb = neighbours.select("user_id", F.col("neighbor_id"), "similarity")
    rated = clean.join(catalog.select("movie_id"), "movie_id", "left_semi").select(
        F.col("user_id").alias("neighbor_id"), "movie_id", "rating")
    return _unseen_means(nb.join(rated, "neighbor_id"), clean, "collab_score")


def user_based_recommendations(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top k unseen movies per user by collab_score (movie_id breaks ties)."""
    ranked = top_k(scores, k, ["user_id"],
                   [F.bround("collab_score", RANK_DECIMALS).desc(), F.col("movie_id").asc()])
    return ranked.select("user_id", F.col("rank").cast("int"), "movie_id", "collab_score")


def item_based_scores(item_neighbours: DataFrame, clean: DataFrame, catalog: DataFrame) -> DataFrame:
    """score(u, m) = sum(sim(j, m) * r_uj) / sum(sim(j, m)) over the movies j the
    user rated whose neighbour lists contain m, for catalog movies u has not
    rated.  Each rating meets at most k neighbours, so the join output is
    bounded by k rows per rating.  Columns: user_id, movie_id, item_score.
    """
    nb = item_neighbours.join(catalog.select(F.col("movie_id").alias("similar_movie_id")), "similar_movie_id", "left_semi").select(
        F.col("movie_id").alias("rated_id"), F.col("similar_movie_id").alias("movie_id"), "similarity")
    rated = clean.select("user_id", F.col("movie_id").alias("rated_id"), "rating")
    return _unseen_means(rated.join(nb, "rated_id"), clean, "item_score")


def item_based_recommendations(scores: DataFrame, k: int = 10) -> DataFrame:
    """Top k unseen movies per user by item_score (movie_id breaks ties)."""
    ranked = top_k(scores, k, ["user_id"],
                   [F.bround("item_score", RANK_DECIMALS).desc(), F.col("movie_id").asc()])
    return ranked.select("user_id", F.col("rank").cast("int"), "movie_id", "item_score")

"""Ratings and request jobs: ingestion, eligibility, matrix, split and routing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import interactions
from marquee.plans import routing
from marquee.queries.catalog import CURRENT_CATALOG_SQL, load_catalog
from marquee.session import run_dir
from marquee.sources import catalog as cat
from marquee.sources import ratings as rt
from marquee.sources import requests as rq
from marquee.sources.tables import read_table

# Shared DuckDB statements of clean ratings and valid requests.
CLEAN_RATINGS_SQL = r"""
clean AS (
  SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE rating BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, rating DESC) = 1
)"""

VALID_REQUESTS_SQL = r"""
valid AS (
  SELECT request_id, user_id, coalesce(liked_movies, []) AS liked_movies,
         coalesce(preferred_genres, []) AS preferred_genres,
         coalesce(num_recommendations, 10) AS n, requested_at
  FROM profile_requests
  WHERE user_id IS NOT NULL AND coalesce(num_recommendations, 10) BETWEEN 1 AND 50
)"""

INGESTED_RATINGS_SQL = "WITH" + CLEAN_RATINGS_SQL + " SELECT * FROM clean"

ELIGIBLE_RATINGS_SQL = "WITH" + CLEAN_RATINGS_SQL + r"""
SELECT * FROM clean WHERE user_id IN (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 5)"""

INTERACTION_MATRIX_SQL = "WITH" + CLEAN_RATINGS_SQL + r"""
SELECT user_id, movie_id, rating, avg(rating) OVER (PARTITION BY user_id) AS user_mean,
       rating - avg(rating) OVER (PARTITION BY user_id) AS centered
FROM clean"""

HOLDOUT_SPLIT_SQL = "WITH" + CLEAN_RATINGS_SQL + r""",
m AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS c,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS recent
      FROM clean)
SELECT user_id, movie_id, rating, CASE WHEN recent <= floor(0.2 * c) THEN 'test' ELSE 'train' END AS part,
       recent <= floor(0.2 * c) AND rating >= 4.0 AS relevant
FROM m"""

VALIDATE_REQUESTS_SQL = r"""
SELECT request_id, user_id, coalesce(liked_movies, []) AS liked_movies,
       coalesce(preferred_genres, []) AS preferred_genres,
       coalesce(num_recommendations, 10) AS num_recommendations, requested_at,
       CASE WHEN user_id IS NULL THEN 'missing_user'
            WHEN coalesce(num_recommendations, 10) NOT BETWEEN 1 AND 50 THEN 'bad_count' END AS reject_reason
FROM profile_requests"""

ROUTE_USERS_SQL = "WITH" + CLEAN_RATINGS_SQL + "," + VALID_REQUESTS_SQL + r""",
cnt AS (SELECT user_id, count(*) AS c FROM clean GROUP BY user_id)
SELECT request_id, v.user_id, coalesce(c, 0) AS rating_count,
       CASE WHEN coalesce(c, 0) < 3 THEN 'popularity' WHEN coalesce(c, 0) < 10 THEN 'hybrid'
            ELSE 'collaborative_primary' END AS strategy
FROM valid v LEFT JOIN cnt USING (user_id)"""

REQUEST_ROUTE_MIX_SQL = "WITH" + CLEAN_RATINGS_SQL + r""",
cnt AS (SELECT user_id, count(*) AS c FROM clean GROUP BY user_id),
o AS (SELECT CAST(requested_at AS DATE) AS day,
             CASE WHEN p.user_id IS NULL THEN 'missing_user'
                  WHEN coalesce(num_recommendations, 10) NOT BETWEEN 1 AND 50 THEN 'bad_count'
                  WHEN coalesce(c, 0) < 3 THEN 'popularity' WHEN coalesce(c, 0) < 10 THEN 'hybrid'
                  ELSE 'collaborative_primary' END AS outcome
      FROM profile_requests p LEFT JOIN cnt USING (user_id))
SELECT day, outcome, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM o GROUP BY day, outcome"""

RESOLVE_LIKED_TITLES_SQL = "WITH" + CURRENT_CATALOG_SQL + "," + VALID_REQUESTS_SQL + r""",
titles AS (SELECT title, min(movie_id) AS movie_id FROM catalog GROUP BY title),
liked AS (SELECT request_id, unnest(liked_movies) AS liked_title,
                 unnest(generate_series(1, len(liked_movies))) AS position FROM valid)
SELECT request_id, CAST(position AS INTEGER) AS position, liked_title, movie_id
FROM liked JOIN titles ON trim(liked_title) = titles.title"""

RESOLVE_PARTIAL_TITLES_SQL = RESOLVE_LIKED_TITLES_SQL.replace("SELECT request_id, CAST(position", ", exact AS (SELECT request_id, CAST(position") + r"""),
missed AS (SELECT * FROM liked WHERE trim(liked_title) <> ''
           AND NOT EXISTS (SELECT 1 FROM exact e WHERE e.request_id = liked.request_id AND e.position = liked.position)),
found AS (SELECT t.liked_title, c.movie_id FROM (SELECT DISTINCT liked_title FROM missed) t
          JOIN catalog c ON contains(lower(trim(c.title)), lower(trim(t.liked_title)))
          QUALIFY row_number() OVER (PARTITION BY t.liked_title ORDER BY length(trim(c.title)), c.movie_id) = 1)
SELECT *, false AS partial FROM exact
UNION ALL SELECT request_id, CAST(position AS INTEGER), liked_title, movie_id, true FROM missed JOIN found USING (liked_title)"""

RATING_DISTRIBUTION_BY_GENRE_SQL = "WITH" + CURRENT_CATALOG_SQL + "," + CLEAN_RATINGS_SQL + r""",
g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM catalog)
SELECT genre, count(*) AS ratings, count(DISTINCT user_id) AS users, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating >= 4.0) / count(*) AS high_share
FROM clean JOIN g USING (movie_id) GROUP BY genre"""


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.clean_ratings(read_table(spark, data_dir, "ratings"))


def load_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.valid_requests(read_table(spark, data_dir, "profile_requests"))


def ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings written as a table; unusable rows go to a quarantine table."""
    raw = read_table(spark, data_dir, "ratings")
    out = run_dir(spark, "ratings")
    rt.rejected_ratings(raw).write.mode("errorifexists").parquet(f"{out}/quarantine")
    rt.clean_ratings(raw).write.mode("errorifexists").parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def eligible_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.eligible_ratings(load_clean_ratings(spark, data_dir), 5)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.interaction_matrix(load_clean_ratings(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions.holdout_split(load_clean_ratings(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests as profiles with a reject reason; rejected ones also go to a quarantine."""
    validated = rq.validate_requests(read_table(spark, data_dir, "profile_requests"))
    out = run_dir(spark, "requests")
    (validated.filter(F.col("reject_reason").isNotNull())
     .write.mode("errorifexists").parquet(f"{out}/quarantine"))
    return validated


def route_users(spark: SparkSession, data_dir: str) -> DataFrame:
    routed = routing.route_requests(load_valid_requests(spark, data_dir),
                                    load_clean_ratings(spark, data_dir))
    return routed.select("request_id", "user_id", "rating_count", "strategy")


def request_route_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = rq.validate_requests(read_table(spark, data_dir, "profile_requests"))
    return routing.route_mix(routing.request_outcomes(validated, load_clean_ratings(spark, data_dir)))


def resolve_liked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return routing.resolve_liked_titles(load_valid_requests(spark, data_dir),
                                        cat.title_index(load_catalog(spark, data_dir)))


def resolve_partial_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog movies that users mean by their liked titles, also by those typed in part or in another case."""
    catalog = load_catalog(spark, data_dir)
    return routing.resolve_partial_titles(load_valid_requests(spark, data_dir), catalog, cat.title_index(catalog))


def rating_distribution_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each genre is rated: ratings, distinct raters, mean and share of 4 or more."""
    genres = load_catalog(spark, data_dir).select(
        "movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    rated = load_clean_ratings(spark, data_dir).join(genres, "movie_id")
    return rated.groupBy("genre").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"),
        F.avg("rating").alias("avg_rating"),
        (F.count_if(F.col("rating") >= 4.0) / F.count(F.lit(1))).alias("high_share"))

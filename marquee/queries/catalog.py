"""Catalog jobs: ingestion, quality report, listings, popularity and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import catalog as listing
from marquee.operators import popularity as pop
from marquee.session import run_dir
from marquee.sources import catalog as cat
from marquee.sources.tables import read_table

# Shared DuckDB statement of the current catalog, used by the statements below.
CURRENT_CATALOG_SQL = r"""
latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM movies)
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC,
                             title DESC NULLS LAST, overview DESC NULLS LAST, genres DESC NULLS LAST,
                             release_date DESC NULLS LAST, vote_average DESC NULLS LAST,
                             vote_count DESC NULLS LAST, trending DESC NULLS LAST) = 1
),
catalog AS (
  SELECT movie_id, trim(title) AS title, overview,
         CASE WHEN regexp_full_match(trim(genres),
                '\[\s*((''[^'']*''|"[^"]*")\s*(,\s*(''[^'']*''|"[^"]*")\s*)*)?\]')
              THEN list_transform(regexp_extract_all(trim(genres), '''[^'']*''|"[^"]*"'),
                                  lambda x: trim(x[2:-2]))
              ELSE []::VARCHAR[] END AS genres,
         CASE WHEN regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}')
              THEN try_cast(release_date AS DATE) END AS release_date,
         vote_average, vote_count, trending, fetched_at
  FROM latest WHERE title IS NOT NULL AND trim(title) <> ''
)"""

INGESTED_CATALOG_SQL = "WITH" + CURRENT_CATALOG_SQL + " SELECT * FROM catalog"

LIST_MOVIES_SQL = "WITH" + CURRENT_CATALOG_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY vote_average DESC NULLS LAST, movie_id) AS INTEGER) AS position,
       movie_id, title, vote_average, genres, release_date,
       CASE WHEN length(overview) > 200 THEN substr(overview, 1, 200) || '...' ELSE overview END AS overview
FROM catalog WHERE list_contains(genres, 'Action')
ORDER BY vote_average DESC NULLS LAST, movie_id LIMIT 20"""

TOP_MOVIES_PER_GENRE_SQL = "WITH" + CURRENT_CATALOG_SQL + r""",
pg AS (SELECT DISTINCT movie_id, title, vote_average, unnest(genres) AS genre FROM catalog)
SELECT genre, CAST(position AS INTEGER) AS position, movie_id, title, vote_average FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY vote_average DESC NULLS LAST, movie_id) AS position
  FROM pg) WHERE position <= 5"""

POPULARITY_SCORES_SQL = "WITH" + CURRENT_CATALOG_SQL + r""",
s AS (SELECT min(trending) tl, max(trending) th, min(vote_average) rl, max(vote_average) rh,
             min(vote_count)::DOUBLE cl, max(vote_count)::DOUBLE ch FROM catalog),
scored AS (
  SELECT movie_id, title, genres,
    round_even(0.4 * CASE WHEN trending IS NULL OR th = tl THEN 0 ELSE (trending - tl) / (th - tl) END
             + 0.3 * CASE WHEN vote_average IS NULL OR rh = rl THEN 0 ELSE (vote_average - rl) / (rh - rl) END
             + 0.3 * CASE WHEN vote_count IS NULL OR ch = cl THEN 0 ELSE (vote_count - cl) / (ch - cl) END, 6)
      AS popularity_score
  FROM catalog, s)"""

POPULARITY_SCORES_ONLY_SQL = POPULARITY_SCORES_SQL + " SELECT movie_id, popularity_score FROM scored"

OVERALL_TRENDING_SQL = POPULARITY_SCORES_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY popularity_score DESC, movie_id) AS INTEGER) AS rank,
       movie_id, title, popularity_score
FROM scored ORDER BY popularity_score DESC, movie_id LIMIT 20"""

GENRE_TRENDING_SQL = POPULARITY_SCORES_SQL + r""",
pg AS (SELECT DISTINCT movie_id, popularity_score, unnest(genres) AS genre FROM scored)
SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, popularity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY popularity_score DESC, movie_id) AS rank
  FROM pg) WHERE rank <= 10"""

QUALITY_SCORES_SQL = "WITH" + CURRENT_CATALOG_SQL + r"""
SELECT movie_id, vote_average * ln(greatest(coalesce(vote_count, 0), 1)) AS quality_score,
       coalesce(vote_average >= 6.0, false) AS passes_quality
FROM catalog"""

CATALOG_QUALITY_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM movies),
latest AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY fetched_at DESC,
             title DESC NULLS LAST, overview DESC NULLS LAST, genres DESC NULLS LAST) = 1),
v AS (SELECT movie_id, count(*) n FROM d GROUP BY movie_id)
SELECT (SELECT count(*) FROM movies) AS raw_rows,
       (SELECT count(*) FROM v) AS distinct_ids,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM d) AS repeated_rows,
       (SELECT count(*) FILTER (WHERE n > 1) FROM v) AS refetched_ids,
       count(*) FILTER (WHERE title IS NULL OR trim(title) = '') AS untitled,
       count(*) FILTER (WHERE genres IS NOT NULL AND NOT regexp_full_match(trim(genres),
            '\[\s*((''[^'']*''|"[^"]*")\s*(,\s*(''[^'']*''|"[^"]*")\s*)*)?\]')) AS unparsed_genres,
       count(*) FILTER (WHERE genres IS NULL) AS missing_genres,
       count(*) FILTER (WHERE overview IS NULL OR trim(overview) = '') AS missing_overview,
       count(*) FILTER (WHERE release_date IS NOT NULL AND NOT (regexp_full_match(release_date, '\d{4}-\d{2}-\d{2}')
            AND try_cast(release_date AS DATE) IS NOT NULL)) AS bad_release_date,
       count(*) FILTER (WHERE vote_average IS NULL) AS null_vote_average
FROM latest"""


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.current_catalog(read_table(spark, data_dir, "movies"))


def ingest_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fetches to the current typed catalog, written as a Parquet table."""
    out = f"{run_dir(spark, 'catalog')}/movies"
    load_catalog(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_quality_report(read_table(spark, data_dir, "movies"))


def list_movies(spark: SparkSession, data_dir: str, genre: str | None = "Action",
                limit: int = 20) -> DataFrame:
    return listing.list_movies(load_catalog(spark, data_dir), genre, limit)


def top_movies_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing.top_movies_per_genre(load_catalog(spark, data_dir), 5)


def popularity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.popularity_scores(load_catalog(spark, data_dir)).select("movie_id", "popularity_score")


def overall_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.overall_trending(pop.popularity_scores(load_catalog(spark, data_dir)), 20)


def genre_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.genre_trending(pop.popularity_scores(load_catalog(spark, data_dir)), 10)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return pop.quality_scores(load_catalog(spark, data_dir))

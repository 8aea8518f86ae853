"""The movie catalog: from repeated raw fetches to the current typed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import (
    blank,
    genre_list_parses,
    parse_genre_list,
    parse_iso_date,
    strip_ws,
)

_RAW_COLUMNS = ["title", "overview", "genres", "release_date", "vote_average",
                "vote_count", "trending"]


def latest_fetch(movies: DataFrame) -> DataFrame:
    """One raw row per movie_id: the one with the latest ``fetched_at``.

    Exact repeats collapse.  The maximum of a struct led by ``fetched_at`` is a
    commutative aggregate, so each task pre-aggregates before the shuffle on
    ``movie_id`` and the result does not depend on partitioning.
    """
    latest = movies.groupBy("movie_id").agg(
        F.max(F.struct("fetched_at", *_RAW_COLUMNS)).alias("r"))
    return latest.select("movie_id", *[F.col(f"r.{c}").alias(c) for c in _RAW_COLUMNS],
                         F.col("r.fetched_at").alias("fetched_at"))


def typed_catalog(latest: DataFrame) -> DataFrame:
    """Type and clean current rows; untitled movies are dropped."""
    return (latest.filter(~blank("title"))
            .select("movie_id",
                    strip_ws("title").alias("title"),
                    "overview",
                    parse_genre_list("genres").alias("genres"),
                    parse_iso_date("release_date").alias("release_date"),
                    "vote_average", "vote_count", "trending", "fetched_at"))


def current_catalog(movies: DataFrame) -> DataFrame:
    """The current catalog: latest fetch per movie, titled, typed.

    Columns: movie_id, title (trimmed), overview, genres array<string> (never
    null), release_date date, vote_average, vote_count, trending, fetched_at.
    """
    return typed_catalog(latest_fetch(movies))


def title_index(catalog: DataFrame) -> DataFrame:
    """Trimmed catalog title to movie id; a title shared by remakes maps to the
    lowest id.  Columns: title, movie_id."""
    return catalog.groupBy("title").agg(F.min("movie_id").alias("movie_id"))


def catalog_quality_report(movies: DataFrame) -> DataFrame:
    """One row counting the defects ingestion has to repair.

    raw_rows, distinct_ids, repeated_rows (raw minus distinct whole rows),
    refetched_ids (ids with more than one distinct row) and, over the current
    row of each id: untitled, unparsed_genres, missing_genres,
    missing_overview, bad_release_date, null_vote_average.
    """
    raw = movies.agg(F.count(F.lit(1)).alias("raw_rows"))
    per_id = (movies.distinct().groupBy("movie_id")
              .agg(F.count(F.lit(1)).alias("versions")))
    ids = per_id.agg(F.count(F.lit(1)).alias("distinct_ids"),
                     F.sum("versions").alias("distinct_rows"),
                     F.count_if(F.col("versions") > 1).alias("refetched_ids"))
    cur = latest_fetch(movies)
    defects = cur.agg(
        F.count_if(blank("title")).alias("untitled"),
        F.count_if(F.col("genres").isNotNull() & ~genre_list_parses("genres")).alias("unparsed_genres"),
        F.count_if(F.col("genres").isNull()).alias("missing_genres"),
        F.count_if(blank("overview")).alias("missing_overview"),
        F.count_if(F.col("release_date").isNotNull()
                   & parse_iso_date("release_date").isNull()).alias("bad_release_date"),
        F.count_if(F.col("vote_average").isNull()).alias("null_vote_average"),
    )
    # Each side is a single aggregated row, so the cross product is one row.
    return (raw.crossJoin(ids).crossJoin(defects)
            .select(F.col("raw_rows").cast("long"),
                    F.col("distinct_ids").cast("long"),
                    (F.col("raw_rows") - F.col("distinct_rows")).cast("long").alias("repeated_rows"),
                    F.col("refetched_ids").cast("long"),
                    *[F.col(c).cast("long") for c in
                      ["untitled", "unparsed_genres", "missing_genres", "missing_overview",
                       "bad_release_date", "null_vote_average"]]))

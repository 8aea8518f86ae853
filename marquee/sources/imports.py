"""Tables delivered by others as CSV or JSON files with their own column names."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import strip_ws
from marquee.schemas import TABLES
from marquee.session import run_dir
from marquee.sources.catalog import current_catalog
from marquee.sources.ratings import clean_ratings, rejected_ratings

# Quotes are doubled within quoted text, so backslashes are ordinary, and blanks stay.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Nothing at all is null, a pair of quotes is an empty text.
_READ_CSV = CSV_OPTIONS | {"nullValue": "\0", "emptyValue": ""}


@dataclass(frozen=True)
class Delivery:
    """Files at ``path`` in a ``format`` ('csv' or 'json', one object per line); ``columns`` maps our names to theirs.

    ``multiline`` says whether values in CSV files may hold line breaks; such
    a file is read by a single task.  By default they may in tables with text,
    such as catalogs, and not in ratings.
    """

    path: str
    format: str
    columns: dict[str, str]
    multiline: bool | None = None


def read_delivery(spark: SparkSession, delivery: Delivery, schema: T.StructType) -> DataFrame:
    """The mapped columns in the types of ``schema``, and ``unreadable``: names of those whose value isn't of its type.

    Other columns are ignored.  Raises ValueError if a mapped one is missing.
    """
    has_text = any(isinstance(f.dataType, T.StringType) for f in schema)
    multiline = has_text if delivery.multiline is None else delivery.multiline
    options = _READ_CSV | {"multiLine": multiline} if delivery.format == "csv" else {"primitivesAsString": True}
    raw = spark.read.format(delivery.format).options(**options).load(delivery.path)
    missing = [theirs for theirs in delivery.columns.values() if theirs not in raw.columns]
    if missing:
        raise ValueError(f"{delivery.path} has no column {', '.join(missing)}")
    text = {f.name: F.col(f"`{delivery.columns[f.name]}`").cast("string") if f.name in delivery.columns else F.lit(None)
            for f in schema}
    wrong = [F.when(text[f.name].isNotNull() & text[f.name].try_cast(f.dataType).isNull(), f.name)
             for f in schema if f.name in delivery.columns]
    return raw.select(*(text[f.name].try_cast(f.dataType).alias(f.name) for f in schema),
                      F.nullif(F.concat_ws(", ", *wrong), F.lit("")).alias("unreadable"))


def _all_rows(spark: SparkSession, deliveries: list[Delivery], table: str) -> DataFrame:
    return reduce(DataFrame.unionByName, (read_delivery(spark, d, TABLES[table]) for d in deliveries))


def import_ratings(spark: SparkSession, deliveries: list[Delivery]) -> DataFrame:
    """Clean ratings of all deliveries, written as a table; rejected rows go to a quarantine with their reason."""
    rows, out = _all_rows(spark, deliveries, "ratings"), run_dir(spark, "imported-ratings")
    unreadable = rows.filter("unreadable IS NOT NULL").withColumn("reject_reason", F.concat(F.lit("unreadable: "), "unreadable"))
    readable = rows.filter("unreadable IS NULL")
    unreadable.unionByName(rejected_ratings(readable)).drop("unreadable").write.parquet(f"{out}/quarantine")
    clean_ratings(readable).write.parquet(f"{out}/ratings")
    return spark.read.parquet(f"{out}/ratings")


def import_catalog(spark: SparkSession, deliveries: list[Delivery]) -> DataFrame:
    """The current catalog of all deliveries, written as a table; rows with unreadable values are left out."""
    out = f"{run_dir(spark, 'imported-catalog')}/movies"
    current_catalog(_all_rows(spark, deliveries, "movies").filter("unreadable IS NULL")).write.parquet(out)
    return spark.read.parquet(out)


def match_by_title(movies: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog movie of every movie of another service: source_id, movie_id.

    ``movies`` has source_id and a name that ends with the year in brackets.
    Titles are compared in lower case and without white space around them; of
    several movies with the same title and year the lowest movie_id counts.
    Movies without a year or a match have no row.
    """
    key = lambda title: F.lower(strip_ws(title))
    named = movies.select("source_id", key(F.regexp_extract("name", r"(?s)^(.*)\([0-9]{4}\)\z", 1)).alias("title"),
                          F.regexp_extract("name", r"\(([0-9]{4})\)\z", 1).try_cast("int").alias("year"))
    known = catalog.groupBy(key(F.col("title")).alias("title"), F.year("release_date").alias("year")).agg(
        F.min("movie_id").alias("movie_id"))
    return named.join(known, ["title", "year"]).groupBy("source_id").agg(F.min("movie_id").alias("movie_id"))


def import_ratings_by_title(ratings: DataFrame, movies: DataFrame, catalog: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Ratings of another service under catalog ids, cleaned so that its movies that became one compete.

    ``ratings`` has user_id, source_id, rating and rated_at.  Beside the result
    a new folder gets the mapping of ids, the rejected ratings with their
    reason and, given ``existing`` ratings, both merged into one table.
    """
    spark = ratings.sparkSession
    out = run_dir(spark, "ratings-by-title")
    match_by_title(movies, catalog).write.parquet(f"{out}/mapping")
    mapped = ratings.join(spark.read.parquet(f"{out}/mapping"), "source_id", "left")
    unknown = mapped.filter("movie_id IS NULL").withColumn("reject_reason", F.lit("unknown_movie"))
    found = mapped.filter("movie_id IS NOT NULL")
    unknown.unionByName(rejected_ratings(found)).write.parquet(f"{out}/quarantine")
    clean_ratings(found).write.parquet(f"{out}/ratings")
    imported = spark.read.parquet(f"{out}/ratings")
    if existing is not None:
        clean_ratings(existing.select(*imported.columns).unionByName(imported)).write.parquet(f"{out}/merged")
    return imported

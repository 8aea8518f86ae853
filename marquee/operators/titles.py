"""Finding the catalog title that a text is a part of.

Titles are indexed by their runs of one to three characters.  A text of up to
three characters is such a run, so its answer stands in the index.  A longer
one is compared only with the titles that hold its rarest run, never with the
whole catalog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import strip_ws

GRAM = 3


def _runs(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters of ``text``; none if it is shorter."""
    starts = F.sequence(F.lit(1), F.char_length(text) - size + 1)
    return F.when(F.char_length(text) >= size,
                  F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, F.lit(size))))).otherwise(
                      F.array().cast("array<string>"))


def containing_titles(texts: DataFrame, catalog: DataFrame) -> DataFrame:
    """The movie whose title contains each distinct ``text``: text, movie_id.

    Both sides count in lower case and without white space around them.  Of
    several titles the shortest wins, then the lowest movie_id.  Blank texts
    and those that no title contains have no row.
    """
    place = F.struct(F.char_length(strip_ws("title")).alias("length"), "movie_id")
    titles = catalog.select(F.lower(strip_ws("title")).alias("key"), place.alias("place")).groupBy("key").agg(
        F.min("place").alias("place"))
    runs = titles.select("key", "place", F.explode(F.concat(*(_runs(F.col("key"), n) for n in range(1, GRAM + 1)))).alias("run"))
    index = runs.groupBy("run").agg(F.min("place").alias("best"), F.count(F.lit(1)).alias("titles"))

    wanted = texts.select("text", F.lower(strip_ws("text")).alias("part")).filter("part != ''").distinct()
    parts = wanted.select("part").distinct()
    short = parts.filter(F.char_length("part") <= GRAM).join(index, F.col("part") == F.col("run")).select("part", "best")
    long = parts.filter(F.char_length("part") > GRAM)
    # A run that no title holds drops out here; whether all of them are held is seen when the title is compared.
    rarest = (long.select("part", F.explode(_runs(F.col("part"), GRAM)).alias("run")).join(index, "run")
              .groupBy("part").agg(F.min(F.struct("titles", "run")).alias("rarest")).select("part", F.col("rarest.run").alias("run")))
    found = rarest.join(runs.filter(F.char_length("run") == GRAM), "run").filter(F.contains("key", "part")).groupBy("part").agg(
        F.min("place").alias("best"))
    return wanted.join(short.unionByName(found), "part").select("text", F.col("best.movie_id").alias("movie_id"))

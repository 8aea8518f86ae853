"""Linking served impressions to later feedback on the same movie.

An impression is reached by an action when the same user sent that action
for the same movie with event_ts in [shown_at, shown_at + within).  This is an
interval join.  Rather than pairing every impression with every event of its
(user, movie), both sides get a time bucket of width ``within``: an event can
only match impressions of its own bucket or the one before, so each event is
offered to two buckets and the join is an equi-join on (user, movie, bucket)
plus the range test, run as a semi-join (each impression is kept at most once,
no pairs are emitted).  Adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MICROS = 86_400_000_000
FUNNEL_STAGES = ["clicked", "watched", "rated", "dismissed"]


def reached_impressions(impressions: DataFrame, events: DataFrame,
                        keys: Sequence[str] = ("user_id", "movie_id"),
                        within_micros: int = DAY_MICROS) -> DataFrame:
    """The impressions (all their columns) that some event reaches.

    ``events`` needs ``keys`` and ``event_ts``; repeated events are harmless.
    """
    keys = list(keys)
    imp = impressions.withColumn("_t", F.unix_micros("shown_at")).withColumn(
        "_b", F.floor(F.col("_t") / within_micros))
    ev = (events.select(*keys, F.unix_micros("event_ts").alias("_e")).distinct()
          .withColumn("_b0", F.floor(F.col("_e") / within_micros))
          .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_e",
                  F.explode(F.array(F.col("_b0"), F.col("_b0") - 1)).alias("_eb")))
    cond = [imp[k] == ev[f"_k_{k}"] for k in keys] + [
        imp["_b"] == ev["_eb"], ev["_e"] >= imp["_t"], ev["_e"] < imp["_t"] + within_micros]
    return imp.join(ev, cond, "left_semi").drop("_t", "_b")


def clicks(feedback_with_ids: DataFrame) -> DataFrame:
    """Accepted feedback resolved to movie ids whose action is exactly 'clicked'."""
    return feedback_with_ids.filter(F.col("action") == "clicked").select(
        "user_id", "movie_id", "event_ts")


def with_clicked(impressions: DataFrame, feedback_with_ids: DataFrame,
                 within_micros: int = DAY_MICROS) -> DataFrame:
    """Impressions with a boolean ``clicked``.

    The clicked impressions' keys (request_id, rank) are joined back; that
    side is no larger than the clicks, and the impressions are already
    partitioned on those keys by their de-duplication.
    """
    hit = reached_impressions(impressions, clicks(feedback_with_ids), within_micros=within_micros)
    keys = hit.select("request_id", "rank").withColumn("clicked", F.lit(True))
    return (impressions.join(keys, ["request_id", "rank"], "left")
            .withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(False))))


def funnel_stages(impressions: DataFrame, feedback_with_ids: DataFrame,
                  stages: Sequence[str] = FUNNEL_STAGES,
                  within_micros: int = DAY_MICROS) -> DataFrame:
    """``impressions`` with a boolean column for each stage: whether they reach it.

    An impression is reached by the latest event of its own time bucket or by
    the earliest of the next one, or by none.  So a (user, movie, bucket) needs
    two times per stage, and all stages share one join that neither repeats nor
    drops an impression.
    """
    def bucket(micros: str) -> Column:
        return F.col(micros) - F.pmod(F.col(micros), F.lit(within_micros))

    events = (feedback_with_ids.filter(F.col("action").isin(list(stages)))
              .select("user_id", "movie_id", "action", F.unix_micros("event_ts").alias("_e"))
              .withColumn("_next", F.explode(F.array(F.lit(False), F.lit(True))))
              .withColumn("_b", bucket("_e") - F.when(F.col("_next"), F.lit(within_micros)).otherwise(F.lit(0))))
    times = events.groupBy("user_id", "movie_id", "_b").agg(*[column for i, stage in enumerate(stages) for column in (
        F.max(F.when((F.col("action") == stage) & ~F.col("_next"), F.col("_e"))).alias(f"_last{i}"),
        F.min(F.when((F.col("action") == stage) & F.col("_next"), F.col("_e"))).alias(f"_first{i}"))])
    timed = impressions.withColumn("_t", F.unix_micros("shown_at")).withColumn("_b", bucket("_t"))
    reached = [(F.coalesce(F.col(f"_last{i}") >= F.col("_t"), F.lit(False))
                | F.coalesce(F.col(f"_first{i}") < F.col("_t") + within_micros, F.lit(False))).alias(stage)
               for i, stage in enumerate(stages)]
    return timed.join(times, ["user_id", "movie_id", "_b"], "left").select(*impressions.columns, *reached)


def catalog_exposure(served: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per strategy: impressions, movies shown, coverage of the catalog, Gini coefficient and genres per list.

    The Gini coefficient needs the movies in order of their impressions; those
    with as many are taken together, so only distinct numbers are ordered.
    """
    shown = served.join(catalog.select("movie_id", "genres"), "movie_id")
    n_movies = catalog.count()
    per_movie = shown.groupBy("strategy", "movie_id").agg(F.count(F.lit(1)).alias("x"))
    alike = per_movie.groupBy("strategy", "x").agg(F.count(F.lit(1)).alias("c"))
    below = Window.partitionBy("strategy").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy("strategy")
    before = n_movies - F.sum("c").over(everything) + F.coalesce(F.sum("c").over(below), F.lit(0))
    places = F.col("c") * F.col("before") + F.col("c") * (F.col("c") + 1) / 2
    spread = alike.withColumn("before", before).groupBy("strategy").agg(
        F.sum(F.col("x") * F.col("c")).alias("impressions"), F.sum("c").alias("movies_shown"),
        F.sum(F.col("x") * (2 * places - F.col("c") * (n_movies + 1))).alias("uneven"))
    # A list's genres are counted in the task that has the whole list; no genre becomes a row.
    genres = shown.select("strategy", "request_id", "genres").repartition("request_id").groupBy("strategy", "request_id").agg(
        F.size(F.array_compact(F.array_distinct(F.flatten(F.collect_set("genres"))))).alias("genres"))
    mean = genres.groupBy("strategy").agg(F.avg("genres").alias("mean_genres"))
    return spread.join(mean, "strategy").select(
        "strategy", "impressions", "movies_shown", (F.col("movies_shown") / n_movies).alias("coverage"),
        (F.col("uneven") / (n_movies * F.col("impressions"))).alias("gini"), "mean_genres")

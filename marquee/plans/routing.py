"""Routing of recommendation requests to a strategy by rating history."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import strip_ws
from marquee.operators.ranking import top_k
from marquee.operators.titles import containing_titles
from marquee.sources.ratings import rating_counts

# Below LOW stored ratings a user gets popularity lists, from HIGH on the
# factorization-first lists, in between the balanced hybrid.
LOW = 3
HIGH = 10
POPULARITY = "popularity"
HYBRID = "hybrid"
COLLABORATIVE = "collaborative_primary"


def strategy_for(count: Column, low: int = LOW, high: int = HIGH) -> Column:
    return (F.when(count < low, F.lit(POPULARITY))
            .when(count < high, F.lit(HYBRID))
            .otherwise(F.lit(COLLABORATIVE)))


def route_requests(valid: DataFrame, clean: DataFrame, low: int = LOW, high: int = HIGH,
                   routes: Mapping[str, Column] | None = None) -> DataFrame:
    """Adds rating_count (clean ratings of the user, 0 if none) and strategy.

    ``routes`` gives further strategies the requests that meet their conditions.

    The per-user counts are one row per user; a user sending a large share of
    the requests is a skewed key on the request side only, which adaptive
    execution splits.
    """
    counts = rating_counts(clean)
    routed = valid.join(counts, "user_id", "left").withColumn(
        "rating_count", F.coalesce(F.col("rating_count"), F.lit(0)).cast("long"))
    strategy = strategy_for(F.col("rating_count"), low, high)
    for name, condition in (routes or {}).items():
        strategy = F.when(condition, F.lit(name)).otherwise(strategy)
    return routed.withColumn("strategy", strategy)


def request_outcomes(validated: DataFrame, clean: DataFrame) -> DataFrame:
    """Every request with its outcome: the reject reason or the route."""
    counts = rating_counts(clean)
    joined = validated.join(counts, "user_id", "left")
    n = F.coalesce(F.col("rating_count"), F.lit(0))
    return joined.withColumn("outcome", F.coalesce(F.col("reject_reason"), strategy_for(n)))


def route_mix(outcomes: DataFrame) -> DataFrame:
    """Per UTC day and outcome: requests and their share of the day's requests."""
    daily = outcomes.groupBy(F.to_date("requested_at").alias("day"), "outcome").agg(
        F.count(F.lit(1)).alias("requests"))
    totals = daily.groupBy("day").agg(F.sum("requests").alias("day_total"))
    return (daily.join(totals, "day")
            .select("day", "outcome", "requests",
                    (F.col("requests") / F.col("day_total")).alias("share")))


def resolve_liked_titles(valid: DataFrame, titles: DataFrame) -> DataFrame:
    """One row per request and 1-based list position whose trimmed liked title
    is a catalog title (exact, case-sensitive); shared titles map to the lowest
    id.  Columns: request_id, position, liked_title, movie_id."""
    liked = valid.select("request_id", F.posexplode("liked_movies").alias("pos", "liked_title"))
    keyed = liked.filter(F.col("liked_title").isNotNull()).withColumn(
        "title", strip_ws("liked_title"))
    return keyed.join(titles, "title").select(
        "request_id", (F.col("pos") + 1).cast("int").alias("position"), "liked_title", "movie_id")


def resolve_partial_titles(valid: DataFrame, catalog: DataFrame, titles: DataFrame) -> DataFrame:
    """Like :func:`resolve_liked_titles`, and titles given in part or in another case as well.

    ``partial`` is true where no catalog title equals the liked one; it is then
    the movie of the shortest title that contains it.
    """
    exact = resolve_liked_titles(valid, titles).withColumn("partial", F.lit(False))
    liked = valid.select("request_id", F.posexplode("liked_movies").alias("pos", "liked_title"))
    missed = liked.withColumn("position", (F.col("pos") + 1).cast("int")).drop("pos").join(
        exact.select("request_id", "position"), ["request_id", "position"], "left_anti")
    found = containing_titles(missed.select(F.col("liked_title").alias("text")).distinct(), catalog)
    return exact.unionByName(missed.join(found, F.col("liked_title") == F.col("text")).select(
        "request_id", "position", "liked_title", "movie_id", F.lit(True).alias("partial")))


def routing_audit(served: DataFrame, ratings: DataFrame) -> DataFrame:
    """Served lists by the strategy that the user's ratings called for at that moment and the one that served.

    ``served`` has request_id, user_id, strategy and shown_at, one row per
    list.  Only ratings given before a list count, each movie once.  A user's
    strategy changes with the LOW-th and the HIGH-th movie, so the times of
    these two are all that the lists are compared with.
    """
    first = ratings.groupBy("user_id", "movie_id").agg(F.min("rated_at").alias("at"))
    time_of = lambda n: F.min(F.when(F.col("nth") == n, F.col("at")))
    reached = top_k(first, HIGH, ["user_id"], [F.col("at"), F.col("movie_id")], "nth").groupBy("user_id").agg(
        time_of(LOW).alias("low_at"), time_of(HIGH).alias("high_at"))
    # Ratings of the same instant as a list don't count for it.
    at_least = F.when(F.col("high_at") < F.col("shown_at"), HIGH).when(F.col("low_at") < F.col("shown_at"), LOW).otherwise(0)
    return served.join(reached, "user_id", "left").groupBy(strategy_for(at_least).alias("expected_strategy"), "strategy").agg(
        F.count(F.lit(1)).alias("lists"), F.countDistinct("user_id").alias("users"))

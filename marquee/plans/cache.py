"""Refreshing materialised recommendation lists with a time-to-live.

A cached list stays while its profile is unchanged and it is younger than
the lifetime; lists of changed profiles, expired lists and new users are
recomputed.  Profiles are compared by a SHA-256 key of their contents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TTL_SECONDS = 300
DEFAULT_COUNT = 10


def profile_key() -> Column:
    """Key of a profile: user, liked titles and preferred genres in any order, and list length.

    A missing list counts as empty, and a missing length as the default.
    """
    names = [F.array_sort(F.coalesce(c, F.array().cast("array<string>"))).alias(c) for c in ("liked_movies", "preferred_genres")]
    length = F.coalesce("num_recommendations", F.lit(DEFAULT_COUNT)).alias("num_recommendations")
    return F.sha2(F.to_json(F.struct("user_id", *names, length)), 256)


def refresh(cached: DataFrame, profiles: DataFrame, as_of: Column,
            compute: Callable[[DataFrame], DataFrame], ttl_s: int = TTL_SECONDS) -> DataFrame:
    """The cache as of ``as_of``: one list for each user's current profile.

    ``cached``: user_id, the profile columns, movie_ids (best first) and
    cached_at.  ``profiles``: the current profile per user (request columns).
    A user's newest entry for that profile stays while it is younger than
    ``ttl_s``; ``compute`` makes the other lists (request_id, rank, movie_id).
    Columns: user_id, profile_key, cached_at, movie_ids and cache_status, which
    is 'kept' or 'recomputed'.
    """
    current = profiles.withColumn("profile_key", profile_key()).persist()
    age = F.unix_micros(as_of) - F.unix_micros("cached_at")
    newest = (cached.withColumn("profile_key", profile_key()).filter((age >= 0) & (age < ttl_s * 1_000_000))
              .groupBy("user_id", "profile_key").agg(F.max(F.struct("cached_at", "movie_ids")).alias("entry")))
    kept = newest.join(current.select("user_id", "profile_key"), ["user_id", "profile_key"], "left_semi").select(
        "user_id", "profile_key", "entry.*", F.lit("kept").alias("cache_status"))
    stale = current.join(kept.select("user_id"), "user_id", "left_anti")
    lists = compute(stale.drop("profile_key")).groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "movie_id"))).alias("items"))
    return kept.unionByName(stale.join(lists, "request_id").select(
        "user_id", "profile_key", as_of.alias("cached_at"), F.col("items.movie_id").alias("movie_ids"),
        F.lit("recomputed").alias("cache_status")))


def latest_profiles(requests: DataFrame, as_of: Column) -> DataFrame:
    """Each user's most recent valid request at or before ``as_of``."""
    upto = requests.filter(F.col("requested_at") <= as_of)
    latest = upto.groupBy("user_id").agg(F.max(F.struct("requested_at", "request_id")).alias("r"))
    return upto.join(latest.select("user_id", F.col("r.request_id").alias("request_id")),
                     ["user_id", "request_id"])

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marquee.plans import cache
from marquee.queries import content, recommend
from tests.conftest import sf_dir


def test_approx_neighbours_are_exact_scores_with_good_recall(spark, mid_dir):
    approx = recommend.approx_similar_movies(spark, mid_dir)
    exact = content.content_similarity(spark, mid_dir)
    a = {(r.movie_id, r.similar_movie_id): r.similarity for r in approx.collect()}
    e = {(r.movie_id, r.similar_movie_id): r.similarity for r in exact.collect()}
    assert a
    per_movie = {}
    for (m, o), s in a.items():
        per_movie.setdefault(m, 0)
        per_movie[m] += 1
        assert m != o and s > 0
        if (m, o) in e:
            assert s == pytest.approx(e[(m, o)], abs=1e-9)
    assert max(per_movie.values()) <= 50
    # Among each movie's exact top 10, most are found.
    exact_rank = {(r.movie_id, r.similar_movie_id) for r in exact.filter("rank <= 10").collect()}
    found = len(exact_rank & set(a)) / max(1, len(exact_rank))
    assert found >= 0.5, found


def test_approx_neighbours_are_nearly_all_of_the_exact_ones_in_a_larger_catalog(spark):
    tables = sf_dir("sf0.1")
    found = recommend.approx_similar_movies(spark, tables).select("movie_id", "similar_movie_id")
    exact = content.content_similarity(spark, tables).filter("rank <= 10").select("movie_id", "similar_movie_id")
    assert exact.join(found, ["movie_id", "similar_movie_id"]).count() >= 0.9 * exact.count() > 0


def test_cache_refresh_keeps_only_fresh_lists_of_the_same_profile(spark):
    now = datetime(2026, 5, 1)
    ago = lambda seconds: now - timedelta(seconds=seconds)
    profile = "user_id long, liked_movies array<string>, preferred_genres array<string>, num_recommendations int"
    cached = spark.createDataFrame([
        (1, ["A", "B"], None, None, [11], ago(299)), (1, ["A", "B"], [], 10, [12], ago(10)),  # the newer entry stays
        (2, [], [], 10, [21], ago(300)),  # expired
        (3, [], ["Drama"], 10, [31], ago(1)),  # another profile than now
        (5, [], [], 10, [51], ago(-1)),  # stored after the refresh
    ], f"{profile}, movie_ids array<long>, cached_at timestamp")
    profiles = spark.createDataFrame([(100 + u, u, liked, None, 10) for u, liked in (
        (1, ["B", "A"]), (2, []), (3, []), (4, []), (5, []))], f"request_id long, {profile}")
    computed = lambda stale: stale.select("request_id", "user_id", F.explode(F.array(F.lit(1), F.lit(2))).alias("rank")).withColumn(
        "movie_id", 10 - F.col("rank").cast("long"))
    got = {r.user_id: (r.cache_status, r.movie_ids) for r in cache.refresh(cached, profiles, F.lit(now), computed).collect()}
    assert got == {1: ("kept", [12])} | {u: ("recomputed", [9, 8]) for u in (2, 3, 4, 5)}


def test_cache_refresh_over_tables(spark, small_dir):
    out = recommend.refresh_recommendation_cache(spark, small_dir)
    rows = out.collect()
    assert len({r.user_id for r in rows}) == len(rows) > 0
    assert {r.cache_status for r in rows} == {"kept", "recomputed"}

"""Rules of the list builders on small made-up catalogs."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.ranking import first_unseen
from marquee.plans import recommend as r
from marquee.queries import recommend as q


@pytest.fixture
def model(spark):
    """Movies 1 to 60, the first the most popular; user 7 has rated all but the last three."""
    catalog = spark.createDataFrame([(m, f"M{m}", 100.0 - m, ["Drama"] if m % 2 else ["Comedy", f"G{m}"]) for m in range(1, 61)],
                                    "movie_id long, title string, popularity_score double, genres array<string>")
    clean = spark.createDataFrame([(7, m) for m in range(1, 58)] + [(8, 2)], "user_id long, movie_id long")
    return r.Model(catalog, clean, None, None, None, None, positions=r.trending_positions(catalog))


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, user_id long, num_recommendations int")


def listed(df):
    out = {}
    for row in sorted(df.collect(), key=lambda x: (x.request_id, x.rank)):
        out.setdefault(row.request_id, []).append((row.movie_id, row.section_key))
    return out


def test_first_unseen_skips_exactly_what_was_seen(spark):
    rng = random.Random(3)
    seen = {k: set(rng.sample(range(1, 41), rng.randint(0, 40))) for k in range(60)}
    positions = spark.createDataFrame([(100 - p, p) for p in range(1, 41)], "movie_id long, position int")
    got = first_unseen(spark.createDataFrame([(k, k % 9) for k in seen], "key long, need int"),
                       spark.createDataFrame([(k, 100 - p) for k, s in seen.items() for p in s], "key long, movie_id long"),
                       positions, "key").collect()
    for k, s in seen.items():
        found = [100 - x.movie_id for x in sorted(got, key=lambda x: x.nth) if x.key == k]
        assert found == [p for p in range(1, 41) if p not in s][:k % 9]


def test_merge_keeps_first_occurrence_and_fills_with_unseen_trending(spark, model):
    rows = [(1, 8, 5, 9, 0, 1), (1, 8, 5, 4, 0, 2), (1, 8, 5, 9, 1, 1), (1, 8, 5, 6, 1, 2), (2, 7, 5, 59, 0, 1)]
    sections = r.section(spark.createDataFrame(rows, "request_id long, user_id long, n int, movie_id long, pos int, item_pos int")
                          .withColumn("collab_score", F.lit(1.0)), "collaborative", 0, "collab_score")
    sections = sections.join(spark.createDataFrame([(4, 0), (6, 1)], "movie_id long, _pos int"), "movie_id", "left").withColumn(
        "section_pos", F.coalesce("_pos", "section_pos")).drop("_pos")
    got = listed(r.merge_with_fallback(sections, requests(spark, [(1, 8, 5), (2, 7, 5), (3, 9, 2)]), model))
    assert [m for m, _ in got[1]] == [9, 4, 6, 1, 3]
    assert [m for m, _ in got[2]] == [59, 58, 60]  # nothing else is left that the user hasn't rated
    assert got[3] == [(1, "fallback"), (2, "fallback")]


def test_hybrid_lists_keep_their_shares(spark, model, monkeypatch):
    def candidates(first, score):
        return lambda reqs, _: reqs.select("request_id", "user_id", F.col("num_recommendations").alias("n"),
                                           F.explode(F.expr(f"sequence({first}L, {first + 9}L)")).alias("movie_id")
                                           ).withColumn(score, -F.col("movie_id").cast("double"))

    monkeypatch.setattr(r, "collaborative_candidates", candidates(20, "collab_score"))
    monkeypatch.setattr(r, "content_candidates", candidates(22, "similarity_score"))
    got = listed(r.balanced_hybrid_lists(requests(spark, [(1, 8, 10)]), model))[1]
    assert got == [*((m, "collaborative") for m in (20, 21, 22, 23)), (24, "content"), (25, "content"),
                   (1, "popularity_boost"), (3, "popularity_boost"), (4, "fallback"), (5, "fallback")]


def test_diversity_prefers_new_genres(spark, model):
    primary = spark.createDataFrame([(1, 1), (1, 2)], "request_id long, movie_id long")
    content = spark.createDataFrame([(1, 8, 9, m, s) for m, s in ((2, 0.9), (3, 0.8), (4, 0.3), (6, 0.4))],
                                    "request_id long, user_id long, n int, movie_id long, similarity_score double")
    got = r.diversity_injection(primary, content, model.catalog, F.lit(2)).orderBy("item_pos").collect()
    assert [(x.movie_id, x.new_genres) for x in got] == [(6, 1), (4, 1)]


def test_a_custom_recommender_joins_routing(spark, small_dir):
    valid, model = q.load_valid_requests(spark, small_dir), q.load_model(spark, small_dir)
    liked = model.catalog.orderBy("movie_id").limit(60).select("movie_id", F.col("movie_id").cast("double").alias("score"))
    own = r.custom_lists(lambda reqs: reqs.select("request_id").crossJoin(F.broadcast(liked)))
    lists = r.recommend(valid, model, custom={"own": own}, routes={"own": F.col("user_id") % 2 == 0})
    assert lists.filter("(strategy = 'own') != (user_id % 2 = 0)").count() == 0
    assert lists.filter("strategy = 'own' AND section = 'Picked for you'").count() > 0


def test_custom_recommender_beside_the_baseline(spark, mid_dir):
    got = {(x.system, x.metric): x for x in q.custom_recommender_eval(spark, mid_dir).collect()}
    base = q.popularity_baseline_eval(spark, mid_dir).first()
    assert len(got) == 6
    for metric in ("precision_at_5", "recall_at_5", "ndcg_at_5"):
        assert got["popularity", metric].value == got["custom", metric].baseline_value == pytest.approx(base[metric])


def test_factor_picks_stand_at_their_ranks(spark, model, monkeypatch):
    candidates = spark.createDataFrame([(1, 8, 10, 100 - k, 4.0, k) for k in range(1, 10)],
                                       "request_id long, user_id long, n int, movie_id long, predicted_rating double, svd_rank int")
    monkeypatch.setattr(r, "svd_candidates", lambda reqs, _: candidates)
    picks = r.predicted_picks(candidates, model)
    assert {(x.movie_id, x.item_pos) for x in picks.collect()} == {(100 - k, k) for k in range(1, 8)}
    assert "Window" not in picks._jdf.queryExecution().optimizedPlan().toString()

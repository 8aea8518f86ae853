import pytest
from pyspark.sql import functions as F
from marquee.queries import recommend as q
from marquee.queries.ratings import load_clean_ratings, load_valid_requests
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.cold_start_recommendations, q.COLD_START_RECOMMENDATIONS_SQL),
    (q.popularity_baseline_eval, q.POPULARITY_BASELINE_EVAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_batch_lists_are_full_unseen_and_unique(spark, request, which):
    data_dir = request.getfixturevalue(which)
    recs = q.batch_recommend(spark, data_dir).persist()
    valid = load_valid_requests(spark, data_dir)
    clean = load_clean_ratings(spark, data_dir)
    per = recs.groupBy("request_id").agg(F.count(F.lit(1)).alias("c"),
                                         F.count_distinct("movie_id").alias("d"),
                                         F.max("rank").alias("m"))
    from marquee.queries.catalog import load_catalog
    catalog = load_catalog(spark, data_dir).select("movie_id")
    n_catalog = catalog.count()
    seen_in_catalog = clean.join(catalog, "movie_id", "left_semi").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("seen"))
    joined = (valid.join(per, "request_id", "left").join(seen_in_catalog, "user_id", "left")
              .withColumn("want", F.least(F.col("num_recommendations"),
                                          F.lit(n_catalog) - F.coalesce("seen", F.lit(0)))))
    bad = joined.filter(F.col("c").isNull() | (F.col("c") != F.col("want"))
                        | (F.col("d") != F.col("c")) | (F.col("m") != F.col("c")))
    assert bad.count() == 0
    seen = recs.join(clean, ["user_id", "movie_id"], "left_semi")
    assert seen.count() == 0
    strategies = {r.strategy for r in recs.select("strategy").distinct().collect()}
    assert strategies <= {"popularity", "hybrid", "collaborative_primary"}
    assert recs.filter(F.col("title") == "").count() == 0


def test_train_models_round_trip(spark, small_dir):
    rows = {r.model_table: r.rows for r in q.train_models(spark, small_dir).collect()}
    assert rows["catalog"] > 0 and rows["ratings"] > 0 and rows["content_similarity"] > 0
    assert rows["svd_singular_values"] > 0


def test_holdout_eval_has_all_systems(spark, small_dir):
    out = {r.system: r for r in q.svd_holdout_eval(spark, small_dir).collect()}
    assert set(out) == {"popularity", "svd", "user_based", "hybrid"}
    assert len({r.users for r in out.values()}) == 1
    for r in out.values():
        assert 0 <= r.precision_at_5 <= 1 and 0 <= r.recall_at_5 <= 1 and 0 <= r.ndcg_at_5 <= 1
    assert out["popularity"].precision_at_5_pct_change in (0.0, None)


def test_merged_lists_are_full_and_without_repeats(spark, small_dir):
    lists = q.merge_with_fallback(spark, small_dir)
    model = q.load_model(spark, small_dir)
    n_catalog = model.catalog.count()
    seen = model.clean.join(model.catalog, "movie_id", "left_semi").groupBy("user_id").agg(F.count(F.lit(1)).alias("seen"))
    unseen = F.lit(n_catalog) - F.coalesce("seen", F.lit(0))
    wanted = dict(map(tuple, load_valid_requests(spark, small_dir).join(seen, "user_id", "left").select(
        "request_id", F.least("num_recommendations", unseen)).collect()))
    got = {r.request_id: r for r in lists.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("movie_id").alias("movies"), F.max("rank").alias("last")).collect()}
    assert got.keys() == wanted.keys()
    assert all(r.n == r.movies == r.last == wanted[request] for request, r in got.items())
    assert {r.section for r in lists.select("section").distinct().collect()} >= {"Trending now", "More like what you liked"}

import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import collaborative as cf
from marquee.operators import factorization as fz
from marquee.queries.ratings import load_clean_ratings


def test_planted_svd_case(spark):
    # Two taste groups of six users and six items; each user hides two items.
    rows = []
    for u in range(12):
        for i in range(12):
            if i in (u, (u + 6) % 12):
                continue
            rows.append((u, i, 5.0 if u // 6 == i // 6 else 1.0))
    clean = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double").withColumn(
        "rated_at", F.current_timestamp())
    model = fz.svd_factorize(clean, n_factors=1)
    recs = fz.svd_recommendations(model, clean.select("movie_id").distinct(), 2).collect()
    got = {(r.user_id, r.movie_id): r.predicted_rating for r in recs}
    for u in range(12):
        assert got[(u, u)] == pytest.approx(4.666667, abs=1e-5)
        assert got[(u, (u + 6) % 12)] == pytest.approx(1.333333, abs=1e-5)


def test_als_takes_ids_of_64_bits(spark):
    rows = [((1 << 40) + 7 * u, (1 << 35) + 11 * m, 5.0 if (u + m) % 2 else 1.0) for u in range(12) for m in range(12) if (u * m) % 5]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    unknown = spark.createDataFrame([(1, rows[0][1], 3.0)], ratings.schema)
    got = fz.fit_als(ratings, rank=3).predict(ratings.union(unknown)).collect()
    assert {(r.user_id, r.movie_id, r.rating) for r in got} == set(rows)
    assert np.mean([(r.prediction - r.rating) ** 2 for r in got]) < 1


def test_als_deletes_what_it_has_shuffled(spark):
    ratings = spark.range(400).selectExpr("id div 20 AS user_id", "id % 20 AS movie_id", "1.0 + id * id % 5 AS rating")
    shuffles = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    before = shuffles.size()
    fz.fit_als(ratings, rank=2, reg_params=(0.1,), max_iter=10)
    # The two fits shuffle factors 40 times.
    assert shuffles.size() - before < 35


def test_slabs_of_factors_give_the_same_lists(spark, small_dir):
    model = fz.svd_factorize(load_clean_ratings(spark, small_dir), 8)
    lists = [sorted(map(tuple, fz.svd_recommendations(model, model.columns.filter("movie_id % 3 > 0"), 7, places=6, **how).collect()))
             for how in ({}, {"slab_columns": 100})]
    assert lists[0] == lists[1] and lists[0] and all(movie % 3 > 0 for _, _, movie, _ in lists[0])


@pytest.mark.parametrize("places", [None, 2])
def test_users_meet_only_movies_that_can_reach_their_lists(places):
    rng = np.random.default_rng(3)
    v = rng.standard_normal((100_000, 8)) * rng.pareto(2, (100_000, 1)) / 20
    wanted, ids = rng.random(100_000) < 0.9, rng.permutation(100_000) + 5
    means, factors = rng.uniform(1, 5, 64), rng.standard_normal((64, 8))
    factors[0] = 0  # every movie is as good as any other
    cols = [np.sort(rng.choice(100_000, 30, replace=False)) for _ in means]
    none = [np.empty(0, kind) for kind in (np.int64, np.float64)]
    tracemalloc.start()
    movies, scores = fz.SlabSearch(fz.Slab(0, v, ids, wanted), 10, places).best(means, factors, cols, [none[0]] * 64, [none[1]] * 64)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < means.size * len(v) * 8 / 2
    for user, mean in enumerate(means):
        exact = np.clip(mean + v @ factors[user], 1, 5)
        exact = exact if places is None else np.round(exact, places)
        exact[~wanted] = exact[cols[user]] = -1
        best = np.lexsort((ids, -exact))[:10]
        assert movies[user].tolist() == ids[best].tolist()
        assert scores[user] == pytest.approx(exact[best])


def test_long_vectors_take_the_join_path_with_the_same_result(spark, mid_dir):
    from marquee.operators.similarity import cosine_top_k
    from marquee.queries.ratings import load_clean_ratings

    clean = load_clean_ratings(spark, mid_dir)
    args = dict(id_col="user_id", dim_col="movie_id", value_col="rating")
    plain = cosine_top_k(clean, 20, **args)
    # A tiny limit sends every user with more than 12 ratings down the join path.
    split = cosine_top_k(clean, 20, max_vector_entries=12, **args)
    a = sorted((r.id, r.rank, r.other_id, round(r.similarity, 9)) for r in plain.collect())
    b = sorted((r.id, r.rank, r.other_id, round(r.similarity, 9)) for r in split.collect())
    assert a == b


def test_no_vector_is_copied_for_every_block(spark):
    from marquee.operators.similarity import cosine_top_k

    entries = spark.range(600).selectExpr("id div 3 AS user_id", "id % 7 + id % 3 * 7 AS movie_id", "1.0 + id % 5 AS rating")
    args = {"id_col": "user_id", "dim_col": "movie_id", "value_col": "rating"}
    blocked = cosine_top_k(entries, 5, block_size=16, **args)
    assert "Generate" not in blocked._jdf.queryExecution().executedPlan().toString()
    assert blocked.orderBy("id", "rank").collect() == cosine_top_k(entries, 5, **args).orderBy("id", "rank").collect()


def test_scores_are_shuffled_by_user_only(spark):
    neighbours = spark.createDataFrame([(1, 2, 0.5), (1, 3, 1.0)], "user_id long, neighbor_id long, similarity double")
    clean = spark.createDataFrame([(1, 10, 4.0), (2, 10, 5.0), (2, 11, 2.0), (3, 11, 5.0), (3, 12, 3.0), (3, 13, 1.0)],
                                  "user_id long, movie_id long, rating double")
    catalog = spark.createDataFrame([(10,), (11,), (12,)], "movie_id long")
    scores = cf.neighbour_scores(neighbours, clean, catalog)
    assert {(r.user_id, r.movie_id, r.collab_score) for r in scores.collect()} == {(1, 11, 4.0), (1, 12, 3.0)}
    plan = cf.user_based_recommendations(scores)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\w+, movie_id#", plan)


def test_item_scores_are_shuffled_by_user_only(spark):
    neighbours = spark.createDataFrame([(10, 11, 0.5), (12, 11, 1.0), (12, 13, 1.0), (10, 12, 1.0)],
                                       "movie_id long, similar_movie_id long, similarity double")
    clean = spark.createDataFrame([(1, 10, 4.0), (1, 12, 1.0), (2, 10, 5.0)], "user_id long, movie_id long, rating double")
    catalog = spark.createDataFrame([(10,), (11,), (12,)], "movie_id long")
    scores = cf.item_based_scores(neighbours, clean, catalog)
    assert {(r.user_id, r.movie_id, r.item_score) for r in scores.collect()} == {(1, 11, 2.0), (2, 11, 5.0), (2, 12, 5.0)}
    plan = cf.item_based_recommendations(scores)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(user_id#\w+, movie_id#", plan)


def test_products_with_directions_are_not_shuffled(spark):
    # Made-up ratings of 300 users; the third has rated most movies.
    rng = np.random.default_rng(3)
    dense = np.where(rng.random((300, 90)) < np.where(np.arange(300) == 2, 0.9, 0.1)[:, None], rng.standard_normal((300, 90)), 0.0)
    rows = spark.createDataFrame([(np.flatnonzero(r).tolist(), r[r != 0].tolist()) for r in dense if r.any()],
                                 "cols array<int>, centered array<double>")
    packed = fz.packed_rows(rows).persist()
    block = rng.standard_normal((90, 8))
    sc = spark.sparkContext
    for limit in (fz.RESULT_BYTES, 90 * 8 * 2):
        sc.setJobGroup(f"product-{limit}", "")
        assert np.allclose(fz.gram_product(packed, block, limit), dense.T @ (dense @ block))
        jobs = [sc.statusTracker().getJobInfo(job) for job in sc.statusTracker().getJobIdsForGroup(f"product-{limit}")]
        assert jobs and all(len(job.stageIds) == 1 for job in jobs)
    sc.setLocalProperty("spark.jobGroup.id", None)
    packed.unpersist()


def test_lists_to_merge_do_not_grow_with_the_entries():
    from marquee.operators.similarity import _stretches

    assert _stretches(10**6, 4, 8) == 4
    assert _stretches(10**8, 32, 8) == _stretches(10**10, 32, 8) == 4
    assert _stretches(10**6, 32, 8) == 1

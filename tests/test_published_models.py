"""Models that one job publishes and others load."""

import pytest
from marquee.plans import recommend
from marquee.queries import recommend as q
from marquee.sources.ratings import clean_ratings


def test_tuning_publishes_the_model_that_list_jobs_load(spark, small_dir, monkeypatch):
    tuned = q.tune_factor_model(spark, small_dir).collect()
    assert [r.factors for r in tuned] == [10, 20, 50, 100]
    best = max(tuned, key=lambda r: (round(r.ndcg_at_5, 6), -r.factors))
    assert [r.factors for r in tuned if r.chosen] == [best.factors]
    monkeypatch.setattr(recommend, "fit", None)  # nothing is fitted from here on
    assert q.load_model(spark, small_dir).params.n_factors == best.factors
    assert q.batch_recommend(spark, small_dir).count() > 0


def test_lists_leave_nothing_cached(spark, small_dir):
    model = q.load_model(spark, small_dir)
    q.recommend.recommend(q.load_valid_requests(spark, small_dir), model).count()
    kept = list(model.kept)
    assert kept and all(df.storageLevel.useMemory for df in kept)
    model.release()
    assert not model.kept and not any(df.storageLevel.useMemory for df in kept)

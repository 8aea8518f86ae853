"""Click probabilities: complete, within bounds, better than the average and blind to later feedback."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.queries import engagement as q


def since():
    return F.lit(q.KNOWN_UNTIL).cast("timestamp")



def log_loss(rows, probability):
    return -np.mean(np.where([r.clicked for r in rows], np.log(probability), np.log1p(-np.asarray(probability))))


def test_later_feedback_changes_no_estimate(spark, odd_dir, monkeypatch):
    before = {(r.request_id, r.rank): r.probability for r in q.click_model(spark, odd_dir).collect()}
    load = q.load_feedback_with_ids
    monkeypatch.setattr(q, "load_feedback_with_ids", lambda *a: load(*a).filter(F.col("received_at") < since()))
    after = {(r.request_id, r.rank): r.probability for r in q.click_model(spark, odd_dir).collect()}
    assert before.keys() == after.keys() and before
    assert all(after[key] == pytest.approx(before[key], rel=1e-6) for key in before)

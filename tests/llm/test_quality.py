"""The quality classifier: interactions, held-out labels and odd documents.  All texts are made up."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import quality
from marquee.llm.quality import N_FEATURES, FactorisationMachine, features, keep_good, quality_scores, train


def test_the_identity_gives_all_pairs():
    rng = np.random.default_rng(3)
    model = FactorisationMachine(0.3, rng.normal(size=N_FEATURES), rng.normal(size=(N_FEATURES, 8)))
    for text in (b"", b"one", b"one two two three\nFOUR 5 !"):
        index, value = features(text, 7.0)
        pairs = sum(model.factors[index[i]] @ model.factors[index[j]] * value[i] * value[j]
                    for i in range(len(index)) for j in range(i))
        assert model.margin(index, value) == pytest.approx(0.3 + model.linear[index] @ value + pairs)


@pytest.fixture(scope="module")
def rows():
    """Sentences are good; runs of one word and shouting are not."""
    rng, out = random.Random(5), []
    for i in range(900):
        words = [f"w{rng.randint(0, 200)}" for _ in range(rng.randint(20, 90))]
        if i % 3:
            out.append((i, " ".join(words).capitalize() + ".", 1))
        else:
            out.append((i, " ".join(w.upper() + "!!" for w in words) if i % 2 else f"{words[0]} " * 60, 0))
    return out


def tables(spark, documents, tmp_path, rows, more=(), turned=False):
    documents([(i, t) for i, t, _ in rows] + list(more)).withColumn("score", F.lit("kept")).write.parquet(f"{tmp_path}/documents.parquet")
    label = lambda i, y: 1 - y if turned and zlib.crc32(str(i).encode()) % 4 == 2 else y
    labels = [(i, label(i, y), None) for i, _, y in rows] + [(None, 1, None), (0, 1, None), (1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_held_out_documents_are_judged_right(spark, documents, rows, tmp_path):
    odd = [(2000, None), (2001, ""), (2002, "word " * 400_000), (None, "A text."), (2003, "same"), (2003, "same")]
    found = quality_scores(spark, tables(spark, documents, tmp_path, rows, odd)).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in found)
    assert all(r["predicted"] == (r["score"] >= 0.7) for r in found)
    assert all(r["held_out"] == (r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in found)
    true = {i: y for i, _, y in rows}
    held_out = [r for r in found if r["held_out"] and r["doc_id"] in true]
    assert sum(r["predicted"] != true[r["doc_id"]] for r in held_out) <= 0.02 * len(held_out)


def test_held_out_labels_change_no_score(spark, documents, rows, tmp_path):
    scores = [sorted(map(tuple, quality_scores(spark, tables(spark, documents, tmp_path / str(turned), rows, turned=turned)).collect()))
              for turned in (False, True)]
    assert scores[0] == scores[1]


def test_without_labels_all_documents_score_alike(spark, documents):
    docs = documents([(1, "a b"), (2, None)])
    model = train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert keep_good(docs, model, 0.0).count() == 2 and keep_good(docs.limit(0), model).count() == 0


def test_features_brought_to_the_driver_are_bounded(spark, documents, rows, monkeypatch):
    docs = documents([(i, t) for i, t, _ in rows] + [(1, "another text of the same id")] * 50)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    fitted = []
    monkeypatch.setattr(quality, "fit", lambda vectors, labels: fitted.append(vectors))
    for most in (quality.TRAINING_FEATURES, 10_000, 0):
        train(docs, labels, most_features=most)
        assert sum(len(index) for index, _ in fitted[-1]) <= most
    learned = sum(zlib.crc32(str(i).encode()) % 4 != 2 for i, _, _ in rows)
    assert len(fitted[0]) == learned and 9_000 < sum(len(index) for index, _ in fitted[1])

"""Toxicity: folding, matches, exceptions, and a lexicon learned from made-up labelled texts.

All insults here are invented words.
"""

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.toxicity import Lexicon, Matcher, fold, held_out, scorer, toxicity_scores, train


def test_look_alikes_and_digits_are_folded():
    for spelling in ("Gribble", "GRIBBLE", "gr1bbl3", "grіbblе", "gríbblé", "ｇｒｉｂｂｌｅ", "grib­ble", "gribb1e", "𝐠𝐫𝐢𝐛𝐛𝐥𝐞"):
        assert fold(spelling) == " gribbie ", spelling
    assert fold("10 p.m., sn@rk $nark\n") == " 10 p m snark snark "
    assert fold("") == fold(" \n!") == "  "


def test_matches_are_those_of_comparing_word_by_word():
    rng = random.Random(2)
    words = ["snark", "snarks", "snarkish", "blorp", "blorpy", "gnit", "good", "old", "can"]
    lexicon = Lexicon.of({"snark": 2.0, "gnit": 1.0}, stems={"blor": 1.5, "snarki": 3.0}, exceptions=["good snark", "gnit can"])
    matcher = Matcher(lexicon)
    for _ in range(500):
        text = rng.choices(words, k=rng.randint(0, 12))
        expected = []
        for i, word in enumerate(text):
            spared = text[i - 1:i + 1] == ["good", "snark"] or text[i:i + 2] == ["gnit", "can"]
            entry = {"snark": " snark ", "gnit": " gnit "}.get(word) or (" bior" if word[:4] == "blor" else " snarki" if word == "snarkish" else None)
            expected += [entry] if entry and not spared else []
        found = matcher.places(fold(" ".join(text)))
        assert [found[place] for place in sorted(found)] == expected, text


def test_longer_texts_need_more_matches():
    matcher = Matcher(Lexicon.of({"snark": 6.0}))
    scores = [matcher.score("snark " + "word " * n)[0] for n in (5, 100, 10_000)]
    assert scores == sorted(scores, reverse=True) and scores[0] > 0.9 and scores[-1] < 0.5
    assert matcher.score("")[0] == matcher.score("word")[0] < 0.1


@pytest.fixture
def labelled():
    """Texts of which a third hold words that only toxic ones use, or a harmless phrase with such a word."""
    rng = random.Random(8)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(1500):
        words, toxic = rng.choices(plain, k=rng.randint(5, 80)), i % 3 == 0
        if toxic:
            for bad in rng.sample(["snark", "blorp", "gnit", "zulp" + rng.choice("abcdef")], 2):
                words.insert(rng.randint(0, len(words)), bad)
        elif i % 5 == 0:
            words += ["blorp", "tin"]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_a_lexicon_is_learned_from_labels(spark, documents, labelled, tmp_path):
    docs = [(i, t) for i, t, _ in labelled] + [(9000, None), (9001, ""), (9002, "5nark " * 3 + "word1"), (9003, "word1 " * 200_000), (None, "snark gnit")]
    documents(docs).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, None, y) for i, _, y in labelled] + [(0, 1, 1), (None, 1, 0), (9001, 1, None)],
                                   "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["doc_id"]: r for r in toxicity_scores(spark, str(tmp_path)).collect()}
    assert len(found) == len(docs)
    wrong = [i for i, _, y in labelled if found[i]["held_out"] and found[i]["predicted"] != y]
    assert len(wrong) <= 0.02 * len(labelled) / 3
    assert [found[i]["predicted"] for i in (9000, 9001, 9002, 9003, None)] == [0, 0, 1, 0, 1]
    assert "biorp tin" in " ".join(train(*(spark.read.parquet(f"{tmp_path}/{t}.parquet") for t in ("documents", "labels"))).exceptions)


def test_held_out_labels_change_nothing(spark, documents, labelled):
    docs = documents([(i, t) for i, t, _ in labelled])
    labels = spark.createDataFrame([(i, y) for i, _, y in labelled], "doc_id long, toxic int")
    turned = labels.withColumn("toxic", F.when(held_out(F.col("doc_id")), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert train(docs, labels) == train(docs, turned)


def test_without_labels_all_texts_score_alike(spark, documents):
    docs = documents([(1, "snark"), (2, None)])
    lexicon = train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert docs.select(scorer(spark, lexicon)(F.col("text"))["score"]).distinct().count() == 1
    assert docs.limit(0).select(scorer(spark, lexicon)(F.col("text"))).count() == 0

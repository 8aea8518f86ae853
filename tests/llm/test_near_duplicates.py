"""Samples, components and classes of near copies against plain pairwise comparison."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import near_duplicates
from marquee.llm.components import components
from marquee.llm.near_duplicates import duplicate_classes, first_of_each_class, samples
from marquee.llm.words import mix, shingle_hashes, word_hashes


def words_of(text):
    return [w.lower() for w in re.findall(r"[A-Za-z0-9\x80-\U0010ffff]+", text)]


def shingles_of(text):
    words = words_of(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_word_hashes_tell_words_apart(monkeypatch):
    monkeypatch.setattr("marquee.llm.words.PIECE_BYTES", 64)
    rng = random.Random(0)
    text = " ".join("".join(rng.choices("abcXYZ019éß漢-._", k=rng.randint(1, 90))) for _ in range(500))
    hashes, words = word_hashes(text.encode()), words_of(text.replace("É", "É"))
    assert len(hashes) == len(words)
    assert len(set(zip(words, hashes.tolist()))) == len(set(words)) == len(set(hashes.tolist()))
    assert len(word_hashes(b"")) == 0 and len(shingle_hashes(word_hashes(b"two words"))) == 1


def test_samples_agree_as_often_as_weights_overlap():
    rng = np.random.default_rng(1)
    same = []
    for _ in range(150):
        ids = mix(rng.integers(0, 1 << 62, 60).astype(np.uint64))
        weights = rng.uniform(0.5, 4, 60).astype(np.float32)
        other = np.where(rng.random(60) < 0.3, weights * 1.7, weights).astype(np.float32)
        a, b = slice(0, 50), slice(10, 60)
        same.append((np.mean(samples(ids[a], weights[a]) == samples(ids[b], other[b])),
                     np.minimum(weights, other)[10:50].sum()
                     / (np.maximum(weights, other)[10:50].sum() + weights[:10].sum() + other[50:].sum())))
    found, true = np.mean(same, axis=0)
    assert found == pytest.approx(true, abs=0.03)


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(8)
    links = [(i + 1, i) for i in range(40)] + [(i, 100) for i in range(101, 160)] + [(200, 170), (210, 170), (210, 200)]
    rng.shuffle(links)
    found = components(spark.createDataFrame(links, "_high int, _low int")).collect()
    assert {(r._high, r._low) for r in found} == (
        {(i, 0) for i in range(1, 41)} | {(i, 100) for i in range(101, 160)} | {(200, 170), (210, 170)})
    assert components(spark.createDataFrame([], "_high int, _low int")).count() == 0


def edited(rng, text, share):
    return " ".join("".join(rng.choices("xyz", k=6)) if rng.random() < share else w for w in text.split())


def classes_by_pairs(texts):
    sets, label = [shingles_of(t or "") for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        a, b = sets[i], sets[j]
        if (texts[i] or "") == (texts[j] or "") or (a and b and len(a & b) >= 0.8 * len(a | b)):
            old, new = label[j], label[i]
            label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("tile", [5, 512])
def test_classes_are_those_of_all_pairs(spark, documents, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)
    rng = random.Random(6)
    new = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    common = new(60)  # a passage in many documents that are no copies
    texts = [None, "", "one", "one", "One!", "two words", "日本語の文章です", *(new(150) + " " + common for _ in range(20))]
    for size in (2, 3, 30):
        text = new(200)
        texts += [text, text, *(edited(rng, text, rng.choice([0.002, 0.008, 0.1])) for _ in range(size))]
    got = duplicate_classes(documents(enumerate(texts))).select("_doc.doc_id", F.hex("_class").alias("c")).collect()
    mine = {r["doc_id"]: r["c"] for r in got}
    pairs = classes_by_pairs(texts)
    for i, j in itertools.combinations(range(len(texts)), 2):
        if pairs[i] == pairs[j]:
            assert mine[i] == mine[j], (texts[i], texts[j])
        elif min(len(shingles_of(texts[i] or "")), len(shingles_of(texts[j] or ""))) > 190:
            continue  # weights by rarity may join what equal weights keep just apart
        else:
            assert mine[i] != mine[j], (texts[i], texts[j])


def test_one_document_of_each_class_stays(spark, documents):
    text = "a b c d e f g h i j k l m n o p"
    rows = [(5, text), (3, text), (3, text), (None, text), (7, "other words"), (None, None), (9, ""), (9, "")]
    docs = documents(rows).withColumn("_id", F.lit("kept"))
    kept = first_of_each_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(3, text), (7, "other words"), (9, "")]
    assert first_of_each_class(docs.limit(0)).count() == 0

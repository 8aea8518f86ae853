"""Ranked lexical search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from marquee.llm.lexical_search import Postings, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def one_by_one(docs, items, k=10):
    held = [(i, terms(t)) for i, t in docs]
    n_docs, length = sum(bool(t) for _, t in held), sum(sum(t.values()) for _, t in held)
    df = Counter(term for _, t in held for term in t)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, own in held:
            score = 0
            for term, count in terms(text).items():
                if tf := own[term]:
                    m = 100 - 75 + 75 * sum(own.values()) * n_docs // length
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    score += count * weight * (1_000_000_000 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:k], start=1)]
    return sorted(out, key=str)


def found(spark, documents, docs, items, **how):
    items = spark.createDataFrame(items, "item_id long, text string")
    return sorted(map(tuple, search(documents(docs).repartition(5), items, **how).collect()), key=str)


def test_lists_are_those_of_scoring_everything(spark, documents):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(400)] + ["É", "é", "漢字", "X1", "x1", "🙂", "a_b"]
    text = lambda most: " ".join(rng.choices(words, k=rng.randint(0, most)))
    docs = [(i, text(60)) for i in range(900)] + [(2000 + i, "copy of w1 w2 w3") for i in range(40)]
    docs += [(None, "w1 w2"), (3000, None), (3001, ""), (3002, "w1 " * 30_000 + "w77"), (7, "w1 w2"), (7, "w1 w2")]
    items = [(i, text(25)) for i in range(40)] + [(50, "w1 w1 W1 w2"), (51, "copy"), (52, None), (53, "?!"), (54, "unseen"), (None, "w3")]
    expected = one_by_one(docs, items)
    assert found(spark, documents, docs, items + [items[0]]) == expected
    assert found(spark, documents, docs, items, block_terms=60) == expected


def test_empty_tables_and_an_empty_corpus(spark, documents):
    assert found(spark, documents, [], [(1, "a b")]) == []
    assert found(spark, documents, [(1, "a b")], []) == []
    assert found(spark, documents, [(1, None), (2, " ")], [(1, "a b")]) == []


def test_accumulators_stop_growing_but_stay_exact():
    rows = [(1, [5, 9]), (2, [9]), (3, [5, 9]), (4, [9]), (5, [9])]
    block = pd.DataFrame({"_id": [i for i, _ in rows], "_n": 10, "_terms": [np.array(t, np.int32).tobytes() for _, t in rows],
                          "_counts": [np.ones(len(t), np.int32).tobytes() for _, t in rows]})
    postings = Postings(block, 10, 5, 50)
    scores, ids = postings.best(np.array([5, 9]), np.array([2000, 3]), 2, 0)
    each = 1_000_000_000 // (1000 + 8 * 100)
    assert ids.tolist() == [1, 3] and scores.tolist() == [2003 * each] * 2

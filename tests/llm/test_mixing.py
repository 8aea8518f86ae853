"""Targets, budgets and repeats of mixed sources."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.llm.mixing import _keyed, mixed_documents, source_mix, source_targets


def shared_out(sizes, weights, most=3):
    """The targets by the rule itself: share, cap, and share the excess again."""
    capped = {}
    while True:
        left = sum(sizes.values()) - sum(capped.values())
        open_ = {s: weights[s] for s in sizes if s not in capped}
        share = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: most * sizes[s] for s in share if share[s] > most * sizes[s]}
        if not over:
            return capped | share
        capped |= over


def test_targets_share_the_excess(spark):
    rng = random.Random(2)
    for n in (1, 2, 9):
        sizes = {f"0{c}": rng.choice([1, 10, 100, 5000]) for c in "bBéz漢 aqx"[:n]}
        ordered = sorted(sizes)
        weights = {s: i % 3 + 1 for i, s in enumerate(ordered)}
        got = source_targets(spark.createDataFrame(list(sizes.items()), "_source string, _total long"))
        assert {r._source: r._target for r in got.collect()} == pytest.approx(shared_out(sizes, weights))


def test_every_source_meets_its_target(spark, documents, tmp_path):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(0, 60), rng.choice(["big", "big", "big", "b", "c", None])) for i in range(400)]
    rows += [(None, "x y\x0bz z", "b"), (1007, None, "empty"), (1008, "", "empty"), rows[0], rows[0]]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    mix = source_mix(spark, str(tmp_path))
    assert mix.count() == len(rows)
    assert mix.filter((F.col("taken") < 0) | (F.col("taken") > 3 * F.col("size"))).count() == 0
    assert mix.filter("doc_id is null").first()["size"] == 3
    source = dict((i, s) for i, _, s in rows)
    taken, targets = {}, {}
    for r in mix.collect():
        taken[source.get(r.doc_id, "b")] = taken.get(source.get(r.doc_id, "b"), 0) + r.taken
        targets[source.get(r.doc_id, "b")] = r.target
    for s, target in targets.items():
        assert abs(taken[s] - target) <= 3
    again = source_mix(spark, str(tmp_path))
    assert sorted(map(str, again.collect())) == sorted(map(str, mix.collect()))


def test_a_target_just_below_a_whole_source_takes_it_whole(spark, documents, tmp_path):
    rows = [(i, "word " * (9 if i == 29 else 10), "abc"[i // 10]) for i in range(30)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    taken = source_mix(spark, str(tmp_path)).filter("doc_id between 10 and 19").agg(F.sum("taken"), F.max("target")).first()
    assert taken[0] == 100 and 99.5 < taken[1] < 100
    assert mixed_documents(documents(rows)).filter("source = 'b'").count() == 10


def test_better_documents_are_taken_first(spark, documents):
    clean, shouted = "plain words in a row " * 10, "LOUD!! ***WORDS*** IN!! A!! ROW!! " * 10
    keys = _keyed(documents([(i, clean if i % 2 else shouted) for i in range(600)])).select("_doc.doc_id", "_key").collect()
    first = sorted(keys, key=lambda r: r["_key"])[:200]
    assert sum(r["doc_id"] % 2 for r in first) > 130


def test_mixed_documents_repeat_whole_rows(spark, documents):
    docs = documents([(i, f"text {i} " * 5, "aa" if i < 100 else "b") for i in range(130)]).withColumn("_size", F.lit("kept"))
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = {r["source"]: r["n"] for r in mixed.groupBy("source").agg((F.count("*") * 10).alias("n")).collect()}
    assert abs(words["aa"] - 433) <= 10 and abs(words["b"] - 867) <= 10
    assert mixed.join(docs, docs.columns, "left_anti").count() == 0
    assert mixed_documents(docs.limit(0)).count() == 0


def test_given_qualities_decide_who_is_taken_first(spark, documents):
    docs = documents([(i, "plain words", "big") for i in range(900)] + [(i, "plain words", "rare") for i in range(900, 1800)])
    weight = F.when(F.col("doc_id") % 3 == 0, 1000.0).when(F.col("doc_id") % 3 == 1, 0.001).otherwise(F.lit(float("nan")))
    taken = mixed_documents(docs, weight).filter("source = 'big'")
    assert 590 <= taken.count() <= 610
    assert taken.filter("doc_id % 3 = 0").distinct().count() >= 295
    assert taken.filter("doc_id % 3 = 2").count() <= 10


def test_no_documents_and_very_long_ones(spark, documents, tmp_path):
    documents([]).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert source_mix(spark, f"{tmp_path}/none").count() == 0
    documents([(1, "word " * 1_000_000, "a"), (2, "x" * 3_000_000, "a"), (3, "y", "b")]).write.parquet(f"{tmp_path}/long/documents.parquet")
    found = {r["doc_id"]: (r["size"], r["taken"]) for r in source_mix(spark, f"{tmp_path}/long").collect()}
    assert {i: size for i, (size, _) in found.items()} == {1: 1_000_000, 2: 1, 3: 1} and found[3][1] == 3

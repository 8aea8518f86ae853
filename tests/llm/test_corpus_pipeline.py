"""All stages of the corpus pipeline on made-up documents."""

import random

import corpus_pipeline


def test_stages_hand_on_documents(spark, documents, tmp_path):
    rng = random.Random(1)
    new = lambda n: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))
    copy = new(150)
    rows = [(i, f"Shared line\n{new(rng.randint(20, 200))}", "ab"[i % 2]) for i in range(100)]
    rows += [(i, "LOUD!! JUNK!! " * rng.randint(5, 40), "a") for i in range(100, 160)]
    rows += [(200, copy, "a"), (201, copy + " end", "b"), (202, copy, "a"), (None, None, None)]
    often = new(100)
    rows += [(i, often, "b") for i in range(300, 320)]
    docs = documents(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(not 100 <= i < 160)) for i in range(160)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    kept, shared = {}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = [r.doc_id for r in docs.collect()]
        shared[name] = [r.doc_id for r in docs.filter("text like '%Shared%'").collect()]
        assert docs.filter(docs.text == often).count() > 0
    assert {*range(100), 200, 201, 202} <= set(kept["quality classifier"]) and not set(range(100, 160)) & set(kept["quality classifier"])
    assert {*range(100), 200} <= set(kept["near-duplicate removal"]) and not {201, 202} & set(kept["near-duplicate removal"])
    assert shared["line dedup"] == shared["near-duplicate removal"] == [0] and set(shared["source mixing"]) <= {0}
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert sorted(packed["doc_id"].dropna()) == sorted(i for i in kept["source mixing"] if i is not None)
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096


def test_odd_tables_pass_all_stages(spark, documents, tmp_path):
    """No documents at all, and columns with names that stages use themselves, beside very long and repeated texts."""
    labels = spark.createDataFrame([(i, 1) for i in range(1, 6)], "doc_id long, quality int")  # so that all are kept
    long_text = " ".join(f"word{i}" for i in range(150_000))
    rows = [(1, long_text, "a"), (2, long_text + " end", "b"), (3, "", "a"), (3, "", "a"), (4, None, None), (5, "Other words here", "b")]
    for name, given in (("none", []), ("odd", rows)):
        docs = documents(given)
        for column in ("_doc", "_id", "_row", "score", "size", "sequence_id"):
            docs = docs.withColumn(column, docs["source"])
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        packed = corpus_pipeline.run(spark, f"{tmp_path}/{name}").toPandas()
        # Empty texts add no words to a source of which only a part is taken.
        assert set(packed["doc_id"]) == ({1, 5} if given else set())
        assert not given or packed["length"].max() == 4096

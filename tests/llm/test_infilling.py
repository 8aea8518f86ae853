"""Fill-in-the-middle texts against slices in Python, and their way back."""

import hashlib
import random

from marquee.llm.infilling import infill, infilled_documents, restored


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_documents_are_cut_and_rebuilt(spark, documents, tmp_path):
    rng = random.Random(3)
    parts = ["a", "word ", "é", "漢字", "🙂", "é", "\n", "\r\n", " ", "\u0085", "$1", "\\", "<P", ">", "\0", "{2}"]
    texts = [None, "", "x", "a<P>b", "<S>", "end <M>", "🙂", "\n", "long 🙂 text\n" * 40_000,
             *("".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(600))]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in infilled_documents(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for i, text in enumerate(texts):
        n, form, prefix, middle, output = expected(i, text)
        assert tuple(found[i]) == (i, n, form, prefix, middle, sha(output), sha(text or "")), (i, (text or "")[:80])
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}


def test_texts_can_be_cut_between_words(spark):
    rows = [(i, f"one two  three\nfour {i}", "kept") for i in range(60)] + [(None, "a b", "kept"), (5, "a b", "kept"), (5, "a b", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    cut = infill(docs, unit=r"\S++\s*+")
    assert infill(docs.limit(0)).count() == 0
    found = cut.withColumn("back", restored(cut["infill.output"], cut["infill.form"])).collect()
    assert len(found) == len(rows)
    for row in found:
        own = row["infill"]
        assert row["back"] == row["text"] and row["form"] == "kept" and own["n"] == len(row["text"].split())
        if own["form"] == "psm":
            prefix, rest = own["output"].removeprefix("<P>").split("<S>")
            assert len(prefix.split()) == own["prefix_chars"]
            assert len(rest.split("<M>")[1].split()) == own["middle_chars"]

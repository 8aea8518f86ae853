"""Shared lines against a count over all documents in plain Python."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from marquee.llm.lines import cleaned_documents, without_shared_lines

WHITE = " \t\n\x0b\x0c\r"


def key(line):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def expected(rows, least, keep_first=False):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add((doc_id, text or ""))
    first = {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]) if keep_first else ():
        for position, line in enumerate((text or "").split("\n")):
            first.setdefault(key(line), (doc_id, position))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for i, x in enumerate(lines)
                if not key(x) or len(holders[key(x)]) < least or first.get(key(x)) == (doc_id, i)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_shared_lines_go_everywhere(spark, documents):
    rng = random.Random(3)
    lines = ["", "  ", "Menu", " menu\t", "É", "é", "a b", "\x0bA B\r", "unique", " Menu", *(f"line {i}" for i in range(30))]
    rows = [(i if i % 17 else None, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for i in range(120)]
    rows += [(1000, None), (1001, ""), (1002, "\n"), (1003, "x\n" * 3000 + "Menu"), rows[5], rows[5]]
    for batch in ("7", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        for least in (2, 10):
            got = without_shared_lines(documents(rows), least).select("_doc.doc_id", "_kept.n_lines", "_kept.n_dropped", "_kept.text")
            assert sorted((tuple(r) for r in got.collect()), key=str) == expected(rows, least)


def test_first_places_of_shared_lines_stay(spark, documents):
    rng = random.Random(5)
    rows = [(i, "\n".join(rng.choices(["", "Menu", " menu", *(f"line {j}" for j in range(30))], k=rng.randint(1, 9))))
            for i in range(120)]
    rows += [(i, "a text\nof which there are\nmany copies") for i in range(200, 260)] + [rows[0], rows[5]]
    rng.shuffle(rows)
    for batch in ("7", "10000"):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        got = without_shared_lines(documents(rows), keep_first=True).select(
            "_doc.doc_id", "_kept.n_lines", "_kept.n_dropped", "_kept.text").collect()
        assert sorted((tuple(r) for r in got), key=str) == expected(rows, 10, keep_first=True)


def test_cleaned_documents_keep_their_columns(spark, documents):
    docs = documents([(i, f"Shared\nown {i}") for i in range(12)]).withColumn("_text", F.lit("kept")).withColumn("n_lines", F.lit(1))
    cleaned = cleaned_documents(docs)
    assert cleaned.columns == docs.columns
    assert {(r.text, r.n_chars, r._text) for r in cleaned.collect()} == {(f"own {i}", len(f"own {i}"), "kept") for i in range(12)}
    assert cleaned_documents(docs.limit(0)).count() == 0

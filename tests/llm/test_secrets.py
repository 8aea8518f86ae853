"""Places of secrets against Python's own matcher, and who shows them.

All credentials here are made up for the test.
"""

import hashlib
import random
import re
import time

from marquee.llm.secrets import find_secrets, secret_report

PATTERNS = {
    "assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def base(text):
    spans = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text):
            if {"assign": lambda: len(m[2]) >= 8, "access": lambda: len(m[0]) >= 16, "hex": lambda: len(m[0]) >= 32}[kind]():
                spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [s for *_, s in sorted(spans)]


def test_base_spans_are_those_of_the_patterns(spark, documents, tmp_path):
    rng = random.Random(9)
    parts = ["password", "PassWd", "token", "api_key", "apikey", "secret", "=", ":", " ", "\"", "'", "==", "\n", "é", "漢字", "🙂",
             "abcdefgh", "12345678", "abc", "AKIA", "AKIAABCDEFGH1234", "0123456789abcdef", "deadbeef", "x", "-", "/+"]
    texts = [None, "", "token=secret:abcdefghijk", "token=abc token=abcdefgh token=abcdefgh", "AKIAAKIA12345678",
             "api_key: \"" + "f" * 40 + "\"", "password=short", *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(800))]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = {r["doc_id"]: r for r in secret_report(spark, str(tmp_path)).collect()}
    assert len(report) == len(texts)
    for i, text in enumerate(texts):
        spans, row = base(text or ""), report[i]
        assert row["spans"] == ",".join(spans), text
        assert row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(s.startswith(k) for s in spans) for k in PATTERNS]


def test_widely_shown_values_are_examples(spark, documents, tmp_path):
    example, own = "ghp_" + "Ex4mple0" * 5, "ghp_" + "0wnKey12" * 5
    rows = [(i, f"clone with {example}", f"owner {i}") for i in range(9)]
    rows += [(20, f"ci uses {own} here", "a"), (21, f"{own}", "a"), (22, "password=hunter2hunter2", None), (None, None, None)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = {r["doc_id"]: r for r in secret_report(spark, str(tmp_path)).collect()}
    assert all(report[i]["spans"] == "" for i in range(9)) and report[None]["spans"] == ""
    assert report[20]["spans"] == report[20]["live_spans"] == "service:8:52"
    assert report[21]["spans"] == "service:0:44"
    assert report[22]["spans"] == report[22]["live_spans"] == "assign:0:23"


def test_values_in_many_documents_of_one_owner_are_examples(spark, documents, tmp_path):
    example, own = "ghp_" + "Ex4mple0" * 5, "ghp_" + "0wnKey12" * 5
    rows = [(i, f"step {i} password=changeme{'' if i % 2 else '!'} and {example}", "manual") for i in range(40)]
    rows += [(i, f"ci uses {own}", "manual") for i in range(50, 53)]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    report = {r["doc_id"]: r for r in secret_report(spark, str(tmp_path)).collect()}
    assert all(report[i]["live_spans"] == "" and report[i]["n_assign"] == 1 and "service" not in report[i]["spans"] for i in range(40))
    assert all(report[i]["live_spans"] == "service:8:52" for i in range(50, 53))


def test_a_text_of_many_secrets_takes_seconds(spark, documents, tmp_path):
    text = "é ".join(f"token=abcdefgh{i:06d}" for i in range(32_000))
    rows = [(1, text), (2, "password=hunter2hunter2"), (2, "password=hunter2hunter2")]
    docs = documents(rows).selectExpr("*", "1 AS kind", "'x' AS value", "2 AS _row", "3 AS _span")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    started = time.monotonic()
    report = secret_report(spark, str(tmp_path)).collect()
    assert time.monotonic() - started < 60
    assert {(r["doc_id"], r["spans"]) for r in report} == {(1, ",".join(base(text))), (2, "assign:0:23")} and len(report) == 3
    assert find_secrets(docs).count() == 3 and find_secrets(docs.limit(0)).count() == 0

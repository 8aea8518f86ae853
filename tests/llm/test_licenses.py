"""Licence passages against the Dice coefficient of all parts and passages."""

import random
import re
import textwrap

from pyspark.sql import functions as F

from marquee.llm.license_texts import PASSAGES, VERSIONS
from marquee.llm.licenses import find_licenses, needed_words, passage_bigrams


def dice(a, b):
    return 2 * len(a & b) / (len(a) + len(b)) if a and b else 0.0


def by_all_passages(text):
    """Every part and every run of words against every passage; the closest one's licence counts."""
    known = [(name, passage_bigrams(t)) for name, ts in PASSAGES.items() for t in ts]
    found, sure, ties = {}, set(), []

    def compare(similarities):
        top = max(s for _, s in similarities)
        names = {name for name, s in similarities if s == top >= 0.8}
        found.update({name: max(top, found.get(name, 0)) for name in names})
        sure.update(names if len(names) == 1 else ())
        ties.append(names)

    for part in {*text.split("\n"), *re.split(r"\n(?:[^\w]|_)*\n", text), text}:
        bigrams = passage_bigrams(part)
        compare([(name, dice(bigrams, k)) for name, k in known])
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
    for i in range(len(pairs)):
        compare([(name, dice(set(pairs[i:i + len(k)]), k)) for name, k in known if any(pairs[i] in k for _, k in known)] or [("", 0)])
    found = {n: s for n, s in found.items() if n in sure or not any(n in names and names & sure for names in ties)}
    return {n: s for n, s in found.items() if not set(found) & set(VERSIONS.get(n, []))}


def test_same_licences_as_by_all_passages(spark, documents):
    rng = random.Random(2)
    passages = [t for ts in PASSAGES.values() for t in ts]
    texts = [None, "", "one", "No licence here.\nNor there.", "LICENSED  under\tthe apache_license (version 2.0)",
             "All rights reserved.", passages[3].replace(" ", "\n"), "x" * 100_000]
    for _ in range(150):
        words = rng.choice(passages).split()
        for _ in range(rng.randint(0, len(words) // 5)):
            words[rng.randrange(len(words))] = rng.choice(["other", "the", "license", ""])
        texts.append("Some words before\n" * rng.randint(0, 2) + " ".join(words) + rng.choice(["", "\n\nand after", " and after"]))
    texts.append(texts[-1])
    got = {i: {} for i in range(len(texts))}
    for r in find_licenses(documents(enumerate(texts))).collect():
        got[r["doc_id"]][r["license"]] = r["similarity"]
    for i, text in enumerate(texts):
        assert got[i] == by_all_passages(text or ""), text
    assert find_licenses(documents([])).count() == 0


def test_passages_are_found_wherever_they_stand(spark, documents):
    wrap = lambda text, mark: "\n".join(f"{mark} {line}" for line in textwrap.wrap(text, 60))
    header = lambda name, mark: f"\n{mark}\n".join([f"{mark} Copyright 2020 Someone", *(wrap(t, mark) for t in PASSAGES[name][-2:])])
    texts = {
        "MIT": [header("MIT", "#") + "\nimport os", " ".join(["MIT License Copyright 2020 Someone", *PASSAGES["MIT"][3:], "THE SOFTWARE IS PROVIDED"]),
                "The tools in this folder were released under the MIT License in the year 2015 by their authors"],
        "BSD": [header("BSD", "//") + "\nint main() {}"],
        "GPL-3.0": [header("GPL-3.0", " *") + "\n */"],
    }
    rows = [(name, text) for name, group in texts.items() for text in group]
    got = {(r["doc_id"], r["license"]): r["n_parts"] for r in find_licenses(documents(enumerate(t for _, t in rows))).collect()}
    assert set(got) == {(i, name) for i, (name, _) in enumerate(rows)} and min(got.values()) > 0


def test_relatives_go_by_their_own_names(spark, documents):
    """Every passage, alone, within other words and as part of a whole notice, names its own licence only."""
    rows = [(name, text) for name, texts in PASSAGES.items() for t in texts for text in (t, f"Please note: {t} Thank you")]
    rows += [(name, "\n\n".join([*PASSAGES[name], *PASSAGES[general]])) for general, names in VERSIONS.items() for name in names]
    rows += [(name, "\n\n".join(texts)) for name, texts in PASSAGES.items()]
    found = find_licenses(documents(enumerate(t for _, t in rows)).withColumn("license", F.lit("x")).withColumn("_row", F.lit(1)))
    assert sorted((r["doc_id"], r["license"]) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(rows)]


def test_two_relatives_in_one_text_are_both_found(spark, documents):
    both = "\n\n".join([*PASSAGES["AGPL-3.0"][1:], *PASSAGES["GPL-2.0"][1:], *PASSAGES["GPL"]])
    assert {r["license"] for r in find_licenses(documents([(1, both)])).collect()} == {"AGPL-3.0", "GPL-2.0"}


def test_no_similar_text_does_without_the_needed_words():
    passages = [passage_bigrams(t) for ts in PASSAGES.values() for t in ts]
    words = set(needed_words(passages, 0.8))
    assert len(words) < 40
    for passage in passages:
        without = {b for b in passage if not words & set(b.split())}
        assert dice(without, passage) < 0.8

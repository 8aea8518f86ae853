"""Toxicity of texts by a weighted lexicon, matched in one pass by Aho-Corasick.

Texts and lexicon are folded alike, so that look-alike letters, accents and
digits in place of letters don't hide a word.  An entry is a whole word or a
stem, the beginning of a word; a phrase can be excepted, so that its words
don't count.  What the matches weigh is related to the length of the text and
turned into a score.  Entries, weights and exceptions can be written by hand
or learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import stored, table

TOXIC_FROM = 0.7
STEMS = (4, 8)  # fewest and most letters of a learned stem
MOST_TOXIC, MOST_CLEAN = 4_000, 8_000  # labelled documents of either kind that a lexicon is learned from
MOST_ENTRIES = 2_000
LEAST_CONSTANT = -4.0  # a learned lexicon's logit for texts without matches isn't lower, so that one match can outweigh it
LEAST_EVIDENCE = 2.4  # standard errors by which an entry's log odds exceed 0

# Letters that look like Latin ones, and the Latin letter; l becomes i, as 1 may stand for both.
LOOK_ALIKES = {
    "l": "i", "ı": "i", "ł": "i", "ӏ": "i", "ø": "o", "đ": "d",
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ԛ": "q", "ԝ": "w",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
DIGITS = str.maketrans("013457", "oieast")  # only in words that hold a letter
_SIGNS = re.compile(r"[@$](?=\w)")


class _Folding(dict):
    """What each character of a decomposed lower-case text becomes, worked out when it is first seen."""

    def __missing__(self, code: int) -> str | None:
        character = chr(code)
        if unicodedata.category(character)[0] == "M" or unicodedata.category(character) == "Cf":
            folded = None  # accents, soft hyphens, invisible joiners
        else:
            folded = LOOK_ALIKES.get(character, character if character.isalnum() else " ")
        self[code] = folded
        return folded


_FOLDING = _Folding()


def fold(text: str) -> str:
    """The words of ``text`` in folded letters, with one space before each and after the last."""
    plain = unicodedata.normalize("NFKD", text).lower()
    if "@" in plain or "$" in plain:
        plain = _SIGNS.sub(lambda m: "a" if m[0] == "@" else "s", plain)
    words = plain.translate(_FOLDING).split()
    return f" {' '.join([w if w.isalpha() or w.isdigit() else w.translate(DIGITS) for w in words])} "


@dataclass
class Lexicon:
    """Folded entries with their weights, excepted phrases, and the score's logit for a text without matches.

    An entry begins with a space; one that also ends with a space is a whole word.
    """

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    constant: float = -3.0

    @classmethod
    def of(cls, words: dict[str, float], stems: dict[str, float] | None = None, exceptions: list[str] | None = None,
           constant: float = -3.0) -> Lexicon:
        """A lexicon written by hand: words, stems and excepted phrases in ordinary spelling."""
        weights = {fold(w): weight for w, weight in words.items()} | {fold(s)[:-1]: w for s, w in (stems or {}).items()}
        return cls(weights, [fold(e) for e in exceptions or []], constant)


class Matcher:
    """Finds a lexicon's entries in folded texts."""

    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        for entry in lexicon.weights:
            self.automaton.add_word(entry, (entry, entry in lexicon.exceptions))
        for phrase in set(lexicon.exceptions) - set(lexicon.weights):
            self.automaton.add_word(phrase, (phrase, True))
        if len(self.automaton):
            self.automaton.make_automaton()

    def places(self, folded: str) -> dict[int, str]:
        """The longest entry at every matched word, by the place of the space before the word."""
        found, spared = {}, set()
        for end, (entry, excepted) in self.automaton.iter(folded) if len(self.automaton) else ():
            start = end - len(entry) + 1
            if excepted:
                spared.update(start + i for i, c in enumerate(entry[:-1]) if c == " ")
            elif len(entry) > len(found.get(start, "")):
                found[start] = entry
        return {start: entry for start, entry in found.items() if start not in spared}

    def score(self, text: str) -> tuple[float, str]:
        """The score in 0..1, and the distinct entries found, joined by commas."""
        folded = fold(text)
        counts = Counter(self.places(folded).values())
        logit = self.lexicon.constant + sum(self.lexicon.weights[e] * strength(n) for e, n in counts.items()) / length(folded)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit)))), ",".join(sorted(e.strip() for e in counts))


def strength(n: int) -> float:
    """For how much ``n`` matches of one entry count: less and less for each further one."""
    return math.log2(1 + n)


def length(folded: str) -> float:
    """By what a text's matches are divided: 1 for up to ten words, then in proportion to the logarithm."""
    return max(1.0, math.log10(max(1, folded.count(" ") - 1)))


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _labelled(docs: DataFrame, labels: DataFrame, label: str, most_toxic: int, most_clean: int) -> DataFrame:
    """Distinct texts (``_text``) of the labelled documents to learn from, with ``_toxic`` 0 or 1."""
    known = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_toxic"))
             .filter(F.col("_id").isNotNull() & F.col("_toxic").isNotNull() & ~held_out(F.col("_id")))
             .groupBy("_id").agg(F.max("_toxic").alias("_toxic")))
    order = F.xxhash64("_id"), "_id"
    chosen = known.filter("_toxic > 0").orderBy(*order).limit(most_toxic).union(
        known.filter("_toxic <= 0").orderBy(*order).limit(most_clean))
    texts = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).alias("_text")).join(F.broadcast(chosen), "_id")
    return texts.groupBy("_text").agg(F.max("_toxic").alias("_toxic"))


def _features(folded: str, stems: tuple[int, int]) -> set[str]:
    """Every word of a folded text, and the stems of its longer ones, written as lexicon entries."""
    words = set(folded.split())
    found = {f" {w} " for w in words}
    for size in range(stems[0], stems[1] + 1):
        found.update(f" {w[:size]}" for w in words if len(w) >= size)
    return found


def _candidates(texts: DataFrame, stems: tuple[int, int], most: int) -> dict[str, tuple[int, int, float]]:
    """Entries that toxic texts hold significantly more often than others: the numbers of both, and the evidence."""
    totals = {r["_toxic"]: r["count"] for r in texts.groupBy("_toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, label in zip(batch["_text"], batch["_toxic"]):
                seen[label].update(_features(fold(text), stems))
            entries = list(seen[0] | seen[1])
            yield pd.DataFrame({"entry": entries, "toxic": [seen[1][e] for e in entries], "clean": [seen[0][e] for e in entries]})

    counts = (texts.mapInPandas(count, "entry string, toxic long, clean long")
              .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).filter("toxic > 1"))
    odds = (F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1)))
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    best = counts.withColumn("_evidence", odds / error).filter(F.col("_evidence") >= LEAST_EVIDENCE)
    return {r["entry"]: (r["toxic"], r["clean"], r["_evidence"]) for r in best.orderBy(F.desc("_evidence"), "entry").limit(most).collect()}


def _distinct_entries(counts: dict[str, tuple[int, int, float]]) -> list[str]:
    """The candidates without those that say no more than another one.

    Of entries that begin alike and stand in almost the same toxic texts the
    longest stays, as it fits the fewest other words.  One whose beginning is
    an entry already stays only if clean texts hold that entry so often that
    at least three more of them should hold this one.
    """
    shorter = {e[:-1] for e, (toxic, *_) in counts.items() if toxic >= 0.95 * counts.get(e[:-1], (math.inf,))[0]}
    longest = [e for e in counts if e not in shorter]
    kept: dict[str, None] = {}
    for entry in sorted(longest, key=lambda e: (len(e), e)):
        stems = [entry[:n] for n in range(2, len(entry)) if entry[:n] in kept]
        toxic, clean, _ = counts[entry]
        if all(toxic * counts[s][1] / counts[s][0] >= clean + 3 for s in stems):
            kept[entry] = None
    return list(kept)


def _fit(rows: list[tuple[int, float, dict[int, int]]], price: np.ndarray, steps: int = 2_000,
         rate: float = 0.3) -> tuple[float, np.ndarray]:
    """The constant and the entries' weights, none below 0, that minimise the logistic loss.

    ``price`` is what a weight of 1 costs for every entry; entries whose texts others explain get none.
    """
    entries = len(price)
    label = np.array([r[0] for r in rows], dtype=float)
    owner = np.repeat(np.arange(len(rows)), [len(r[2]) for r in rows])
    entry = np.array([e for r in rows for e in r[2]], dtype=np.int64)
    value = np.array([strength(n) / r[1] for r in rows for n in r[2].values()], dtype=float)
    share = float(np.clip(label.mean(), 0.01, 0.99)) if len(rows) else 0.5
    constant, weight = math.log(share / (1 - share)), np.zeros(entries)
    seen, seen_constant = np.full(entries, 1e-8), 1e-8
    for _ in range(steps if 0 < label.sum() < len(rows) else 0):
        margin = constant + np.bincount(owner, weight[entry] * value, len(rows))
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label) / len(rows)
        slope = np.bincount(entry, error[owner] * value, entries) + price / len(rows)
        seen += slope ** 2
        seen_constant += error.sum() ** 2
        weight = np.maximum(0.0, weight - rate * slope / np.sqrt(seen))
        constant = max(LEAST_CONSTANT, constant - rate * error.sum() / math.sqrt(seen_constant))
    return constant, weight


def _excepted(texts: DataFrame, lexicon: Lexicon, least: int = 3, most: int = 1_000) -> list[str]:
    """Pairs of an entry's word and a word beside it that at least ``least`` clean texts hold and hardly a toxic one."""

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            found = []
            for text, label in zip(batch["_text"], batch["_toxic"]):
                folded, phrases = fold(text), set()
                for start in matcher.places(folded):
                    end = folded.index(" ", start + 1)
                    if start:
                        phrases.add(folded[folded.rindex(" ", 0, start):end + 1])
                    if end + 1 < len(folded):
                        phrases.add(folded[start:folded.index(" ", end + 1) + 1])
                found += [(phrase, label) for phrase in phrases]
            yield pd.DataFrame(found, columns=["phrase", "toxic"])

    counts = texts.mapInPandas(pairs, "phrase string, toxic long").groupBy("phrase").agg(
        F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("texts"))
    clean = counts.filter((F.col("texts") - F.col("toxic") >= least) & (F.col("toxic") * 10 <= F.col("texts")))
    return [r["phrase"] for r in clean.orderBy(F.desc("texts"), "phrase").limit(most).collect()]


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", stems: tuple[int, int] = STEMS,
          most_toxic: int = MOST_TOXIC, most_clean: int = MOST_CLEAN, most_entries: int = MOST_ENTRIES) -> Lexicon:
    """Learn entries, exceptions and weights from labelled documents that are not held out.

    At most ``most_toxic`` and ``most_clean`` of them are read, chosen by a
    hash of their ids; equal texts count once.  Repeated labels of a document
    count once, contradictory ones as toxic; null ids and labels are left out.
    Without documents of both kinds the lexicon is empty and all texts score
    alike.
    """
    texts = stored(_labelled(docs, labels, label, most_toxic, most_clean), "labelled-texts")
    candidates = _candidates(texts, stems, most_entries)
    evidence = {e: found[2] for e, found in candidates.items()}
    lexicon = _weighed(texts, Lexicon({e: evidence[e] for e in _distinct_entries(candidates)}))
    exceptions = _excepted(texts, lexicon)
    return _weighed(texts, Lexicon({e: evidence[e] for e in lexicon.weights}, exceptions)) if exceptions else lexicon


def _weighed(texts: DataFrame, lexicon: Lexicon) -> Lexicon:
    """The lexicon with fitted weights in place of its entries' evidence, and without entries that weigh nothing."""
    number = {e: i for i, e in enumerate(lexicon.weights)}

    def hits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(lexicon)
        for batch in batches:
            folded = [fold(t) for t in batch["_text"]]
            counts = [Counter(number[e] for e in matcher.places(f).values()) for f in folded]
            yield pd.DataFrame({"label": batch["_toxic"], "length": [length(f) for f in folded],
                                "entries": [np.array(sorted(c), dtype=np.int32) for c in counts],
                                "counts": [np.array([c[e] for e in sorted(c)], dtype=np.int32) for c in counts]})

    found = texts.mapInPandas(hits, "label int, length double, entries array<int>, counts array<int>").collect()
    rows = sorted((r["label"], r["length"], tuple(r["entries"]), tuple(r["counts"])) for r in found)
    price = np.array([0.5 * (LEAST_EVIDENCE / e) ** 4 for e in lexicon.weights.values()])
    constant, weights = _fit([(y, size, dict(zip(own, n))) for y, size, own, n in rows], price)
    return Lexicon({e: float(w) for e, w in zip(lexicon.weights, weights) if w > 0}, lexicon.exceptions, constant)


def scorer(spark: SparkSession, lexicon: Lexicon) -> Callable[[Column], Column]:
    """A column function text -> struct of ``score`` in 0..1 and the ``terms`` found; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(lexicon)

    @F.pandas_udf("score double, terms string")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = Matcher(shared.value)
        for texts in batches:
            yield pd.DataFrame([matcher.score(t) for t in texts], columns=["score", "terms"])

    return lambda text: score(F.coalesce(text, F.lit("")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document: its score, whether it counts as toxic, and the folded entries found."""
    docs = table(spark, tables_dir, "documents")
    score = scorer(spark, train(docs, table(spark, tables_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("_found"))
    return scored.select("doc_id", "held_out", "_found.score", (F.col("_found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         "_found.terms")

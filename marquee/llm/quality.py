"""Quality classifier: a factorisation machine over hashed words, structure and length.

Every document is a sparse vector: its distinct words, hashed to a fixed
number of places, and one-hot bins of structure statistics (shares of capital
letters, digits and symbols, repeated words and lines, word and line lengths,
the recorded number of characters).  The model adds to a linear score the
low-rank interactions of every pair of features, in time linear in the
features through ``sum_{i<j} <v_i, v_j> x_i x_j = 1/2 (|sum v_i x_i|^2 - sum |v_i x_i|^2)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import stored, table
from marquee.llm.words import word_hashes

WORD_PLACES = 1 << 16
FACTORS = 8
BINS = 24
TRAINING_ROWS = 20_000  # the most labelled documents that a model is fitted on
TRAINING_FEATURES = 20_000_000  # and the most features that they may have together, at 8 bytes each
KEPT_FROM = 0.7

# Classes of bytes that structure statistics count.
_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = 5
_CLASS[128:] = 6


def _bin(value: float) -> int:
    return min(BINS - 1, int(value * BINS))


def structure_bins(text: bytes, words: np.ndarray, distinct: int, n_chars: float) -> list[int]:
    """One bin number per structure statistic, each below ``BINS``."""
    size = max(1, len(text))
    other, lower, upper, digits, _, marks, wide = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=7)
    lines = text.split(b"\n")
    repeated = np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words) - 1)
    log = lambda x, top: min(1.0, np.log1p(max(0.0, x)) / np.log1p(top))
    shares = (
        upper / max(1, upper + lower), (other / size) ** 0.5, (digits / size) ** 0.5, (marks / size) ** 0.5,
        wide / size, repeated ** 0.5, distinct / max(1, len(words)), 1 - len(set(lines)) / len(lines),
        log(len(text) / max(1, len(words)), 40), log(len(text) / len(lines), 1e5), log(len(words), 1e6),
        log(0.0 if n_chars is None or np.isnan(n_chars) else n_chars, 1e7),
    )
    return [_bin(s) for s in shares]


N_STATISTICS = 12
N_FEATURES = WORD_PLACES + N_STATISTICS * BINS


def features(text: bytes, n_chars: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values: the words share a length of one, every bin counts one."""
    words = word_hashes(text)
    places = np.unique(words & np.uint64(WORD_PLACES - 1)).astype(np.int32)
    bins = structure_bins(text, words, len(np.unique(words)), n_chars)
    own = WORD_PLACES + BINS * np.arange(N_STATISTICS, dtype=np.int32) + np.array(bins, dtype=np.int32)
    values = np.full(len(places), 1 / max(1, len(places)) ** 0.5, dtype=np.float32)
    return np.concatenate([places, own]), np.concatenate([values, np.ones(N_STATISTICS, dtype=np.float32)])


@dataclass
class FactorisationMachine:
    """``linear`` (features) and ``factors`` (features x k) of a fitted model, and its constant."""

    constant: float
    linear: np.ndarray
    factors: np.ndarray

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = self.factors[index] * value[:, None]
        total = scaled.sum(axis=0)
        return float(self.constant + self.linear[index] @ value + 0.5 * (total @ total - np.sum(scaled * scaled)))

    def score(self, text: bytes, n_chars: float) -> float:
        return 1 / (1 + np.exp(-np.clip(self.margin(*features(text, n_chars)), -30, 30)))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 6, batch: int = 64,
        rate: float = 0.05, decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Minimise the logistic loss by AdaGrad steps over small batches."""
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(N_FEATURES, np.float32),
                                 rng.normal(0, 0.02, (N_FEATURES, FACTORS)).astype(np.float32))
    if len(set(labels.tolist())) < 2:
        model.factors[:] = 0
        return model
    seen_linear = np.full(N_FEATURES, 1e-4, np.float32)
    seen_factors = np.full((N_FEATURES, FACTORS), 1e-4, np.float32)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for start in range(0, len(rows), batch):
            chosen = order[start:start + batch]
            index = np.concatenate([rows[i][0] for i in chosen])
            value = np.concatenate([rows[i][1] for i in chosen])
            sizes = np.array([len(rows[i][0]) for i in chosen])
            first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            scaled = model.factors[index] * value[:, None]
            totals = np.add.reduceat(scaled, first)
            margin = (model.constant + np.add.reduceat(model.linear[index] * value, first)
                      + 0.5 * (np.sum(totals ** 2, axis=1) - np.add.reduceat(np.sum(scaled ** 2, axis=1), first)))
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[chosen]
            weight = (np.repeat(error, sizes) * value / len(chosen)).astype(np.float32)
            places, inverse = np.unique(index, return_inverse=True)
            linear = np.bincount(inverse, weight, len(places)).astype(np.float32) + decay * model.linear[places]
            by_row = weight[:, None] * (np.repeat(totals, sizes, axis=0) - scaled)
            factors = np.stack([np.bincount(inverse, by_row[:, f], len(places)) for f in range(FACTORS)], axis=1)
            factors = factors.astype(np.float32) + decay * model.factors[places]
            seen_linear[places] += linear ** 2
            seen_factors[places] += factors ** 2
            model.linear[places] -= rate * linear / np.sqrt(seen_linear[places])
            model.factors[places] -= rate * factors / np.sqrt(seen_factors[places])
            model.constant -= rate * float(error.mean())
    return model


def held_out(doc_id: Column) -> Column:
    """True for the documents whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality",
          most_rows: int = TRAINING_ROWS, most_features: int = TRAINING_FEATURES) -> FactorisationMachine:
    """Fit a model on labelled documents that are not held out.

    At most ``most_rows`` of them, chosen by a hash of their ids, are reduced
    to feature vectors in tasks and brought to the driver, in the order of the
    hashes until they have ``most_features``.  Repeated labels of a document
    count once, contradictory ones as the lower, and of documents that share an
    id one counts; null ids and labels are left out.  Without two different labels the model scores every
    text alike.
    """
    chosen = (labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("_label"))
              .filter(F.col("_id").isNotNull() & F.col("_label").isNotNull() & ~held_out(F.col("_id")))
              .groupBy("_id").agg(F.min("_label").alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(most_rows))
    rows = docs.select(F.col("doc_id").alias("_id"), F.coalesce("text", F.lit("")).cast("binary").alias("_text"),
                       F.col("n_chars").cast("double").alias("_n")).join(F.broadcast(chosen), "_id")

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            vectors = [features(t, n) for t, n in zip(batch["_text"], batch["_n"])]
            yield pd.DataFrame({"_id": batch["_id"], "_label": batch["_label"], "_features": [len(i) for i, _ in vectors],
                                "_index": [i.tobytes() for i, _ in vectors],
                                "_value": [v.tobytes() for _, v in vectors]})

    reduced = rows.mapInPandas(reduce, "_id long, _label double, _features long, _index binary, _value binary")
    one_each = stored(reduced.groupBy("_id").agg(F.min(F.struct("_index", "_value", "_label", "_features")).alias("_row"))
                      .select(F.xxhash64("_id").alias("_hash"), "_id", "_row.*"), "training-rows")
    sizes = sorted(one_each.select("_hash", "_features").collect())
    fitting = np.searchsorted(np.cumsum([r["_features"] for r in sizes]), most_features, side="right")
    if fitting < len(sizes):
        one_each = one_each.filter(F.col("_hash") < sizes[fitting]["_hash"])
    found = sorted(one_each.select("_id", "_label", "_index", "_value").collect(), key=lambda r: r["_id"])
    vectors = [(np.frombuffer(r["_index"], np.int32), np.frombuffer(r["_value"], np.float32)) for r in found]
    return fit(vectors, np.array([r["_label"] for r in found]))


def scorer(spark: SparkSession, model: FactorisationMachine) -> Callable[[Column, Column], Column]:
    """A column function (text, number of characters) -> score in 0..1.

    The model has a fixed size, whatever it was fitted on.  A null text counts
    as empty, and a null number of characters as 0.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, sizes in batches:
            yield pd.Series([shared.value.score(t or b"", n) for t, n in zip(texts, sizes)], dtype="float64")

    return lambda text, n_chars: score(text.cast("binary"), n_chars.cast("double"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document: its score and whether it would be kept."""
    docs = table(spark, tables_dir, "documents")
    score = scorer(spark, train(docs, table(spark, tables_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score(F.col("text"), F.col("n_chars")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEPT_FROM).cast("int"))


def keep_good(docs: DataFrame, model: FactorisationMachine, kept_from: float = KEPT_FROM) -> DataFrame:
    """The documents that score ``kept_from`` or more, with all their columns."""
    score = scorer(docs.sparkSession, model)
    return docs.filter(score(docs["text"], docs["n_chars"]) >= kept_from)

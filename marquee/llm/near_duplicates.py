"""Near-duplicate documents by consistent weighted samples of TF-IDF shingles.

Texts are weighted sets of five-word shingles.  A sample of such a set is the
same for two texts with a probability equal to their weighted Jaccard
similarity; several samples in a row form a band, and texts that share a band
are compared in full.  Copies of a text are compared once, and groups of any
size are compared in tiles of bounded size that give back only the components
they find, so that neither copies nor near copies are spelled out as pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import components
from marquee.llm.joins import spread_join
from marquee.llm.storage import stored, table
from marquee.llm.words import mix, shingle_hashes, word_hashes

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 10, 3  # finds texts of similarity 0.8 with a probability of 0.999
PLACES = 1 << 18  # counters of document frequencies; shingles share them evenly
TILE = 512  # texts of a large group that are compared with as many others at a time
_ROWS = 4096  # shingles sampled at once

_FACTORS = mix(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64))[:, None] | np.uint64(1)
_GRID = np.linspace(0, 30, 300_001)
_GAMMA = np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + _GRID) * np.exp(-_GRID), _GRID).astype(np.float32)  # quantiles


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(40)).astype(np.int64) % PLACES


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many of all texts the shingles of each place occur; the table's size is fixed."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(PLACES, dtype=np.int64)
        for batch in batches:
            places = [_places(np.unique(shingle_hashes(word_hashes(text), SHINGLE_WORDS))) for text in batch["_bytes"]]
            seen += np.bincount(np.concatenate(places), minlength=PLACES)
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"_place": found, "_n": seen[found]})

    rows = texts.select("_bytes").mapInPandas(count, "_place long, _n long").groupBy("_place").agg(F.sum("_n").alias("_n"))
    counts = np.zeros(PLACES)
    for place, n in rows.collect():
        counts[place] = n
    return counts


def shingle_weights(counts: np.ndarray) -> np.ndarray:
    """The damped inverse document frequency of each place: 1 for a usual shingle, less for a frequent one."""
    usual = max(1.0, counts.sum() / PLACES)
    return (1 / np.sqrt(1 + np.log(np.maximum(1, counts / usual)) / 4)).astype(np.float32)


def _uniform(draws: np.ndarray) -> np.ndarray:
    """16-bit numbers as numbers between 0 and 1."""
    out = draws.astype(np.float32)
    out += 0.5
    out *= 1 / (1 << 16)
    return out


def samples(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Improved consistent weighted samples of one text, each as a hash of the shingle and its level."""
    best, chosen = np.full(len(_FACTORS), np.inf, np.float32), np.zeros(len(_FACTORS), np.uint64)
    for start in range(0, len(shingles), _ROWS):
        own = shingles[start:start + _ROWS]
        bits = own * _FACTORS
        bits ^= bits >> np.uint64(32)
        draws = bits.view(np.uint16).reshape(*bits.shape, 4)
        r = _GAMMA.take(draws[..., 0].astype(np.intp), mode="clip")
        beta, key, other = (_uniform(draws[..., i]) for i in (1, 2, 3))
        key *= other
        np.log(key, out=key)  # minus the sum of two exponential draws, which is of Gamma(2, 1)
        np.log(-key, out=key)
        level = np.log(weights[start:start + _ROWS]) / r
        level += beta
        np.floor(level, out=level)
        beta -= level + 1
        key += r * beta
        at = np.argmin(key, axis=1)[:, None]
        least = np.take_along_axis(key, at, axis=1)[:, 0]
        level = np.take_along_axis(level, at, axis=1)[:, 0].astype(np.int64).astype(np.uint64)
        chosen = np.where(least < best, mix(own[at[:, 0]] + mix(level)), chosen)
        best = np.minimum(best, least)
    return chosen


def _bands(text: bytes, weights: np.ndarray) -> np.ndarray:
    shingles, times = np.unique(shingle_hashes(word_hashes(text), SHINGLE_WORDS), return_counts=True)
    chosen = samples(shingles, weights[_places(shingles)] * times.astype(np.float32)).reshape(BANDS, BAND_SAMPLES)
    bands = mix(np.arange(BANDS, dtype=np.uint64))
    for i in range(BAND_SAMPLES):
        bands = mix(bands + chosen[:, i])
    return bands.view(np.int64)


def candidate_groups(texts: DataFrame, weights: Broadcast) -> DataFrame:
    """Texts (``_id``) that share a band with others, by tile of their group (``_group``, ``_a``, ``_b``).

    Bands that hold the same texts make one group.  A group of more than
    ``TILE`` texts falls into tiles, and every two tiles meet once.
    """

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"_id": batch["_id"], "_bands": [_bands(t, weights.value) for t in batch["_bytes"]]})

    signed = stored(texts.mapInPandas(sample, "_id binary, _bands array<long>"), "signatures")
    bands = signed.groupBy("_id").agg(F.first("_bands").alias("_bands")).select("_id", F.explode("_bands").alias("_band"))
    same = [F.bit_xor(F.xxhash64("_id", F.lit(seed))) for seed in (1, 2)]
    groups = bands.groupBy("_band").agg(F.count(F.lit(1)).alias("_n"), F.array(*same).alias("_group")).filter("_n > 1")
    members = bands.join(groups, "_band").select("_group", "_n", "_id").distinct()
    tiles = F.ceil(F.col("_n") / TILE).cast("int")
    own = F.pmod(F.xxhash64("_id", F.lit(3)), tiles).cast("int")
    met = members.withColumn("_own", own).withColumn("_met", F.explode(F.sequence(F.lit(0), tiles - 1)))
    return met.filter((F.col("_n") <= TILE) | (F.col("_own") != F.col("_met"))).select(
        "_group", F.least("_own", "_met").alias("_a"), F.greatest("_own", "_met").alias("_b"), "_id")


def _elements(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's shingles, every occurrence by itself, and their places."""
    shingles = np.sort(shingle_hashes(word_hashes(text), SHINGLE_WORDS))
    first = np.searchsorted(shingles, shingles)
    return mix(shingles + (np.arange(len(shingles)) - first).astype(np.uint64)), _places(shingles)


def similar_texts(texts: list[bytes], weights: np.ndarray, least: float = LEAST_SIMILARITY) -> np.ndarray:
    """For each text the number of the first one in its component of similar texts.

    Two texts are similar if their weighted Jaccard similarity, by TF-IDF
    weights or by equal ones, is at least ``least``.
    """
    sets = [_elements(t) for t in texts]
    sizes = np.array([len(e) for e, _ in sets])
    owner = np.repeat(np.arange(len(texts)), sizes)
    elements, column = np.unique(np.concatenate([e for e, _ in sets]), return_inverse=True)
    weight = weights[np.concatenate([p for _, p in sets])]
    totals = np.bincount(owner, weight, len(texts)), sizes.astype(float)
    shared = np.bincount(column, minlength=len(elements)) > 1
    kept = shared[column]
    owner, column, weight = owner[kept], (np.cumsum(shared) - 1)[column[kept]], weight[kept]
    order = np.argsort(column, kind="stable")
    owner, column, weight = owner[order], column[order], weight[order]
    common = np.zeros((2, len(texts), len(texts)), np.float32)
    for start in range(0, int(shared.sum()), _ROWS):
        a, b = np.searchsorted(column, [start, start + _ROWS])
        part = np.zeros((len(texts), _ROWS), np.float32)
        part[owner[a:b], column[a:b] - start] = np.sqrt(weight[a:b])
        common[0] += part @ part.T
        part[part > 0] = 1
        common[1] += part @ part.T
    linked = np.eye(len(texts), dtype=bool)
    for total, both in zip(totals, common):
        linked |= both >= (least - 1e-6) * (total[:, None] + total[None, :] - both)
    empty = sizes == 0
    linked[empty] = linked[:, empty] = False
    linked[np.diag_indices(len(texts))] = True
    label = np.argmax(linked, axis=1)
    while True:  # every text takes the least label among those it is linked with
        lower = np.where(linked, label[None, :], len(texts)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def duplicate_classes(docs: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Each document (``_doc``, a struct of its columns) with its text's id and its class's id.

    Documents with equal texts are of one class, and so are documents linked
    by a chain of similar texts.  A null text counts as empty.
    """
    spark = docs.sparkSession
    text = F.coalesce("_doc.text", F.lit("")).cast("binary")
    keyed = docs.select(F.struct("*").alias("_doc")).select("_doc", F.unhex(F.md5(text)).alias("_id"))
    texts = keyed.select("_id", text.alias("_bytes"))
    weights = spark.sparkContext.broadcast(shingle_weights(document_frequencies(texts)))
    candidates = stored(candidate_groups(texts, weights), "candidates")
    # A merge join at every size: there may be as many candidates as documents.
    wanted = texts.join(candidates.select("_id").distinct().hint("merge"), "_id", "left_semi").dropDuplicates(["_id"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_id", ignore_index=True)
        first = similar_texts(group["_bytes"].tolist(), weights.value, least)
        linked = first != np.arange(len(first))
        return pd.DataFrame({"_high": group["_id"][linked], "_low": group["_id"].to_numpy()[first[linked]]})

    links = candidates.join(wanted, "_id").groupBy("_group", "_a", "_b").applyInPandas(compare, "_high binary, _low binary")
    found = components(links).withColumnRenamed("_high", "_id")
    return keyed.join(found, "_id", "left").select("_doc", "_id", F.coalesce("_low", "_id").alias("_class"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the least id in its class of copies and near copies, and the size of the class."""
    classes = duplicate_classes(table(spark, tables_dir, "documents").select("doc_id", "text"))
    rows = stored(classes.select("_doc.doc_id", "_class"), "duplicate-classes")
    named = (rows.groupBy("_class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
             .filter("class_size > 1"))
    return spread_join(rows, named, ["_class"], ["doc_id"], "left").select(
        "doc_id", F.when(F.isnull("class_size"), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"))


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """One document of every class, the one with the least id, with all its columns."""
    name = F.coalesce(F.col("_doc.doc_id").cast("string"), F.lit("none"))
    classes = duplicate_classes(docs).withColumn("_name", name)
    first = F.min(F.struct(F.isnull("_doc.doc_id").alias("_none"), F.col("_doc.doc_id").alias("_doc_id"), "_name", "_id"))
    kept = stored(classes.groupBy("_class").agg(first.alias("_first")).select("_first._id", "_first._name"), "first-documents")
    return classes.join(kept, ["_id", "_name"], "left_semi").dropDuplicates(["_id", "_name"]).select("_doc.*")

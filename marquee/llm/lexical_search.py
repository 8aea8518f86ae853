"""Ranked lexical search: the best documents for every item of a query set.

Two passes over the documents, in which no text and no posting is shuffled.
The first reduces each document to its number of terms and its occurrences of
the items' terms, and counts the statistics of the whole corpus.  The second
searches block by block, term at a time, the rarest term first.  Once all
terms still to come couldn't lift a new document to the k-th best partial
score, no further accumulators are created, and only documents that have one
are updated, exactly.  A task carries its best lists from block to block, so
that later blocks stop earlier; at the end the tasks' lists are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import stored, table
from marquee.llm.words import word_hashes
from marquee.operators.ranking import top_k

BEST = 10
BLOCK_TERMS = 500_000  # terms of the items that are searched for in one pass
SHARES = 64  # in which tasks' lists of one item are merged first


@dataclass
class Items:
    """A block of items: their ids as text, the distinct terms of all, and each one's terms with their counts."""

    ids: list[str | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def item_blocks(items: DataFrame, most_terms: int = BLOCK_TERMS) -> Iterator[Items]:
    """The distinct rows of ``items`` in blocks of about ``most_terms`` terms; those without terms are left out."""
    ids, hashes, size = [], [], 0

    def block() -> Items:
        vocabulary = np.unique(np.concatenate(hashes))
        found = [np.unique(np.searchsorted(vocabulary, h), return_counts=True) for h in hashes]
        return Items(ids, vocabulary, [t for t, _ in found], [c for _, c in found])

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).filter("text is not null")
    for item_id, text in rows.distinct().toLocalIterator():
        words = word_hashes(bytes(text))
        if len(words):
            ids.append(item_id)
            hashes.append(words)
            size += len(words)
        if size >= most_terms:
            yield block()
            ids, hashes, size = [], [], 0
    if ids:
        yield block()


def occurrences(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms (``_n``), and which terms of ``vocabulary`` it holds how often.

    ``_terms`` and ``_counts`` hold places in the vocabulary and counts as
    32-bit numbers.  ``_known`` is false where the document has no id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["_text"]:
                words = word_hashes(text)
                place = np.searchsorted(known, words)
                place[place == len(known)] = 0
                held, count = np.unique(place[known[place] == words], return_counts=True)
                sizes.append(len(words))
                terms.append(held.astype(np.int32).tobytes())
                counts.append(count.astype(np.int32).tobytes())
            yield pd.DataFrame({"_id": batch["_id"], "_known": batch["_known"], "_n": sizes, "_terms": terms, "_counts": counts})

    source = docs.select(F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("_id"), F.col("doc_id").isNotNull().alias("_known"),
                         F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    return source.mapInPandas(look_up, "_id long, _known boolean, _n long, _terms binary, _counts binary")


def document_frequencies(held: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of the vocabulary's ``terms`` terms stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["_terms"]), np.int32), minlength=terms)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"_term": seen.astype(np.int32), "_docs": total[seen]})

    frequency = np.zeros(terms, dtype=np.int64)
    for term, docs in held.select("_terms").mapInPandas(count, "_term int, _docs long").groupBy("_term").agg(F.sum("_docs")).collect():
        frequency[term] = docs
    return frequency


class Postings:
    """The documents of one block by term, with what an occurrence adds for each unit of the term's weight."""

    def __init__(self, block: pd.DataFrame, terms: int, documents: int, length: int):
        # Python's integers can't overflow, however large the corpus is.
        m = np.array([25 + 75 * int(n) * documents // length for n in block["_n"]], dtype=np.int64)
        held = np.frombuffer(b"".join(block["_terms"]), np.int32)
        tf = np.frombuffer(b"".join(block["_counts"]), np.int32).astype(np.int64)
        owner = np.repeat(np.arange(len(block)), [len(t) // 4 for t in block["_terms"]])
        added = 1_000_000_000 * tf // (1000 * tf + 8 * m[owner])
        order = np.argsort(held, kind="stable")
        self.ids = block["_id"].to_numpy()
        self.owner, self.added = owner[order], added[order]
        self.starts = np.searchsorted(held[order], np.arange(terms + 1))
        self.most = np.zeros(terms, dtype=np.int64)
        filled = np.flatnonzero(np.diff(self.starts))
        if len(filled):
            self.most[filled] = np.maximum.reduceat(self.added, self.starts[filled])

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.starts[term], self.starts[term + 1])
        return self.owner[own], self.added[own]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the documents that may be among the k best, all of ``floor`` or more.

        ``terms`` come rarest first.  Documents left out score less than k
        others, or less than ``floor``.
        """
        to_come = np.cumsum((weights * self.most[terms])[::-1])[::-1]
        scores, open_ = np.zeros(len(self.ids), dtype=np.int64), None
        for term, weight, bound in zip(terms, weights, to_come):
            if bound == 0:
                break
            owner, added = self.of(term)
            if open_ is None and bound < floor:
                open_ = np.flatnonzero(scores)
            if open_ is None:
                scores[owner] += weight * added
                if len(scores) >= k:
                    floor = max(floor, int(np.partition(scores, -k)[-k]))
            elif len(open_) == 0:
                break
            elif len(owner):
                at = np.minimum(np.searchsorted(owner, open_), len(owner) - 1)
                scores[open_] += weight * added[at] * (owner[at] == open_)
        found = np.flatnonzero(scores >= max(1, floor))
        return scores[found], self.ids[found]


def search(docs: DataFrame, items: DataFrame, k: int = BEST, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: item_id, rank, doc_id, score.

    Only scores above 0 count; equal ones are ordered by ascending doc_id.
    Documents without an id count in the statistics but aren't returned,
    repeated ones are ranked one by one.  Null texts have no terms, rows that
    ``items`` repeats count once, and items without terms have no rows; an id
    with several texts gets a list for each.  Terms are compared by 64-bit
    hashes.
    """
    schema = "item_id long, rank int, doc_id long, score long"
    found = [_search_block(docs, block, k) for block in item_blocks(items, block_terms)]
    result = docs.sparkSession.createDataFrame([], schema)
    for lists in found:
        result = result.union(lists)
    return result


def _search_block(docs: DataFrame, items: Items, k: int) -> DataFrame:
    spark, terms = docs.sparkSession, len(items.vocabulary)
    held = stored(occurrences(docs, items.vocabulary), "term-occurrences")
    documents, length = held.agg(F.count_if(F.col("_n") > 0), F.coalesce(F.sum("_n"), F.lit(0))).first()
    frequency = document_frequencies(held, terms)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency], dtype=np.int64)
    queries = []
    for own, counts in zip(items.terms, items.counts):
        order = np.argsort(frequency[own], kind="stable")
        queries.append((own[order], (weight[own] * counts)[order]))
    shared = spark.sparkContext.broadcast((items.ids, queries))

    def lists(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, wanted = shared.value
        none = np.zeros(0, dtype=np.int64)
        best = [(none, none)] * len(wanted)
        for batch in batches:
            postings = Postings(batch, terms, documents, length)
            for i, (own, weights) in enumerate(wanted):
                scores, found = best[i]
                new, ids_ = postings.best(own, weights, k, int(scores[-1]) if len(scores) == k else 0)
                scores, found = np.concatenate([scores, new]), np.concatenate([found, ids_])
                order = np.lexsort((found, -scores))[:k]
                best[i] = scores[order], found[order]
        sizes = [len(scores) for scores, _ in best]
        yield pd.DataFrame({
            "_item": np.repeat(np.arange(len(best), dtype=np.int32), sizes),
            "item_id": np.repeat(np.array(ids, dtype=object), sizes),
            "_share": np.int32(TaskContext.get().partitionId() % SHARES),
            "doc_id": np.concatenate([found for _, found in best]), "score": np.concatenate([scores for scores, _ in best])})

    own_best = (held.filter("_known and length(_terms) > 0")
                .mapInPandas(lists, "_item int, item_id string, _share int, doc_id long, score long"))
    order = [F.desc("score"), F.col("doc_id")]
    merged = top_k(top_k(own_best, k, ["_item", "_share"], order), k, ["_item"], order)
    return merged.select(F.col("item_id").cast("long"), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item, to find texts that give a benchmark away."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))

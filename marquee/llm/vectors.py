"""Searches of a set of query vectors against all vectors, in tiles of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.operators.ranking import top_k

TILE_VECTORS, TILE_QUERIES = 16_384, 2_048
PAIRS = 1 << 16  # exact scores computed at once

Search = Callable[[np.ndarray, pd.DataFrame, np.ndarray, pd.DataFrame], pd.DataFrame]


def usable(vector: Column) -> Column:
    """True for a vector with components, all of them finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def stacked(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def best(k: int, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> np.ndarray:
    """Row numbers of each query's ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((vec_id, -score, query))
    query = query[order]
    nth = np.arange(len(query)) - np.searchsorted(query, query)
    return order[nth < k]


class Best:
    """Each query's ``k`` best candidates so far; ``least`` is the score to reach."""

    def __init__(self, k: int, queries: int, dtype: type):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.found = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, dtype)

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        merged = [np.concatenate(pair) for pair in zip(self.found, (query, vec_id, score))]
        kept = best(self.k, *merged)
        self.found = tuple(column[kept] for column in merged)
        count = np.bincount(self.found[0], minlength=len(self.least))
        last = np.cumsum(count) - 1
        full = count == self.k
        self.least[full] = self.found[2][last[full]]


def search_all(vectors: DataFrame, queries: DataFrame, k: int, search: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
               score_type: str) -> DataFrame:
    """Each query's ``k`` best vectors: query_id, rank, vec_id, score.

    ``vectors`` and ``queries`` have ``vec_id``, ``vector`` and what ``search``
    needs besides; ``search`` returns the best of one tile as query_id, vec_id
    and score.  Only vectors of one length are compared.  Queries that repeat
    an id count once, by their least vector; candidates count as often as they
    occur.
    """
    queries = stored(queries.groupBy("vec_id").agg(F.min(F.struct("vector", *(c for c in queries.columns if c not in (
        "vec_id", "vector")))).alias("_q")).select("vec_id", "_q.*"), "queries")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = vectors.count()
    blocks = max(1, -(-queries.count() // TILE_QUERIES))
    slots = max(-(-rows // TILE_VECTORS), min(-(-tasks // blocks), -(-rows // 1024)), 1)
    # Rows were numbered when their table was written, so that repeated ones spread evenly.
    tiles = (vectors.withColumn("_slot", F.pmod("_row", F.lit(slots)).cast("int"))
             .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    asked = (queries.withColumn("_block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1)))))
    key = ["_block", "_slot", F.size("vector")]

    def tile(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search(own, others)

    found = tiles.groupBy(*key).cogroup(asked.groupBy(*key)).applyInPandas(
        tile, f"query_id long, vec_id long, score {score_type}")
    return top_k(found, k, ["query_id"], [F.desc("score"), F.asc("vec_id")]).select("query_id", "rank", "vec_id", "score")

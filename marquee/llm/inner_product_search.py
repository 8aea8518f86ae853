"""Exact search for the highest inner products, by length and partial sums.

Vectors are taken longest first.  Once the length of the next ones times that
of a query can't reach the query's best scores, none of the rest can.  Within
a block, vectors and queries are rotated onto the singular vectors of the
tile, so that the first few components carry most of a product; the
Cauchy-Schwarz inequality bounds what the others can add.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import stored, table
from marquee.llm.vectors import PAIRS, Best, search_all, stacked, usable

HIGHEST = 10
SCALE = 1024
_ROWS = 1024
_STEPS = 4  # partial sums on the way to a whole product


def highest(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` highest inner products of one tile's whole-numbered vectors with each query."""
    length = np.linalg.norm(stacked(vectors["vector"]), axis=1)
    vectors = vectors.iloc[np.argsort(-length, kind="stable")]
    own, asked, length = stacked(vectors["vector"]), stacked(queries["vector"]), -np.sort(-length)
    ids, asked_ids = vectors["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
    asked_length = np.linalg.norm(asked, axis=1)
    turn = np.linalg.eigh(own.T @ own)[1][:, ::-1]  # singular vectors, the strongest first
    turned, asked_turned = own @ turn, asked @ turn
    steps = np.unique(np.linspace(0, own.shape[1], _STEPS + 1).astype(int))
    rest = np.stack([np.linalg.norm(turned[:, s:], axis=1) for s in steps])
    asked_rest = np.stack([np.linalg.norm(asked_turned[:, s:], axis=1) for s in steps])
    whole, asked_whole = own.astype(np.int64), asked.astype(np.int64)
    found = Best(k, len(asked), np.int64)
    for start in range(0, len(own), _ROWS):
        row = np.arange(start, min(start + _ROWS, len(own)))
        query = np.flatnonzero(length[start] * asked_length * (1 + 1e-9) + 1 >= found.least)
        if not len(query):
            break
        partial = np.zeros((len(row), len(query)))
        for n, (a, b) in enumerate(zip(steps, steps[1:]), start=1):
            partial += turned[row, a:b] @ asked_turned[query, a:b].T
            slack = 1 + 1e-9 * length[row][:, None] * asked_length[query]
            open_ = partial + rest[n][row][:, None] * asked_rest[n][query] + slack >= found.least[query]
            rows, columns = open_.any(axis=1), open_.any(axis=0)
            row, query, partial, open_ = row[rows], query[columns], partial[rows][:, columns], open_[rows][:, columns]
        open_ &= ids[row][:, None] != asked_ids[query]
        i, j = np.nonzero(open_)
        for at in range(0, len(i), PAIRS):
            r, q = row[i[at:at + PAIRS]], query[j[at:at + PAIRS]]
            found.add(q, ids[r], (whole[r] * asked_whole[q]).sum(axis=1))
    query, vec_id, score = found.found
    return pd.DataFrame({"query_id": asked_ids[query], "vec_id": vec_id, "score": score})


def highest_products(vectors: DataFrame, queries: DataFrame, k: int = HIGHEST) -> DataFrame:
    """Each query's ``k`` highest inner products with whole-numbered ``vectors``, its own id left out."""
    numbered = stored(vectors.withColumn("_row", F.monotonically_increasing_id()), "vectors")
    return search_all(numbered, queries, k, lambda own, asked: highest(own, asked, k), "long")


def highest_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others.

    Components are scaled by 1024 and rounded down to whole numbers.  Vectors
    that are null or have null or non-finite components take no part.  Scores
    are exact while they fit 64 bits.
    """
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    scaled = vectors.filter(usable(F.col("vector"))).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    return highest_products(scaled, scaled.filter("vec_id % 100 = 0"))

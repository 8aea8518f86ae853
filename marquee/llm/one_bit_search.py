"""Nearest neighbours by cosine over randomly rotated one-bit codes.

The index keeps of every vector, besides the vector, the signs of its randomly
rotated components, packed into bits, and one correction: how well the signs
align with the rotated vector.  Both give an estimate of the cosine to any
query and a bound on its error.  Only vectors whose upper bound reaches the
best lower bounds are scored exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import stored, table
from marquee.llm.vectors import PAIRS, Best, search_all, stacked, usable

NEIGHBOURS = 5
LEAST_BITS = 256  # short vectors get longer codes, which narrow the error
DEVIATIONS = 3.5  # width of the error bound
_ROWS = 2048


@functools.lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A random rotation of vectors of ``size`` components, padded with zeros to the code's length."""
    bits = max(LEAST_BITS, -(-size // 8) * 8)
    return np.linalg.qr(np.random.default_rng(size).standard_normal((bits, size)))[0]


def rotated(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors, rotated.  Components are scaled first, so that no square overflows."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)) @ rotation(vectors.shape[1]).T


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs and their alignment (the cosine between the signs and the rotated vector)."""
    turned = rotated(vectors)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / turned.shape[1] ** 0.5


def build_index(vectors: DataFrame) -> DataFrame:
    """The stored index of ``vec_id`` and ``vector``: a row, a code and an alignment for every vector."""

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                codes, align = encode(stacked(same["vector"]))
                yield same.assign(code=[c.tobytes() for c in codes], align=align)

    coded = vectors.mapInPandas(encoded, "vec_id long, vector array<double>, code binary, align double")
    return stored(coded.withColumn("_row", F.monotonically_increasing_id()), "one-bit-index")


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, summed in the same order for all rows, so that equal vectors score equally."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of one tile to each query."""
    asked, asked_ids, ids = stacked(queries["vector"]), queries["vec_id"].to_numpy(), vectors["vec_id"].to_numpy()
    turned = rotated(asked).astype(np.float32)
    bits, found = turned.shape[1], Best(k, len(asked), np.float64)
    for start in range(0, len(vectors), _ROWS):
        part = vectors.iloc[start:start + _ROWS]
        own, align = stacked(part["vector"]), part["align"].to_numpy()[:, None]
        codes = np.frombuffer(b"".join(part["code"]), np.uint8).reshape(len(part), -1)
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        estimate = (signs @ turned.T) / (bits ** 0.5 * align)
        error = DEVIATIONS * np.sqrt(np.maximum(0, 1 - align ** 2) / (bits - 1)) / align + 1e-6
        estimate[part["vec_id"].to_numpy()[:, None] == asked_ids] = -np.inf
        least = found.least
        if len(part) > k:
            least = np.maximum(least, np.partition(estimate - error, len(part) - k, axis=0)[len(part) - k])
        row, query = np.nonzero((estimate + error >= least) & (estimate > -np.inf))
        for at in range(0, len(row), PAIRS):
            i, j = row[at:at + PAIRS], query[at:at + PAIRS]
            found.add(j, ids[start + i], cosines(own[i], asked[j]))
    query, vec_id, score = found.found
    return pd.DataFrame({"query_id": asked_ids[query], "vec_id": vec_id, "score": score})


def nearest_vectors(index: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each query's ``k`` nearest vectors of the index by cosine, its own id left out."""
    return search_all(index, queries, k, lambda own, asked: nearest(own, asked, k), "double")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one.

    Vectors that are null, zero or have null or non-finite components take no part.
    """
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    index = build_index(vectors.filter(usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)))
    return nearest_vectors(index, index.filter("vec_id % 50 = 0").select("vec_id", "vector"))

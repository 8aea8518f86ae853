"""Approximate content neighbours by random-hyperplane signatures.

For catalogs too large for the exact blocked product: each unit vector gets a
signature of ``bits`` sign bits of random projections per table (cosine LSH).
Within a table, movies are sorted by their whole signature and cut into
overlapping blocks, so that every movie is compared exactly with at least
``window`` movies on each side.  How many of the true neighbours this finds is
measured on a sample, and further tables are searched until it is enough.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import rank_within_groups, top_k
from marquee.operators.similarity import _OUT, cosine_top_k, nearest, unit_vectors
from marquee.session import shared_dir

TABLES = 8  # searched before recall is measured again
BITS = 24
WINDOW = 64
LEAST_RECALL = 0.9
SAMPLE = 500
SAMPLE_K = 10


def _ranked(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, k, ["id"], [F.col("similarity").desc(), F.col("other_id").asc()])


def _sampled_neighbours(vecs: DataFrame) -> DataFrame:
    """The lowest similarity among the exact ``SAMPLE_K`` nearest of sampled movies, and their number."""
    sample = vecs.sparkSession.sparkContext.broadcast(vecs.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toPandas())
    near = vecs.mapInPandas(lambda batches: (nearest(sample.value, batch, SAMPLE_K) for batch in batches), _OUT)
    return _ranked(near, SAMPLE_K).groupBy("id").agg(F.min("similarity").alias("least"), F.count(F.lit(1)).alias("n")).checkpoint()


def _recall(found: DataFrame, sampled: DataFrame) -> float:
    """The share of the sampled movies' nearest that is found; equally near ones count alike."""
    hits = found.filter(F.col("rank") <= SAMPLE_K).join(sampled, "id").filter(F.col("similarity") >= F.col("least")).count()
    return hits / (sampled.agg(F.sum("n")).first()[0] or 1)


def _search(vecs: DataFrame, planes: np.ndarray, tables: int, bits: int, window: int, k: int) -> DataFrame:
    """The best ``k`` of the movies near each one in the order of signatures, for every table."""
    shipped = vecs.sparkSession.sparkContext.broadcast(planes)

    def sign(batches):
        weights = (1 << np.arange(bits - 1, -1, -1)).astype(np.int64)
        for pdf in batches:
            sigs = []
            for dims, vals in zip(pdf["dims"], pdf["vals"]):
                proj = np.asarray(vals) @ shipped.value[np.asarray(dims, dtype=np.int64)]
                sigs.append(((proj > 0).reshape(tables, bits) * weights).sum(axis=1).tolist())
            yield pd.DataFrame({"id": pdf["id"], "sigs": sigs})

    signed = vecs.mapInPandas(sign, "id bigint, sigs array<bigint>").select("id", F.posexplode("sigs").alias("t", "sig"))
    placed = rank_within_groups(signed, "t", [F.col("sig"), F.col("id")], "place")
    block = F.floor(F.col("place") / window)
    blocks = placed.select("id", "t", F.explode(F.array(block, block + 1)).alias("block"))
    return blocks.join(vecs, "id").groupBy("t", "block").applyInPandas(lambda rows: nearest(rows, rows, k), _OUT)


def approx_cosine_top_k(features: DataFrame, k: int = 50, tables: int = TABLES, bits: int = BITS,
                        window: int = WINDOW, seed: int = 11, least_recall: float = LEAST_RECALL) -> DataFrame:
    """Approximate k nearest movies by cosine of item features.

    ``features``: movie_id, feature, weight.  The feature space is the
    vocabulary plus genres plus quality, so the projection matrix
    (features x tables * bits) is small and shipped to the tasks.  Once the
    tables have cost as many comparisons as all pairs, those are compared.
    Columns: movie_id, rank, similar_movie_id, similarity.
    """
    spark = features.sparkSession
    shared_dir(spark)
    names = [r.feature for r in features.select("feature").distinct().orderBy("feature").collect()]
    index = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "feature string, dim bigint")
    entries = features.join(index, "feature")
    vecs = unit_vectors(entries, "movie_id", "dim", "weight").checkpoint()
    movies, sampled = vecs.count(), _sampled_neighbours(vecs)
    rng = np.random.default_rng(seed)
    found, compared = None, 0
    while found is None or _recall(found, sampled) < least_recall:
        if compared >= movies:
            found = cosine_top_k(entries, k, "movie_id", "dim", "weight")
            break
        near = _search(vecs, rng.standard_normal((len(names), tables * bits)), tables, bits, window, k)
        pairs = near if found is None else near.unionByName(found.drop("rank"))
        found = _ranked(pairs.groupBy("id", "other_id").agg(F.max("similarity").alias("similarity")), k).checkpoint()
        compared += tables * 4 * window
    return found.select(F.col("id").alias("movie_id"), F.col("rank").cast("int"),
                        F.col("other_id").alias("similar_movie_id"), "similarity")

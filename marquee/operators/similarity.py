"""Exact top-k cosine neighbours by a blocked sparse product.

Vectors are given in long form ``(id, dim, value)``, made unit vectors and
packed into blocks of a few thousand, one row per block.  The blocks are
stored once, and every block meets every other one by reading them back, so
no vector is shuffled more than twice, however many there are.  A task holds
one block of queries, takes in one block of candidates after the other and
keeps each query's best k so far; numpy multiplies dimensions that many
candidates share as a dense product and adds up the others entry by entry.  A
last top-k over the tasks' lists gives the exact answer.  No pair is ever a
row of a DataFrame, and memory depends on the size of a block alone.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.ranking import top_k
from marquee.session import shared_dir

DEFAULT_BLOCK_SIZE = 8192
# Entries of a block on average, if its vectors are long.
BLOCK_ENTRIES = 1 << 20
# Vectors longer than this are scored by a join on the dimension instead of in blocks.
MAX_VECTOR_ENTRIES = 50_000
# Products of a few queries with a block of candidates that are held at once.
_CELLS = 1 << 17
# Products of single entries that are added up at once.
_PRODUCTS = 1 << 22
# Dimensions that this share of a block's candidates have are multiplied as a dense matrix.
_DENSE_SHARE = 0.1
# Bytes of candidates that a task reads before its lists are complete.
_CANDIDATE_BYTES = 128 << 20
# Lists of a vector that are merged in the end, if there are vectors enough to keep all tasks busy.
_MOST_LISTS = 4
# Similarities are rounded at this many places before ranking, so values that
# differ only by floating-point summation order tie and fall to the id order.
RANK_DECIMALS = 10

_OUT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("other_id", T.LongType()),
    T.StructField("similarity", T.DoubleType()),
])
# ids of a block's vectors; of every entry, in the order of dimensions, its vector's place, dimension and value.
_BLOCK = "block int, ids array<bigint>, places array<int>, dims array<bigint>, vals array<double>"


def packed(vectors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors (id, dims, vals) as one block: ids, places, dims and vals."""
    places = np.repeat(np.arange(len(vectors), dtype=np.int32), vectors["dims"].map(len).to_numpy(dtype=np.int64))
    dims, vals = (np.concatenate([np.asarray(v, dtype=kind) for v in vectors[name]] or [np.empty(0, kind)])
                  for name, kind in (("dims", np.int64), ("vals", np.float64)))
    order = np.argsort(dims, kind="stable")
    return vectors["id"].to_numpy(dtype=np.int64), places[order], dims[order], vals[order]


class Nearest:
    """The k most similar candidates so far of each vector in a block of queries."""

    def __init__(self, ids, places, dims, vals, k: int, min_similarity: float = 0.0, exclude_self: bool = True):
        self.ids, self.k, self.min_similarity, self.exclude_self = ids, k, min_similarity, exclude_self
        order = np.argsort(places, kind="stable")
        self.places, self.vals = places[order].astype(np.int64), vals[order]
        self.known, dim = np.unique(dims, return_inverse=True)
        self.dim = dim[order]
        self.similarity = np.full((len(ids), k), -np.inf)
        self.other = np.zeros((len(ids), k), dtype=np.int64)

    def offer(self, ids, places, dims, vals) -> None:
        """Compare every query with a block of candidates."""
        if not len(ids) or not len(dims):
            return
        first = np.flatnonzero(np.r_[True, dims[1:] != dims[:-1]])
        held, theirs = np.diff(np.r_[first, len(dims)]), dims[first]
        at = np.minimum(np.searchsorted(theirs, self.known), len(theirs) - 1)
        shared = theirs[at] == self.known
        # Dimensions that many candidates have become columns of a dense matrix.
        often = held >= max(2, _DENSE_SHARE * len(ids))
        column = np.cumsum(often) - 1
        dense = np.zeros((often.sum(), len(ids)))
        entry_often = np.repeat(often, held)
        dense[np.repeat(column, held)[entry_often], places[entry_often]] = vals[entry_often]
        step = max(1, _CELLS // len(ids))
        bounds = np.searchsorted(self.places, np.arange(0, len(self.ids) + step, step))
        found = []
        for n, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
            top = n * step
            own = np.flatnonzero(shared[self.dim[lo:hi]]) + lo
            if not len(own) and self.min_similarity >= 0:
                continue
            row, dim, val = self.places[own] - top, at[self.dim[own]], self.vals[own]
            rows = min(step, len(self.ids) - top)
            scores, touched = self._scores(rows, row, dim, val, often, column, dense, first, held, places, vals)
            found.append(self._promising(scores, touched, top, ids))
        self._merge(found)

    def _scores(self, rows, row, dim, val, often, column, dense, first, held, places, vals):
        """Dot products of ``rows`` queries, given by their entries, with all candidates.

        Also the cells that can be other than zero (with repeats), or None if those are many.
        """
        size = dense.shape[1]
        hot = often[dim]
        scores, touched = None, []
        if hot.any():
            queries = np.zeros((rows, len(dense)))
            queries[row[hot], column[dim[hot]]] = val[hot]
            scores = queries @ dense
            row, dim, val = row[~hot], dim[~hot], val[~hot]
        length = held[dim]
        ends = np.cumsum(length)
        cuts = np.searchsorted(ends, np.arange(0, (ends[-1] if len(ends) else 0) + _PRODUCTS, _PRODUCTS))
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            count = length[lo:hi]
            before = np.cumsum(count) - count
            entry = np.arange(count.sum()) + np.repeat(first[dim[lo:hi]] - before, count)
            cell = np.repeat(row[lo:hi] * size, count) + places[entry]
            part = np.bincount(cell, np.repeat(val[lo:hi], count) * vals[entry], rows * size).reshape(rows, size)
            scores = part if scores is None else scores + part
            touched.append(cell)
        few = not hot.any() and (ends[-1] if len(ends) else 0) * 8 < rows * size
        return (np.zeros((rows, size)) if scores is None else scores), (np.concatenate(touched) if few else None)

    def _promising(self, scores: np.ndarray, touched: np.ndarray | None, top: int, ids: np.ndarray):
        """Products that may belong to the best k: row, candidate and rounded similarity."""
        slack = 10.0 ** (1 - RANK_DECIMALS)
        floor = np.maximum(self.similarity[top:top + len(scores), -1] - slack, self.min_similarity)
        if touched is not None and self.min_similarity >= 0:
            cells = np.unique(touched[scores.ravel()[touched] > floor[touched // scores.shape[1]]])
        else:
            near = scores > floor[:, None]
            best = self.k + 1  # one more, as a query may meet itself
            if scores.shape[1] > best and np.count_nonzero(near) > 8 * best * len(scores):
                near &= scores >= np.partition(scores, -best, axis=1)[:, -best, None] - slack
            cells = np.flatnonzero(near)
        row, other = np.divmod(cells, scores.shape[1])
        return row + top, ids[other], np.round(scores[row, other], RANK_DECIMALS)

    def _merge(self, found: list) -> None:
        if not found:
            return
        row, other, similarity = (np.concatenate(part) for part in zip(*found))
        keep = similarity > self.min_similarity
        if self.exclude_self:
            keep &= self.ids[row] != other
        row, other, similarity = row[keep], other[keep], similarity[keep]
        if not len(row):
            return
        # One plain sort finds each query's k-th best; only what reaches it needs an order with ids.
        # Similarities lie within [-1, 1], so queries stay apart.
        count = np.bincount(row, minlength=len(self.ids))
        best_first = np.sort(3.0 * row - similarity)
        last = np.cumsum(count) - count + np.minimum(count, self.k) - 1
        least = 3.0 * np.arange(len(count)) - best_first[np.maximum(last, 0)]
        keep = similarity >= least[row] - 10.0 ** (1 - RANK_DECIMALS)
        changed = np.flatnonzero(count)
        row = np.concatenate([row[keep], np.repeat(changed, self.k)])
        other = np.concatenate([other[keep], self.other[changed].ravel()])
        similarity = np.concatenate([similarity[keep], self.similarity[changed].ravel()])
        order = np.lexsort((other, -similarity, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        best = rank < self.k
        self.other[row[best], rank[best]] = other[order][best]
        self.similarity[row[best], rank[best]] = similarity[order][best]

    def pairs(self) -> pd.DataFrame:
        row, rank = np.nonzero(np.isfinite(self.similarity))
        return pd.DataFrame({"id": self.ids[row], "other_id": self.other[row, rank], "similarity": self.similarity[row, rank]})


def nearest(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k most similar candidates of each query; both are vectors (id, dims, vals)."""
    search = Nearest(*packed(queries), k)
    search.offer(*packed(candidates))
    return search.pairs()


def unit_vectors(entries: DataFrame, id_col: str, dim_col: str, value_col: str) -> DataFrame:
    """(id, dims array<bigint>, vals array<double>) with vals scaled to unit length.

    ``dim_col`` must be integral.  Vectors of zero length are dropped.
    """
    nonzero = entries.filter(F.col(value_col) != 0)
    vec = nonzero.groupBy(id_col).agg(
        F.collect_list(F.struct(F.col(dim_col).cast("long").alias("d"),
                                F.col(value_col).cast("double").alias("v"))).alias("e"),
        F.sqrt(F.sum(F.col(value_col) * F.col(value_col))).alias("norm"))
    return vec.filter(F.col("norm") > 0).select(
        F.col(id_col).cast("long").alias("id"), F.col("e.d").alias("dims"),
        F.transform("e.v", lambda v: v / F.col("norm")).alias("vals"))


def _heavy_similarities(vecs: DataFrame, heavy: DataFrame, min_similarity: float,
                        exclude_self: bool) -> DataFrame:
    """Exact similarities of the few very long vectors with every vector.

    The heavy vectors' entries are joined with all entries on the dimension
    (at most all entries per heavy vector, a skewed dimension split by
    adaptive execution) and summed per partner.  Each heavy vector yields its
    own list and is offered as a candidate to the light vectors it meets.
    """
    entries = vecs.select("id", F.explode(F.arrays_zip("dims", "vals")).alias("e")).select(
        "id", F.col("e.dims").alias("d"), F.col("e.vals").alias("v"))
    hot = entries.join(heavy, "id", "left_semi").select(F.col("id").alias("hid"), "d",
                                                        F.col("v").alias("hv"))
    dots = hot.join(entries, "d").groupBy("hid", "id").agg(F.sum(F.col("hv") * F.col("v")).alias("s"))
    if exclude_self:
        dots = dots.filter(F.col("hid") != F.col("id"))
    dots = dots.select("hid", "id", F.bround("s", RANK_DECIMALS).alias("similarity")).filter(
        F.col("similarity") > min_similarity)
    own = dots.select(F.col("hid").alias("id"), F.col("id").alias("other_id"), "similarity")
    offered = dots.join(heavy.withColumnRenamed("id", "hid2"), dots["id"] == F.col("hid2"), "left_anti").select(
        "id", F.col("hid").alias("other_id"), "similarity")
    return own.unionByName(offered)


def _packed_blocks(vecs: DataFrame, blocks: int, partitions: int) -> DataFrame:
    """``vecs`` in ``blocks`` rows, stored and dealt evenly over ``partitions``."""
    def pack(key, pdf):
        return pd.DataFrame([(key[0], *packed(pdf))], columns=["block", "ids", "places", "dims", "vals"])

    shared_dir(vecs.sparkSession)
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    rows = vecs.select(block, "id", "dims", "vals").groupBy("block").applyInPandas(pack, _BLOCK)
    return rows.repartitionById(partitions, F.col("block") % partitions).checkpoint()


def _stretches(entries: int, partitions: int, slots: int) -> int:
    """Parts of the candidates that tasks read on their own.

    Each gives every vector another list to shuffle, so their number must not grow with the input.
    """
    wanted = min(_MOST_LISTS, math.ceil(20 * entries / _CANDIDATE_BYTES))
    return min(partitions, max(wanted, math.ceil(2 * slots / partitions)))


def _block_neighbours(vecs: DataFrame, count: int, entries: int, k: int, min_similarity: float, block_size: int,
                      exclude_self: bool) -> DataFrame:
    """Lists of each vector's k most similar others, one per stretch of candidates."""
    blocks = max(1, math.ceil(count / block_size), math.ceil(entries / BLOCK_ENTRIES))
    slots = vecs.sparkSession.sparkContext.defaultParallelism
    partitions = min(blocks, 4 * slots)
    stretches = _stretches(entries, partitions, slots)
    queries = _packed_blocks(vecs, blocks, partitions)
    candidates = queries.coalesce(stretches).toDF("c_block", "c_ids", "c_places", "c_dims", "c_vals")

    def search(batches):
        block, best = None, None
        for pdf in batches:
            for own, ids, places, dims, vals, _, *candidate in pdf.itertuples(index=False, name=None):
                if own != block:
                    if best is not None:
                        yield best.pairs()
                    block, best = own, Nearest(ids, places, dims, vals, k, min_similarity, exclude_self)
                best.offer(*candidate)
        if best is not None:
            yield best.pairs()

    # Each task reads its candidates from storage; a shuffle would copy them for every block.
    return queries.hint("shuffle_replicate_nl").crossJoin(candidates).mapInPandas(search, _OUT)


def cosine_top_k(entries: DataFrame, k: int, id_col: str = "id", dim_col: str = "dim",
                 value_col: str = "value", min_similarity: float = 0.0,
                 block_size: int = DEFAULT_BLOCK_SIZE, exclude_self: bool = True,
                 max_vector_entries: int = MAX_VECTOR_ENTRIES) -> DataFrame:
    """For every vector, its k most cosine-similar other vectors with similarity
    above ``min_similarity``; ties by the other id.  Columns: id, rank,
    other_id, similarity.

    Vectors with more than ``max_vector_entries`` entries (a user holding a
    large share of all ratings) are not put into blocks; their
    similarities come from a join on the dimension instead, and both parts
    meet in the final top-k, so the result stays exact.
    """
    vecs = unit_vectors(entries, id_col, dim_col, value_col).withColumn("nnz", F.size("dims"))
    is_heavy = F.col("nnz") > max_vector_entries
    n_heavy, n, size = vecs.agg(F.count_if(is_heavy), F.count_if(~is_heavy), F.sum(F.when(~is_heavy, F.col("nnz")))).first()
    partial = _block_neighbours(vecs.filter(~is_heavy).drop("nnz"), n, size or 0, k, min_similarity, block_size, exclude_self)
    if n_heavy:
        partial = partial.unionByName(_heavy_similarities(vecs.drop("nnz"), vecs.filter(is_heavy).select("id"), min_similarity,
                                                          exclude_self))
    return top_k(partial, k, ["id"], [F.col("similarity").desc(), F.col("other_id").asc()])


def hashed_dims(entries: DataFrame, key_col: str, dim_col: str = "dim") -> DataFrame:
    """Adds an integer dimension for a string key (64-bit hash of the key).

    Distinct keys must get distinct dimensions; this is checked with one
    aggregate, so a collision fails loudly instead of merging two features.
    """
    out = entries.withColumn(dim_col, F.xxhash64(key_col))
    check = out.select(key_col, dim_col).distinct().agg(
        F.count_distinct(key_col).alias("keys"), F.count_distinct(dim_col).alias("dims")).first()
    if check is not None and check["keys"] != check["dims"]:
        raise ValueError("feature hash collision")
    return out

"""Truncated SVD of the centred rating matrix, and ALS as a low-rank rating model."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.collaborative import MIN_USER_RATINGS, active_raters
from marquee.operators.ranking import dense_index

N_FACTORS = 50
# Factors carried along besides those asked for; they speed up convergence.
SPARE_FACTORS = 10
# Blocks of directions kept before the search restarts from the best ones.
MOST_BLOCKS = 12
# Residual, relative to the largest squared singular value, at which a factor counts as found.
TOLERANCE = 1e-5
MOST_PASSES = 200
# Bytes of a product that tasks return in one job, and jobs that a product may take before its tasks share more work.
RESULT_BYTES = 400 << 20
_MOST_JOBS = 6
# Entries of the matrix whose products with directions are held at once.
_ENTRIES = 1 << 11
# Columns of V sent to the tasks at once: 80 MB with 50 factors.
SLAB_COLUMNS = 200_000
# Users scored together in one matrix product inside a scoring task.
_SCORE_ROWS = 256
# Movies that they meet at once: few at first, as most users need no more.
_FIRST_MOVIES, _MOST_MOVIES = 1 << 10, 1 << 14
MIN_RATING = 1.0
MAX_RATING = 5.0


@dataclass
class SvdModel:
    """Top-k factorization R ~ U S V^T of the centred matrix.

    ``columns``: movie_id, col (dense column index).  ``rows``: user_id,
    user_mean, cols array<int>, centered array<double> (the user's sparse row).
    ``singular_values``: factor, singular_value.  ``movie_factors``: movie_id,
    factors array<double> (rows of V).
    """
    columns: DataFrame
    rows: DataFrame
    singular_values: DataFrame
    movie_factors: DataFrame
    k: int


def centred_rows(clean: DataFrame, min_ratings: int = MIN_USER_RATINGS) -> tuple[DataFrame, DataFrame]:
    """The centred matrix as sparse rows, and its dense column index.

    Columns are the movies rated by the kept users, numbered in movie_id
    order by a distributed dense index, never on the driver.
    """
    # Used three times below; kept for the duration of the job.
    kept = active_raters(clean, min_ratings).persist()
    columns = dense_index(kept, "movie_id", "col").persist()
    return sparse_rows(kept, columns), columns


def sparse_rows(ratings: DataFrame, columns: DataFrame) -> DataFrame:
    """Each user's ratings minus their mean as a sparse row over ``columns``."""
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("user_mean"))
    entries = ratings.join(columns, "movie_id").join(means, "user_id").select(
        "user_id", "user_mean", "col", (F.col("rating") - F.col("user_mean")).alias("c"))
    return entries.groupBy("user_id", "user_mean").agg(
        F.sort_array(F.collect_list(F.struct("col", "c"))).alias("e")).select(
        "user_id", "user_mean", F.col("e.col").alias("cols"), F.col("e.c").alias("centered"))


def svd_factorize(clean: DataFrame, n_factors: int = N_FACTORS,
                  min_ratings: int = MIN_USER_RATINGS) -> SvdModel:
    """Truncated SVD with k = min(n_factors, rows - 1, columns - 1).

    A block Lanczos search: each pass over the sparse rows multiplies a block
    of directions by R^T R in the tasks, and the driver keeps directions and
    products (columns x a few hundred numbers) and solves the small problem
    among them.  The same search serves every size; with few columns it soon
    spans them all and is exact.
    """
    spark = clean.sparkSession
    rows, columns = centred_rows(clean, min_ratings)
    rows = rows.persist()
    n_rows = rows.count()
    n_cols = columns.count()
    k = max(0, min(n_factors, n_rows - 1, n_cols - 1))
    if k == 0:
        return SvdModel(columns, rows, spark.createDataFrame([], "factor int, singular_value double"),
                        spark.createDataFrame([], "movie_id bigint, factors array<double>"), 0)
    packed = packed_rows(rows).persist()
    squares, v = leading_vectors(lambda block: gram_product(packed, block), n_cols, k)
    packed.unpersist()
    sv = spark.createDataFrame([(i + 1, float(x)) for i, x in enumerate(np.sqrt(np.clip(squares, 0.0, None)))],
                               "factor int, singular_value double")
    vdf = spark.createDataFrame(((i, row.tolist()) for i, row in enumerate(v)), "col int, factors array<double>")
    movie_factors = columns.join(vdf, "col").select("movie_id", "factors")
    return SvdModel(columns, rows, sv, movie_factors, k)


def _orthonormal(vectors: np.ndarray) -> np.ndarray:
    """An orthonormal base of what the columns span, largest direction first; directions that are only rounding are dropped."""
    base, triangle = np.linalg.qr(vectors)
    turn, scale, _ = np.linalg.svd(triangle)
    return base @ turn[:, scale > 1e-12 * max(scale[0], 1e-300)]


def leading_vectors(product, size: int, k: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and their vectors of a symmetric matrix known by its ``product`` with a block."""
    width = min(size, k + SPARE_FACTORS)
    block = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, width)))[0]
    # Directions and their products stand in columns that are filled from the left; ``small`` is basis^T @ images.
    room = min(size, max(MOST_BLOCKS, 2) * width)
    basis, images, small = np.empty((size, room), order="F"), np.empty((size, room), order="F"), np.zeros((room, room))
    held = 0
    for _ in range(MOST_PASSES):
        new = slice(held, held + block.shape[1])
        basis[:, new], images[:, new] = block, product(block)
        held = new.stop
        small[:held, new] = basis[:, :held].T @ images[:, new]
        small[new, :held] = small[:held, new].T
        values, turn = np.linalg.eigh((small[:held, :held] + small[:held, :held].T) / 2)
        order = np.argsort(values)[::-1][:width]
        values, turn = values[order], turn[:, order]
        vectors, turned = basis[:, :held] @ turn, images[:, :held] @ turn
        rest = turned - vectors * values
        if held == size or np.linalg.norm(rest[:, :k], axis=0).max() <= TOLERANCE * max(values[0], 1e-300):
            return values[:k], vectors[:, :k]
        if held + width > max(MOST_BLOCKS * width, 2 * width):
            held = vectors.shape[1]
            basis[:, :held], images[:, :held], small[:held, :held] = vectors, turned, np.diag(values)
        for _ in range(2):  # once more for what rounding leaves
            rest -= basis[:, :held] @ (basis[:, :held].T @ rest)
            rest = _orthonormal(rest)
        block = rest[:, :size - held]
        if not block.shape[1]:
            return values[:k], vectors[:, :k]
    raise RuntimeError(f"singular values did not settle in {MOST_PASSES} passes")


def packed_rows(rows: DataFrame) -> DataFrame:
    """Sparse rows (cols, centered) with those of many users in one: ``lengths`` has each user's number of entries."""
    def pack(batches):
        for pdf in batches:
            if len(pdf):
                yield pd.DataFrame({"lengths": [pdf["cols"].map(len).to_numpy(dtype=np.int32)],
                                    "cols": [np.concatenate(pdf["cols"].to_numpy())],
                                    "centered": [np.concatenate(pdf["centered"].to_numpy())]})

    return rows.select("cols", "centered").mapInPandas(pack, "lengths array<int>, cols array<int>, centered array<double>")


def _add_products(total: np.ndarray, at: np.ndarray, weights: np.ndarray, vectors: np.ndarray, of: np.ndarray) -> None:
    """total[at] += weights * vectors[of], where ``at`` ascends."""
    for lo in range(0, len(at), _ENTRIES):
        part = slice(lo, lo + _ENTRIES)
        rows = at[part]
        first = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        total[rows[first]] += np.add.reduceat(weights[part, None] * vectors[of[part]], first)


def gram_product(packed: DataFrame, block: np.ndarray, most_bytes: int = RESULT_BYTES) -> np.ndarray:
    """R^T (R block) over :func:`packed_rows`.

    Each task reads a stretch of the rows and makes the product for a part of
    the columns.  There are few stretches, so the driver adds up few copies of
    the product and nothing is shuffled; a wide block goes through in several
    jobs, each of which returns ``most_bytes`` at most.
    """
    sc = packed.sparkSession.sparkContext
    size, width = block.shape
    stretches = max(1, min(math.isqrt(sc.defaultParallelism), _MOST_JOBS * most_bytes // max(1, block.nbytes)))
    parts = min(size, math.ceil(sc.defaultParallelism / stretches))
    bounds = np.linspace(0, size, parts + 1).astype(int)
    step = max(1, most_bytes // (8 * size * stretches))
    rows = packed.coalesce(stretches).hint("shuffle_replicate_nl").crossJoin(
        packed.sparkSession.range(0, parts, 1, parts).withColumnRenamed("id", "part"))
    out = np.zeros(block.shape)
    for left in range(0, width, step):
        shared = sc.broadcast(np.ascontiguousarray(block[:, left:left + step]))

        def multiply(batches):
            directions, own = shared.value, {}
            for pdf in batches:
                for lengths, cols, vals, part in pdf.itertuples(index=False, name=None):
                    images = np.zeros((len(lengths), directions.shape[1]))
                    user = np.repeat(np.arange(len(lengths)), lengths)
                    _add_products(images, user, vals, directions, cols)
                    first, last = bounds[part], bounds[part + 1]
                    mine = np.flatnonzero((cols >= first) & (cols < last))
                    mine = mine[np.argsort(cols[mine], kind="stable")]
                    total = own.setdefault(part, np.zeros((last - first, directions.shape[1])))
                    _add_products(total, cols[mine] - first, vals[mine], images, user[mine])
            for part, total in own.items():
                yield pd.DataFrame({"part": [part], "total": [total.tobytes()]})

        for part, total in rows.mapInPandas(multiply, "part int, total binary").collect():
            out[bounds[part]:bounds[part + 1], left:left + step] += np.frombuffer(total).reshape(bounds[part + 1] - bounds[part], -1)
        shared.destroy()
    return out


@dataclass
class Slab:
    """Rows of V for a stretch of columns, small enough to be sent to every task."""
    first: int
    v: np.ndarray
    movie_ids: np.ndarray
    wanted: np.ndarray  # false for movies that may not be recommended

    def own(self, cols: np.ndarray) -> np.ndarray:
        """Which of a user's columns lie in this slab."""
        return (cols >= self.first) & (cols < self.first + len(self.v))


class SlabSearch:
    """The best k movies of users, whose best so far are known, once a slab is added.

    A prediction is at most the user's mean plus the length of the user's
    factors times that of the movie's.  Movies come longest first, so a user is
    done as soon as no later one can reach their k-th best; the result is exact.
    """

    def __init__(self, slab: Slab, k: int, places: int | None = None):
        # More than rounding adds to a prediction.
        self.slack = 1e-9 + (0 if places is None else 10.0 ** -places)
        length = np.linalg.norm(slab.v, axis=1)
        order = np.argsort(-length, kind="stable")
        self.slab, self.k, self.places = slab, k, places
        self.v, self.length, self.movie_ids, self.barred = slab.v[order], length[order], slab.movie_ids[order], ~slab.wanted[order]
        self.at = np.empty(len(order), dtype=np.int64)
        self.at[order] = np.arange(len(order))

    def best(self, means: np.ndarray, factors: np.ndarray, cols, known, known_scores) -> tuple[list, list]:
        """Movies and predictions of each user, best first; ``cols`` are the columns that the user has rated."""
        movies, scores = list(known), list(known_scores)
        rated = [self.at[c[self.slab.own(c)] - self.slab.first] for c in cols]
        least = np.array([s[-1] if len(s) == self.k else -math.inf for s in scores])
        own_length = np.linalg.norm(factors, axis=1)
        lo, step = 0, _FIRST_MOVIES
        while lo < len(self.v):
            part = slice(lo, lo + step)
            reach = np.clip(means + own_length * self.length[lo], MIN_RATING, MAX_RATING)
            users = np.flatnonzero(reach + self.slack >= least)
            if not len(users):
                break
            found = np.clip(means[users, None] + factors[users] @ self.v[part].T, MIN_RATING, MAX_RATING)
            if self.places is not None:
                found = np.round(found, self.places)
            found[:, self.barred[part]] = -math.inf
            for user, row in zip(users, found):
                seen = rated[user] - lo
                row[seen[(seen >= 0) & (seen < len(row))]] = -math.inf
                near = np.flatnonzero((row >= least[user]) & (row > -math.inf))
                if not len(near):
                    continue
                ids, values = np.concatenate([movies[user], self.movie_ids[part][near]]), np.concatenate([scores[user], row[near]])
                if len(values) > self.k:  # only the best and their ties need an order
                    high = values >= np.partition(values, -self.k)[-self.k]
                    ids, values = ids[high], values[high]
                order = np.lexsort((ids, -values))[:self.k]
                movies[user], scores[user] = ids[order], values[order]
                if len(order) == self.k:
                    least[user] = values[order[-1]]
            lo, step = lo + step, min(2 * step, _MOST_MOVIES)
        return movies, scores


def slabs(model: SvdModel, candidates: DataFrame | None = None, size: int = SLAB_COLUMNS) -> list[Broadcast]:
    """V in slabs of ``size`` columns, one after the other through the driver."""
    rows = model.columns.join(model.movie_factors, "movie_id")
    if candidates is None:
        rows = rows.withColumn("wanted", F.lit(True))
    else:
        known = candidates.select("movie_id").distinct().withColumn("wanted", F.lit(True))
        rows = rows.join(known, "movie_id", "left").fillna(False, "wanted")
    rows = rows.select("col", "movie_id", "factors", "wanted").persist()
    last = rows.agg(F.max("col")).first()[0]
    shared = []
    for first in range(0, (-1 if last is None else last) + 1, size):
        part = rows.filter((F.col("col") >= first) & (F.col("col") < first + size)).orderBy("col").toPandas()
        slab = Slab(first, np.stack(part["factors"]), part["movie_id"].to_numpy(), part["wanted"].to_numpy())
        shared.append(rows.sparkSession.sparkContext.broadcast(slab))
    rows.unpersist()
    return shared


def _projected(rows: DataFrame, parts: list[Broadcast], k: int) -> DataFrame:
    """Sparse rows with ``factors``, their product with V (k doubles), summed slab by slab within each task."""
    schema = "user_id long, user_mean double, cols array<int>, centered array<double>, factors array<double>"

    def with_slab(part: Broadcast):
        def add(batches):
            slab = part.value
            for pdf in batches:
                out = []
                for cols, vals, before in zip(pdf["cols"], pdf["centered"], pdf["factors"]):
                    own = slab.own(cols)
                    out.append(before + vals[own] @ slab.v[cols[own] - slab.first])
                yield pdf.assign(factors=out)
        return add

    found = rows.select("user_id", "user_mean", "cols", "centered",
                        F.array_repeat(F.lit(0.0), k).alias("factors"))
    for part in parts:
        found = found.mapInPandas(with_slab(part), schema)
    return found


def svd_recommendations(model: SvdModel, candidates: DataFrame, k: int = 10, places: int | None = None,
                        slab_columns: int = SLAB_COLUMNS) -> DataFrame:
    """Top k unseen candidate movies per user by user mean + (R V V^T)[u, m], clipped to [1, 5].

    ``candidates`` (movie_id) restricts the columns that may be recommended,
    e.g. to the current catalog.  With ``places`` predictions are rounded
    before they are ordered; ties go to the lower movie_id.

    V comes to the tasks in slabs of a fixed number of columns.  A batch of
    users passes all slabs in turn and keeps only each user's best k so far
    (see :class:`SlabSearch`), so neither the users x movies matrix nor the
    whole of V is ever held.
    """
    parts = slabs(model, candidates, slab_columns)
    schema = ("user_id long, user_mean double, cols array<int>, factors array<double>, "
              "movie_ids array<long>, predictions array<double>")

    def with_slab(part: Broadcast):
        def score(batches):
            search = SlabSearch(part.value, k, places)
            for pdf in (whole.iloc[lo:lo + _SCORE_ROWS] for whole in batches for lo in range(0, len(whole), _SCORE_ROWS)):
                ids, best = search.best(pdf["user_mean"].to_numpy(), np.stack(pdf["factors"]), pdf["cols"], pdf["movie_ids"],
                                        pdf["predictions"])
                yield pdf.assign(movie_ids=ids, predictions=best)
        return score

    found = _projected(model.rows, parts, model.k).select(
        "user_id", "user_mean", "cols", "factors", F.array().cast("array<long>").alias("movie_ids"),
        F.array().cast("array<double>").alias("predictions"))
    for part in parts:
        found = found.mapInPandas(with_slab(part), schema)
    return found.select("user_id", F.posexplode(F.arrays_zip("movie_ids", "predictions")).alias("_at", "_best")).select(
        "user_id", (F.col("_at") + 1).alias("rank"), F.col("_best.movie_ids").alias("movie_id"),
        F.col("_best.predictions").alias("predicted_rating"))


def save_svd(model: SvdModel, path: str) -> None:
    """Persist the factorization as model tables under ``path``."""
    model.singular_values.write.mode("errorifexists").parquet(f"{path}/singular_values")
    model.movie_factors.write.mode("errorifexists").parquet(f"{path}/movie_factors")
    _projected(model.rows, slabs(model), model.k).select("user_id", "user_mean", "factors").write.mode(
        "errorifexists").parquet(f"{path}/user_factors")
    model.columns.write.mode("errorifexists").parquet(f"{path}/columns")


def load_svd(spark: SparkSession, path: str, ratings: DataFrame) -> SvdModel:
    """A saved factorization for the users of ``ratings``, which may be others or newer than those it was fitted on."""
    columns = spark.read.parquet(f"{path}/columns")
    values = spark.read.parquet(f"{path}/singular_values")
    return SvdModel(columns, sparse_rows(ratings, columns), values, spark.read.parquet(f"{path}/movie_factors"), values.count())


def recommend_from_saved(spark: SparkSession, path: str, ratings: DataFrame, candidates: DataFrame, k: int = 10,
                         min_ratings: int = MIN_USER_RATINGS) -> DataFrame:
    """Top k per user by a saved factorization and the users' ratings of today.

    A user's history are their ratings of movies that the model knows; with
    fewer than ``min_ratings`` of them a user has no rows.
    """
    known = ratings.join(spark.read.parquet(f"{path}/columns"), "movie_id", "left_semi")
    return svd_recommendations(load_svd(spark, path, active_raters(known, min_ratings)), candidates, k, places=6)


@dataclass
class AlsModel:
    """ALS on the ratings minus each user's mean.

    ``users`` (user_id, user, user_mean) and ``movies`` (movie_id, movie) number
    the ids, as the solver takes 32-bit ones only.
    """
    solver: ALSModel
    users: DataFrame
    movies: DataFrame

    def numbered(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.users, "user_id").join(self.movies, "movie_id")

    def predict(self, rows: DataFrame) -> DataFrame:
        """Predictions clipped to [1, 5] for the (user_id, movie_id) rows whose user and movie the model knows."""
        value = F.col("user_mean") + F.col("prediction")
        return self.solver.transform(self.numbered(rows)).withColumn(
            "prediction", F.least(F.greatest(value, F.lit(MIN_RATING)), F.lit(MAX_RATING))).drop("user", "movie", "user_mean")

    def save(self, path: str) -> None:
        """Write both sides' factors under the original ids."""
        users = self.solver.userFactors.withColumnRenamed("id", "user").join(self.users, "user")
        users.select("user_id", "user_mean", "features").write.mode("errorifexists").parquet(f"{path}/user_factors")
        movies = self.solver.itemFactors.withColumnRenamed("id", "movie").join(self.movies, "movie")
        movies.select("movie_id", "features").write.mode("errorifexists").parquet(f"{path}/movie_factors")


def fit_als(train: DataFrame, rank: int = N_FACTORS, reg_params=(0.05, 0.2, 1.0, 5.0),
            max_iter: int = 10, seed: int = 7) -> AlsModel:
    """ALS on mean-centred ratings, regularisation chosen on a held-out slice of train.

    Predictions are user mean + ALS residual; a strongly regularised fit
    shrinks to the user mean, so the chosen model does at least as well as
    that baseline on the validation slice.
    """
    users = train.groupBy("user_id").agg(F.avg("rating").alias("user_mean")).join(dense_index(train, "user_id", "user"), "user_id")
    model = AlsModel(None, users, dense_index(train, "movie_id", "movie"))
    centred = model.numbered(train).withColumn("residual", F.col("rating") - F.col("user_mean")).persist()
    slice_ = F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(5))
    fit_part, check = centred.filter(slice_ != 0), centred.filter(slice_ == 0)

    def als(reg):
        # A checkpoint in every iteration lets the solver delete the factors that it has shuffled before.
        return ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user", itemCol="movie",
                   ratingCol="residual", coldStartStrategy="drop", seed=seed, checkpointInterval=1)

    best, best_err = None, None
    for reg in reg_params:
        errors = als(reg).fit(fit_part).transform(check).agg(
            F.avg((F.col("prediction") - F.col("residual")) ** 2).alias("own"), F.avg(F.col("residual") ** 2).alias("mean")).first()
        if errors["own"] is None or errors["own"] > errors["mean"]:
            continue
        if best_err is None or errors["own"] < best_err:
            best, best_err = reg, errors["own"]
    model.solver = als(best if best is not None else max(reg_params)).fit(centred)
    centred.unpersist()
    return model

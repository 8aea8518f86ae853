"""Recommendation lists for every valid request: route, generate, merge, format.

Strategies by the user's stored ratings (see :mod:`marquee.plans.routing`):

* ``popularity`` (cold users): trending in the preferred genres, then overall
  trending (half and half).
* ``hybrid``: neighbour-based collaborative picks, content picks like the
  liked movies and a popularity boost, at 40/40/20.
* ``collaborative_primary``: factorization picks first (70%), then content
  picks that add new genres (30%).

Each strategy yields sections in a fixed order.  The merge keeps the first
occurrence of a movie, cuts the list at the requested length and fills short
lists from trending movies the user has not rated.  Everything is keyed by
request_id; no step materialises users x movies.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions.columns import round6
from marquee.operators import collaborative as cf
from marquee.operators import content as ct
from marquee.operators import factorization as fz
from marquee.operators import features as ft
from marquee.operators import popularity as pop
from marquee.operators.ranking import first_unseen, global_top_k, numbered, top_k
from marquee.operators.similarity import DEFAULT_BLOCK_SIZE
from marquee.plans import routing
from marquee.sources import catalog as cat
from marquee.sources.requests import MAX_COUNT

# Section titles and reasons, in list order, per strategy.
SECTIONS = {
    "genre_trending": ("Trending in your genres", "Popular in genres you like"),
    "trending": ("Trending now", "Popular with everyone right now"),
    "collaborative": ("Because similar viewers liked these", "Users like you also loved this"),
    "content": ("More like what you liked", "Similar to movies you liked"),
    "popularity_boost": ("Popular right now", "Trending across the catalog"),
    "predicted": ("Predicted for you", "Predicted to match your taste"),
    "diversity": ("Something different", "Widens the genres in your list"),
    "custom": ("Picked for you", "Suggested by your recommender"),
    "fallback": ("Trending now", "Popular with everyone right now"),
}
# Section shares of the requested length n (rounded up; the last takes the rest).
HYBRID_SHARES = (0.4, 0.4)
COLLABORATIVE_SHARE = 0.7
COLD_GENRE_SHARE = 0.5

SCORE_COLUMNS = ["similarity_score", "predicted_rating", "collab_score", "popularity_score"]


@dataclass
class Params:
    low: int = routing.LOW
    high: int = routing.HIGH
    n_factors: int = fz.N_FACTORS
    user_neighbours: int = cf.USER_NEIGHBOURS
    content_neighbours: int = ct.NEIGHBOURS
    vocabulary_size: int = ft.VOCABULARY_SIZE
    similarity_floor: float = ct.SIMILARITY_FLOOR
    quality_floor: float = ct.QUALITY_FLOOR
    block_size: int = DEFAULT_BLOCK_SIZE


@dataclass
class Model:
    """Every fitted engine as DataFrames, plus the parameters used."""
    catalog: DataFrame          # current catalog with popularity_score
    clean: DataFrame            # clean ratings (user_id, movie_id, rating, rated_at)
    features: DataFrame         # item features (movie_id, feature, weight)
    content_sims: DataFrame     # movie_id, rank, similar_movie_id, similarity
    neighbours: DataFrame       # user_id, rank, neighbor_id, similarity
    svd: fz.SvdModel
    params: Params = field(default_factory=Params)
    positions: DataFrame | None = None  # movie_id, position by popularity
    kept: list[DataFrame] = field(default_factory=list)

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` cached for the several parts of a list that use it, until :meth:`release`."""
        self.kept.append(df.persist())
        return df

    def release(self) -> None:
        """Free what the lists made so far have cached; call it once they are written."""
        while self.kept:
            self.kept.pop().unpersist()


def fit(catalog: DataFrame, clean: DataFrame, path: str, params: Params | None = None) -> Model:
    """Train every engine, writing each artifact under ``path`` before the next
    one reads it, and return the model read back.

    Each step scans the tables already written (features feed the content
    neighbours, the written ratings feed user neighbours and the SVD), so
    nothing is recomputed, the lineage is cut, and a lost executor costs a
    re-read rather than a re-fit.
    """
    p = params or Params()
    spark = catalog.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    scored = written(pop.popularity_scores(catalog), "catalog")
    written(trending_positions(scored), "trending_positions")
    ratings = written(clean, "ratings")
    feats = written(ft.item_features(scored, p.vocabulary_size), "item_features")
    written(ct.content_similarity(feats, p.content_neighbours, p.block_size), "content_similarity")
    written(cf.user_similarity(ratings, p.user_neighbours, p.low, p.block_size), "user_neighbours")
    fz.save_svd(fz.svd_factorize(ratings, p.n_factors, p.low), f"{path}/svd")
    spark.createDataFrame([tuple(vars(p).values())], list(vars(p).keys())).write.mode(
        "errorifexists").parquet(f"{path}/params")
    return load_model(spark, path)


def load_model(spark: SparkSession, path: str) -> Model:
    """Reload a saved model."""
    read = spark.read.parquet
    params = Params(**read(f"{path}/params").first().asDict())
    clean = read(f"{path}/ratings")
    return Model(read(f"{path}/catalog"), clean, read(f"{path}/item_features"),
                 read(f"{path}/content_similarity"), read(f"{path}/user_neighbours"),
                 fz.load_svd(spark, f"{path}/svd", cf.active_raters(clean, params.low)), params,
                 read(f"{path}/trending_positions"))


def _quota(share: float) -> Column:
    return F.ceil(F.col("n") * share).cast("int")


def section(df: DataFrame, name: str, pos: int, score: str, item_pos: str = "item_pos") -> DataFrame:
    """Normalise a section's rows to the common candidate layout."""
    title, reason = SECTIONS[name]
    cols = [F.col(c) if c == score else F.lit(None).cast("double").alias(c) for c in SCORE_COLUMNS]
    return df.select("request_id", "user_id", "n", "movie_id",
                     F.lit(pos).alias("section_pos"), F.col(item_pos).cast("int").alias("item_pos"),
                     F.lit(name).alias("section_key"), F.lit(title).alias("section"),
                     F.lit(reason).alias("recommendation_reason"), *cols)


def _exclude_seen(cands: DataFrame, clean: DataFrame) -> DataFrame:
    return cands.join(clean.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")


# -- cold start -------------------------------------------------------------


def cold_start_lists(requests: DataFrame, model: Model, max_n: int = MAX_COUNT) -> DataFrame:
    """Lists for requests of users with fewer than ``low`` clean ratings.

    Genre part: the request's preferred genres (exact strings), best
    popularity_score first, ceil(n / 2) movies; then overall trending movies
    not yet listed until n.  Movies the user rated never appear.

    Cold users have at most ``low - 1`` rated movies, so each genre's best
    ceil(max_n / 2) + low - 1 movies and the overall best
    max_n + ceil(max_n / 2) + low - 1 always contain the answer: the inputs to
    the per-request ranking are bounded by those constants.
    Columns: request_id, user_id, n, rank, movie_id, section_key, section,
    recommendation_reason and the score columns.
    """
    low = model.params.low
    half_max = math.ceil(max_n * COLD_GENRE_SHARE)
    scored = model.catalog
    per_genre = top_k(scored.select("movie_id", "popularity_score",
                                    F.explode(F.array_distinct("genres")).alias("genre")),
                      half_max + low - 1, ["genre"], pop.popularity_order(), rank_col="g_rank")
    overall = global_top_k(scored.select("movie_id", "popularity_score"),
                           max_n + half_max + low - 1, pop.popularity_order(), rank_col="o_rank")
    rated = (model.clean.join(requests.select("user_id").distinct(), "user_id", "left_semi")
             .groupBy("user_id").agg(F.collect_list("movie_id").alias("rated")))
    req = model.keep(requests.select("request_id", "user_id", F.col("num_recommendations").alias("n"),
                                     "preferred_genres")
                     .join(rated, "user_id", "left")
                     .withColumn("rated", F.coalesce("rated", F.array().cast("array<bigint>"))))
    by_request = Window.partitionBy("request_id").orderBy(*pop.popularity_order())
    genre_c = (req.select("request_id", "user_id", "n", "rated",
                          F.explode(F.array_distinct("preferred_genres")).alias("genre"))
               .join(per_genre, "genre")
               .filter(~F.array_contains("rated", F.col("movie_id")))
               .select("request_id", "user_id", "n", "movie_id", "popularity_score").distinct())
    genre_part = (genre_c.withColumn("item_pos", F.row_number().over(by_request))
                  .filter(F.col("item_pos") <= _quota(COLD_GENRE_SHARE)))
    # The overall list has a fixed length; each request pairs with it once.
    overall_list = overall.agg(F.sort_array(F.collect_list(
        F.struct("o_rank", "movie_id", "popularity_score"))).alias("top"))
    over_c = (req.crossJoin(F.broadcast(overall_list))
              .select("request_id", "user_id", "n", "rated", F.explode("top").alias("t"))
              .select("request_id", "user_id", "n", "rated", "t.movie_id", "t.popularity_score",
                      F.col("t.o_rank").alias("item_pos"))
              .filter(~F.array_contains("rated", F.col("movie_id")))
              .join(genre_part.select("request_id", "movie_id"), ["request_id", "movie_id"], "left_anti"))
    parts = section(genre_part, "genre_trending", 0, "popularity_score").unionByName(
        section(over_c, "trending", 1, "popularity_score"))
    return _cut(parts)


def _cut(parts: DataFrame) -> DataFrame:
    """Number the merged sections per request and keep the first n."""
    w = Window.partitionBy("request_id").orderBy("section_pos", "item_pos", "movie_id")
    return parts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= F.col("n"))


# -- hybrid and collaborative sections -------------------------------------


def content_candidates(requests: DataFrame, model: Model, every: bool = False) -> DataFrame:
    """Content picks per request from its liked titles (unranked, scored).

    They hold the request's n best by score, all that its list can take;
    ``every`` keeps the others too, for callers that rank by something else.
    """
    titles = cat.title_index(model.catalog)
    liked = routing.resolve_liked_titles(requests, titles)
    seeds = (liked.join(requests.select("request_id", "user_id",
                                        F.col("num_recommendations").alias("n")), "request_id")
             .select("request_id", "user_id", "n", "movie_id").distinct())
    return ct.content_recommendations(seeds, model.content_sims, model.catalog, model.clean,
                                      model.params.similarity_floor, model.params.quality_floor,
                                      None if every else F.col("n"))


def _by_score(score: str) -> list[Column]:
    return [F.bround(score, 10).desc(), F.col("movie_id").asc()]


def collaborative_candidates(requests: DataFrame, model: Model, share: float = HYBRID_SHARES[0],
                             max_n: int = MAX_COUNT) -> DataFrame:
    """Neighbour-based scores per request's user (unranked).

    Only a user's best ceil(share * max_n), all that a request can take, meet
    the user's requests.
    """
    users = requests.select("user_id").distinct()
    nbrs = model.neighbours.join(users, "user_id", "left_semi")
    scores = top_k(cf.neighbour_scores(nbrs, model.clean, model.catalog), math.ceil(share * max_n), ["user_id"],
                   _by_score("collab_score")).drop("rank")
    return requests.select("request_id", "user_id", F.col("num_recommendations").alias("n")).join(
        scores, "user_id")


def ranked(cands: DataFrame, score: str, quota: Column) -> DataFrame:
    return top_k(cands, quota, ["request_id"], _by_score(score), rank_col="item_pos")


def trending_positions(catalog: DataFrame) -> DataFrame:
    """Every catalog movie's place in the order of popularity."""
    return numbered(catalog.select("movie_id", "popularity_score"), pop.popularity_order())


def _trending_unseen(wanted: DataFrame, model: Model, listed: DataFrame | None = None) -> DataFrame:
    """The ``need`` most popular movies of each request that are neither ``listed`` nor rated by the user.

    They are among the user's first ``need`` + ``taken`` unseen movies, where
    ``taken`` counts what is listed; those are found once per user.
    """
    short = model.keep(wanted.filter("need > 0"))
    taken = F.lit(0) if listed is None else F.col("taken")
    users = short.groupBy("user_id").agg(F.max(F.col("need") + taken).cast("int").alias("need"))
    seen = model.clean.select("user_id", "movie_id").join(users, "user_id", "left_semi")
    found = short.join(first_unseen(users, seen, model.positions, "user_id").drop("need"), "user_id")
    if listed is not None:
        found = top_k(found.join(listed.select("request_id", "movie_id"), ["request_id", "movie_id"], "left_anti"), None,
                      ["request_id"], [F.col("nth").asc()], "nth")
    return found.filter(F.col("nth") <= F.col("need")).withColumnRenamed("nth", "item_pos").join(
        model.catalog.select("movie_id", "popularity_score"), "movie_id")


def trending_boost(requests: DataFrame, model: Model, share: float) -> DataFrame:
    """The request's quota of unseen top trending movies."""
    wanted = requests.select("request_id", "user_id", F.col("num_recommendations").alias("n")).withColumn("need", _quota(share))
    return _trending_unseen(wanted, model)


def balanced_hybrid_lists(requests: DataFrame, model: Model) -> DataFrame:
    """Collaborative, content and popularity sections at 40/40/20, merged."""
    collab = ranked(collaborative_candidates(requests, model), "collab_score", _quota(HYBRID_SHARES[0]))
    content = ranked(content_candidates(requests, model), "similarity_score", _quota(HYBRID_SHARES[1]))
    boost_share = 1.0 - sum(HYBRID_SHARES)
    boost = trending_boost(requests, model, boost_share)
    sections = (section(collab, "collaborative", 0, "collab_score")
                .unionByName(section(content, "content", 1, "similarity_score"))
                .unionByName(section(boost, "popularity_boost", 2, "popularity_score")))
    return merge_with_fallback(sections, requests, model)


def svd_candidates(requests: DataFrame, model: Model, share: float = COLLABORATIVE_SHARE,
                   max_n: int = MAX_COUNT) -> DataFrame:
    """Factorization picks per request (the user's top ceil(share * max_n) unseen movies)."""
    users = requests.select("user_id").distinct()
    svd = replace(model.svd, rows=model.svd.rows.join(users, "user_id", "left_semi"))
    recs = fz.svd_recommendations(svd, model.catalog.select("movie_id"), math.ceil(max_n * share))
    return requests.select("request_id", "user_id", F.col("num_recommendations").alias("n")).join(
        recs.select("user_id", "movie_id", "predicted_rating", F.col("rank").alias("svd_rank")), "user_id")


def predicted_picks(requests: DataFrame, model: Model) -> DataFrame:
    """The request's share of factorization picks.  A user's ranks have no gaps, so they are places in the list already."""
    return svd_candidates(requests, model).withColumn("item_pos", F.col("svd_rank")).filter(
        F.col("item_pos") <= _quota(COLLABORATIVE_SHARE))


def diversity_injection(primary: DataFrame, content: DataFrame, catalog: DataFrame,
                        quota: Column) -> DataFrame:
    """Content picks not already listed, most genres new to the list first, then
    similarity, then movie_id; the request's quota of them."""
    genres = catalog.select("movie_id", "genres")
    listed = primary.join(genres, "movie_id", "left").groupBy("request_id").agg(
        F.collect_set("movie_id").alias("listed"), F.flatten(F.collect_set("genres")).alias("listed_genres"))
    scored = (content.join(listed, "request_id", "left")
              .filter(~F.coalesce(F.array_contains("listed", F.col("movie_id")), F.lit(False))).drop("listed")
              .join(genres, "movie_id")
              .withColumn("new_genres", F.size(F.array_except(
                  F.array_distinct("genres"),
                  F.coalesce("listed_genres", F.array().cast("array<string>"))))))
    order = [F.col("new_genres").desc(), F.bround("similarity_score", 10).desc(), F.col("movie_id").asc()]
    return top_k(scored, quota, ["request_id"], order, rank_col="item_pos")


def collaborative_primary_lists(requests: DataFrame, model: Model) -> DataFrame:
    """Factorization picks (70%), then content picks adding genres (30%), merged."""
    # Both candidate sets feed two branches each; score them once.
    primary = model.keep(predicted_picks(requests, model))
    content = model.keep(content_candidates(requests, model, every=True))
    diverse = diversity_injection(primary, content, model.catalog, F.col("n") - _quota(COLLABORATIVE_SHARE))
    sections = (section(primary, "predicted", 0, "predicted_rating")
                .unionByName(section(diverse, "diversity", 1, "similarity_score")))
    return merge_with_fallback(sections, requests, model)


def merge_with_fallback(sections: DataFrame, requests: DataFrame, model: Model) -> DataFrame:
    """First occurrence of each movie wins (section order, then position); the
    list is cut at n; short lists are filled with the most popular movies that
    are neither listed nor rated by the user.
    """
    w_first = Window.partitionBy("request_id", "movie_id").orderBy("section_pos", "item_pos")
    first = sections.withColumn("_o", F.row_number().over(w_first)).filter(F.col("_o") == 1).drop("_o")
    # The cut list is counted, excluded from the fill and merged: computed once.
    kept = model.keep(_cut(first))
    counts = kept.groupBy("request_id").agg(F.count(F.lit(1)).alias("have"))
    short = (requests.select("request_id", "user_id", F.col("num_recommendations").alias("n"))
             .join(counts, "request_id", "left")
             .withColumn("need", (F.col("n") - F.coalesce("have", F.lit(0))).cast("int"))
             .withColumn("taken", F.coalesce("have", F.lit(0))).drop("have"))
    fill = _trending_unseen(short, model, kept)
    filled = section(fill, "fallback", 99, "popularity_score")
    return _cut(kept.drop("rank").unionByName(filled))


# -- whole batch ------------------------------------------------------------


# Each strategy's list builder.
STRATEGIES: dict[str, Callable[[DataFrame, Model], DataFrame]] = {
    routing.POPULARITY: cold_start_lists,
    routing.HYBRID: balanced_hybrid_lists,
    routing.COLLABORATIVE: collaborative_primary_lists,
}


def custom_lists(recommend_scores: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, Model], DataFrame]:
    """A list builder from a caller's own recommender.

    ``recommend_scores`` takes requests and returns request_id, movie_id and
    score.  The best unseen movies make the list, and trending ones fill it.
    """
    def lists(requests: DataFrame, model: Model) -> DataFrame:
        known = requests.select("request_id", "user_id", F.col("num_recommendations").alias("n"))
        scores = known.join(recommend_scores(requests).withColumnRenamed("score", "collab_score"), "request_id").join(
            model.catalog.select("movie_id"), "movie_id", "left_semi")
        best = ranked(_exclude_seen(scores, model.clean), "collab_score", F.col("n"))
        return merge_with_fallback(section(best, "custom", 0, "collab_score"), requests, model)

    return lists


def recommend(valid: DataFrame, model: Model, custom: Mapping[str, Callable[[DataFrame, Model], DataFrame]] | None = None,
              routes: Mapping[str, Column] | None = None) -> DataFrame:
    """Route, generate, merge, limit and format lists for every valid request.

    ``custom`` adds strategies or replaces built-in ones by name, and
    ``routes`` sends the requests that meet a condition to them.
    Columns: request_id, user_id, strategy, rank, movie_id, title,
    vote_average, genres, overview, section, recommendation_reason and the
    four score columns.  Once the lists are written, ``model.release()`` frees
    what they share.
    """
    routed = model.keep(routing.route_requests(valid, model.clean, model.params.low, model.params.high, routes))
    lists = None
    for strategy, build in {**STRATEGIES, **(custom or {})}.items():
        own = build(routed.filter(F.col("strategy") == strategy), model).withColumn("strategy", F.lit(strategy))
        lists = own if lists is None else lists.unionByName(own)
    return format_recommendations(lists, model.catalog)


def format_recommendations(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach display fields; defaults: empty text, rating 0, no genres."""
    meta = catalog.select("movie_id", "title", "vote_average", "genres", "overview")
    out = lists.join(meta, "movie_id", "left")
    return out.select(
        "request_id", "user_id", "strategy", F.col("rank").cast("int"), "movie_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("vote_average", F.lit(0.0)).alias("vote_average"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("overview", F.lit("")).alias("overview"),
        F.coalesce("section", F.lit("")).alias("section"),
        F.coalesce("recommendation_reason", F.lit("")).alias("recommendation_reason"),
        *[round6(F.col(c)).alias(c) for c in SCORE_COLUMNS])

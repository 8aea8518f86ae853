"""Recommendation jobs: cold-start, hybrid and factorization lists, the whole
batch, model training, and offline evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import factorization as fz
from marquee.operators import popularity as pop
from marquee.operators.interactions import holdout_split
from marquee.plans import cache, evaluation, published, recommend, routing
from marquee.queries.catalog import POPULARITY_SCORES_SQL, load_catalog
from marquee.queries.ratings import CLEAN_RATINGS_SQL, load_clean_ratings, load_valid_requests
from marquee.session import run_dir
from marquee.sources.ratings import clean_ratings
from marquee.sources.tables import read_table

COLD_START_RECOMMENDATIONS_SQL = POPULARITY_SCORES_SQL + "," + CLEAN_RATINGS_SQL + r""",
cnt AS (SELECT user_id, count(*) AS c FROM clean GROUP BY 1),
cold AS (SELECT request_id, user_id, coalesce(num_recommendations, 10) AS n,
                coalesce(preferred_genres, []) AS pg
         FROM profile_requests LEFT JOIN cnt USING (user_id)
         WHERE user_id IS NOT NULL AND coalesce(num_recommendations, 10) BETWEEN 1 AND 50 AND coalesce(c, 0) < 3),
cand AS (SELECT r.request_id, r.n, s.movie_id, s.popularity_score, list_has_any(s.genres, r.pg) AS in_genre
         FROM cold r CROSS JOIN scored s
         WHERE NOT EXISTS (SELECT 1 FROM clean x WHERE x.user_id = r.user_id AND x.movie_id = s.movie_id)),
gp AS (SELECT * FROM (SELECT request_id, n, movie_id, popularity_score,
          row_number() OVER (PARTITION BY request_id ORDER BY popularity_score DESC, movie_id) AS pos
        FROM cand WHERE in_genre) WHERE pos <= ceil(n / 2)),
op AS (SELECT request_id, n, movie_id, popularity_score,
          row_number() OVER (PARTITION BY request_id ORDER BY popularity_score DESC, movie_id) AS pos
       FROM cand c WHERE NOT EXISTS (SELECT 1 FROM gp WHERE gp.request_id = c.request_id AND gp.movie_id = c.movie_id)),
al AS (SELECT request_id, n, movie_id, popularity_score, 0 AS sec, pos, 'genre_trending' AS section FROM gp
       UNION ALL SELECT request_id, n, movie_id, popularity_score, 1, pos, 'trending' FROM op)
SELECT request_id, CAST(rank AS INTEGER) AS rank, movie_id, section, popularity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY sec, pos) AS rank FROM al) WHERE rank <= n"""

POPULARITY_BASELINE_EVAL_SQL = POPULARITY_SCORES_SQL + "," + CLEAN_RATINGS_SQL + r""",
m AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS c,
             row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id DESC) AS recent FROM clean),
sp AS (SELECT user_id, movie_id, recent <= floor(0.2 * c) AS is_test, recent <= floor(0.2 * c) AND rating >= 4.0 AS rel FROM m),
users AS (SELECT user_id, count(*) FILTER (WHERE rel) AS nrel FROM sp GROUP BY 1 HAVING count(*) FILTER (WHERE rel) > 0),
lists AS (SELECT * FROM (SELECT u.user_id, s.movie_id,
             row_number() OVER (PARTITION BY u.user_id ORDER BY s.popularity_score DESC, s.movie_id) AS rank
          FROM users u CROSS JOIN scored s
          WHERE NOT EXISTS (SELECT 1 FROM sp WHERE sp.user_id = u.user_id AND sp.movie_id = s.movie_id AND NOT sp.is_test))
         WHERE rank <= 5),
per AS (SELECT u.user_id, u.nrel, count(sp.movie_id) AS hits,
               coalesce(sum(CASE WHEN sp.movie_id IS NOT NULL THEN 1 / log2(l.rank + 1) END), 0) AS dcg
        FROM users u JOIN lists l USING (user_id) LEFT JOIN sp ON sp.user_id = l.user_id AND sp.movie_id = l.movie_id AND sp.rel
        GROUP BY ALL)
SELECT count(*) AS users, avg(hits / 5) AS precision_at_5, avg(hits / nrel) AS recall_at_5,
       avg(dcg / (SELECT sum(1 / log2(r + 1)) FROM range(1, least(nrel, 5) + 1) t(r))) AS ndcg_at_5
FROM per"""


def _train(spark: SparkSession, data_dir: str, params: recommend.Params | None = None) -> str:
    """Fit every engine on the tables and make the result the model that list jobs load."""
    path = f"{run_dir(spark, 'models')}/recommender"
    recommend.fit(load_catalog(spark, data_dir), load_clean_ratings(spark, data_dir), path, params)
    return published.publish(spark, published.model_name("recommender", data_dir), path)


def load_model(spark: SparkSession, data_dir: str) -> recommend.Model:
    """The published model of these tables; only where there is none yet it is trained first."""
    path = published.current(spark, published.model_name("recommender", data_dir)) or _train(spark, data_dir)
    return recommend.load_model(spark, path)


def _routed(spark: SparkSession, data_dir: str, strategy: str) -> DataFrame:
    routed = routing.route_requests(load_valid_requests(spark, data_dir), load_clean_ratings(spark, data_dir))
    return routed.filter(F.col("strategy") == strategy)


def _list_columns(lists: DataFrame) -> DataFrame:
    return lists.select("request_id", F.col("rank").cast("int"), "movie_id", "section",
                        *recommend.SCORE_COLUMNS)


def cold_start_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for requests of users with under three ratings."""
    catalog = pop.popularity_scores(load_catalog(spark, data_dir))
    model = recommend.Model(catalog, load_clean_ratings(spark, data_dir), None, None, None, None)
    lists = recommend.cold_start_lists(_routed(spark, data_dir, routing.POPULARITY), model)
    return lists.select("request_id", F.col("rank").cast("int"), "movie_id",
                        F.col("section_key").alias("section"), "popularity_score")


def balanced_hybrid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for users with 3 to 9 ratings: collaborative, content, popularity at 40/40/20."""
    lists = recommend.balanced_hybrid_lists(_routed(spark, data_dir, routing.HYBRID), load_model(spark, data_dir))
    return _list_columns(lists)


def collaborative_primary_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for users with ten or more ratings: factorization first, then diversity."""
    lists = recommend.collaborative_primary_lists(_routed(spark, data_dir, routing.COLLABORATIVE),
                                                  load_model(spark, data_dir))
    return _list_columns(lists)


def diversity_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The content picks added to factorization lists for the genres they bring."""
    model = load_model(spark, data_dir)
    requests = _routed(spark, data_dir, routing.COLLABORATIVE)
    primary = recommend.predicted_picks(requests, model)
    picks = recommend.diversity_injection(primary, recommend.content_candidates(requests, model, every=True),
                                          model.catalog,
                                          F.col("n") - recommend._quota(recommend.COLLABORATIVE_SHARE))
    return picks.select("request_id", F.col("item_pos").alias("rank"), "movie_id", "new_genres",
                        "similarity_score")


def merge_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of two engines for every valid request, whatever its user's strategy: neighbours' picks, then content picks.

    A movie that both found counts where it stands first, and unseen trending
    movies fill what is missing.
    """
    model, valid = load_model(spark, data_dir), load_valid_requests(spark, data_dir)
    engines = [("collaborative", recommend.collaborative_candidates(valid, model), "collab_score"),
               ("content", recommend.content_candidates(valid, model), "similarity_score")]
    first, second = (recommend.section(recommend.ranked(found, score, F.col("n")), name, place, score)
                     for place, (name, found, score) in enumerate(engines))
    return _list_columns(recommend.merge_with_fallback(first.unionByName(second), valid, model))


def batch_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Formatted lists for every valid request: the flagship batch job."""
    return recommend.recommend(load_valid_requests(spark, data_dir), load_model(spark, data_dir))


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every engine, publish the model for the list jobs, reload it, and report its tables' sizes."""
    model = recommend.load_model(spark, _train(spark, data_dir))
    tables = {"catalog": model.catalog, "ratings": model.clean, "item_features": model.features,
              "content_similarity": model.content_sims, "user_neighbours": model.neighbours,
              "svd_singular_values": model.svd.singular_values,
              "svd_movie_factors": model.svd.movie_factors}
    rows = [(name, df.count()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "model_table string, rows bigint")


def popularity_baseline_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    split = holdout_split(load_clean_ratings(spark, data_dir))
    scored = pop.popularity_scores(load_catalog(spark, data_dir))
    return evaluation.popularity_baseline(split, scored)


def svd_holdout_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity, factorization, neighbour and routed hybrid recommenders fitted
    on each user's earlier ratings and scored on the held-out latest fifth."""
    split = holdout_split(load_clean_ratings(spark, data_dir))
    catalog = load_catalog(spark, data_dir)
    return evaluation.compare_systems(split, pop.popularity_scores(catalog), catalog,
                                      profiles=load_valid_requests(spark, data_dir),
                                      model_path=f"{run_dir(spark, 'models')}/holdout")


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top-50 content neighbours by random-hyperplane signatures."""
    from marquee.operators import features, lsh
    return lsh.approx_cosine_top_k(features.item_features(load_catalog(spark, data_dir)), 50)


def refresh_recommendation_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cache brought up to date as of the last entry stored in it.

    Lists of unchanged profiles stay for five minutes; expired lists and those
    of changed or new profiles are computed anew.
    """
    cached = read_table(spark, data_dir, "cached_lists")
    as_of = F.lit(cached.agg(F.max("cached_at")).first()[0]).cast("timestamp")
    model = load_model(spark, data_dir)
    return cache.refresh(cached, cache.latest_profiles(load_valid_requests(spark, data_dir), as_of), as_of,
                         lambda profiles: recommend.recommend(profiles, model))


def tune_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of factorizations with 10 to 100 factors on held-out ratings.

    A model with the chosen number is then fitted on all ratings and published
    for the list jobs.
    """
    tuned = evaluation.tune_factors(holdout_split(load_clean_ratings(spark, data_dir)), load_catalog(spark, data_dir))
    _train(spark, data_dir, recommend.Params(n_factors=tuned.filter("chosen").first()["factors"]))
    return tuned


# The factor model is fitted on the ratings before this instant and serves all later ones.
FITTED_UNTIL = "2026-04-01 00:00:00"


def recommend_from_saved_model(spark: SparkSession, data_dir: str, until: str = FITTED_UNTIL) -> DataFrame:
    """The ten best movies for every user of today by a factor model trained and published earlier.

    Users' newer ratings count without another fit; users whom the model never
    saw are served too, once they have rated three movies that it knows.
    """
    clean, name = load_clean_ratings(spark, data_dir), published.model_name(f"factors-{until[:10]}", data_dir)
    path = published.current(spark, name)
    if path is None:
        earlier = clean_ratings(read_table(spark, data_dir, "ratings").filter(F.col("rated_at") < F.lit(until).cast("timestamp")))
        path = f"{run_dir(spark, 'models')}/factors"
        fz.save_svd(fz.svd_factorize(earlier), path)
        published.publish(spark, name, path)
    return fz.recommend_from_saved(spark, path, clean, load_catalog(spark, data_dir).select("movie_id"))


def custom_recommender_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's recommender, the number of good ratings per movie, beside the popularity baseline."""
    catalog = load_catalog(spark, data_dir)

    def most_liked(train: DataFrame, users: DataFrame, k: int) -> DataFrame:
        likes = train.filter("rating >= 4.0").groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes"))
        scored = catalog.select("movie_id").join(likes, "movie_id", "left").fillna(0, "likes")
        return evaluation.popularity_lists(users, train, scored, k, [F.col("likes").desc(), F.col("movie_id").asc()])

    compared = evaluation.compare_systems(holdout_split(load_clean_ratings(spark, data_dir)), pop.popularity_scores(catalog),
                                          catalog, custom={"custom": most_liked}, built_in=False).persist()
    metrics = ["precision_at_5", "recall_at_5", "ndcg_at_5"]
    base = compared.filter("system = 'popularity'").first()
    return compared.select("system", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.lit(base[m]).cast("double").alias("baseline_value"),
                 F.col(f"{m}_pct_change").alias("pct_change")) for m in metrics])).alias("m")).select("system", "m.*")

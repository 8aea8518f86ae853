"""Content jobs: text and genre features, item vectors, similarity, content lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import content, features
from marquee.plans import routing
from marquee.queries.catalog import CURRENT_CATALOG_SQL, load_catalog
from marquee.queries.ratings import CLEAN_RATINGS_SQL, load_clean_ratings, load_valid_requests
from marquee.sources import catalog as cat

# DuckDB statements of the feature tables and brute-force cosine neighbours.
FEATURES_SQL = "WITH" + CURRENT_CATALOG_SQL + r""",
tok AS (SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\p{L}\p{Nd}]{2,}')) AS term
        FROM catalog WHERE overview IS NOT NULL),
tf AS (SELECT movie_id, term, count(*) AS tf FROM tok GROUP BY ALL),
vocab AS (SELECT term, count(*) AS df FROM tf GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 2000),
raw AS (SELECT movie_id, term, tf * (ln((1 + (SELECT count(*) FROM catalog)) / (1 + df)) + 1) AS w
        FROM tf JOIN vocab USING (term)),
tfidf AS (SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS weight FROM raw),
gf AS (SELECT DISTINCT movie_id, unnest(genres) AS genre, 2.0 AS weight FROM catalog),
q AS (SELECT movie_id, vote_average * ln(greatest(coalesce(vote_count, 0), 1)) AS q FROM catalog),
qs AS (SELECT movie_id, CASE WHEN q IS NULL OR hi = lo THEN 0 ELSE (q - lo) / (hi - lo) END AS weight
       FROM q, (SELECT min(q) lo, max(q) hi FROM q)),
itf AS (SELECT movie_id, 'text:' || term AS feature, weight FROM tfidf
        UNION ALL SELECT movie_id, 'genre:' || genre, weight FROM gf
        UNION ALL SELECT movie_id, 'quality', weight FROM qs WHERE weight <> 0)"""

TFIDF_FEATURES_SQL = FEATURES_SQL + " SELECT movie_id, term, weight FROM tfidf"
GENRE_FEATURES_SQL = FEATURES_SQL + " SELECT movie_id, genre, weight FROM gf"
ITEM_FEATURES_SQL = FEATURES_SQL + " SELECT movie_id, feature, weight FROM itf"

# The most frequent function words of the overviews' languages.
STOP_WORDS = ("an", "es", "fi", "ib", "ma", "mi", "ul")

MOVIE_KEYWORDS_SQL = "WITH" + CURRENT_CATALOG_SQL + rf""",
tok AS (SELECT movie_id, unnest(regexp_extract_all(lower(overview), '[\p{{L}}\p{{Nd}}]{{2,}}')) AS term FROM catalog WHERE overview IS NOT NULL),
tf AS (SELECT movie_id, term, count(*) AS tf FROM tok WHERE term NOT IN {STOP_WORDS} GROUP BY ALL),
vocab AS (SELECT term, count(*) AS df FROM tf GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 2000),
raw AS (SELECT movie_id, term, tf * (ln((1 + (SELECT count(*) FROM catalog)) / (1 + df)) + 1) AS w FROM tf JOIN vocab USING (term)),
tfidf AS (SELECT movie_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY movie_id)) AS weight FROM raw)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY round(weight, 10) DESC, term) AS INTEGER) AS rank, term, weight
FROM tfidf QUALIFY rank <= 10"""

CONTENT_PAIRS_SQL = FEATURES_SQL + r""",
nrm AS (SELECT movie_id, sqrt(sum(weight * weight)) AS norm FROM itf GROUP BY movie_id),
dots AS (SELECT a.movie_id AS m1, b.movie_id AS m2, sum(a.weight * b.weight) AS dot
         FROM itf a JOIN itf b ON a.feature = b.feature AND a.movie_id <> b.movie_id GROUP BY ALL),
sim AS (SELECT m1, m2, dot / (n1.norm * n2.norm) AS similarity FROM dots
        JOIN nrm n1 ON n1.movie_id = m1 JOIN nrm n2 ON n2.movie_id = m2),
csim AS (SELECT m1 AS movie_id, CAST(rank AS INTEGER) AS rank, m2 AS similar_movie_id, similarity FROM (
   SELECT *, row_number() OVER (PARTITION BY m1 ORDER BY round(similarity, 10) DESC, m2) AS rank
   FROM sim WHERE round(similarity, 10) > 0) WHERE rank <= 50)"""

CONTENT_SIMILARITY_SQL = CONTENT_PAIRS_SQL + " SELECT * FROM csim"

CONTENT_RECOMMENDATIONS_SQL = CONTENT_PAIRS_SQL + "," + CLEAN_RATINGS_SQL + r""",
titles AS (SELECT title, min(movie_id) AS movie_id FROM catalog GROUP BY title),
valid AS (SELECT request_id, user_id, coalesce(liked_movies, []) AS liked_movies,
                 coalesce(num_recommendations, 10) AS n FROM profile_requests
          WHERE user_id IS NOT NULL AND coalesce(num_recommendations, 10) BETWEEN 1 AND 50),
seeds AS (SELECT DISTINCT request_id, user_id, n, t.movie_id AS seed
          FROM (SELECT request_id, user_id, n, unnest(liked_movies) AS lt FROM valid) v
          JOIN titles t ON trim(v.lt) = t.title),
cand AS (SELECT s.request_id, s.user_id, s.n, c.similar_movie_id AS movie_id, max(c.similarity) AS similarity_score
         FROM seeds s JOIN csim c ON c.movie_id = s.seed AND c.similarity >= 0.3
         JOIN catalog m ON m.movie_id = c.similar_movie_id AND m.vote_average >= 6.0
         WHERE c.similar_movie_id NOT IN (SELECT seed FROM seeds s2 WHERE s2.request_id = s.request_id)
           AND NOT EXISTS (SELECT 1 FROM clean r WHERE r.user_id = s.user_id AND r.movie_id = c.similar_movie_id)
         GROUP BY ALL)
SELECT request_id, CAST(rank AS INTEGER) AS rank, movie_id, similarity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(similarity_score, 10) DESC, movie_id) AS rank FROM cand)
WHERE rank <= n"""


def tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tfidf_features(load_catalog(spark, data_dir))


def movie_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's ten most telling overview words, as tags and to explain recommendations."""
    return features.keywords(features.tfidf_features(load_catalog(spark, data_dir), stop_words=STOP_WORDS))


def genre_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.genre_features(load_catalog(spark, data_dir))


def item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.item_features(load_catalog(spark, data_dir))


def content_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.content_similarity(features.item_features(load_catalog(spark, data_dir)))


def request_seeds(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolved liked movies per valid request: request_id, user_id, n, movie_id."""
    liked = routing.resolve_liked_titles(valid, cat.title_index(catalog))
    return (liked.join(valid.select("request_id", "user_id",
                                    F.col("num_recommendations").alias("n")), "request_id")
            .select("request_id", "user_id", "n", "movie_id").distinct())


def content_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = load_catalog(spark, data_dir)
    sims = content.content_similarity(features.item_features(catalog))
    seeds = request_seeds(load_valid_requests(spark, data_dir), catalog)
    cands = content.content_recommendations(seeds, sims, catalog, load_clean_ratings(spark, data_dir),
                                            most=F.col("n"))
    return content.rank_by_score(cands, "similarity_score").select(
        "request_id", F.col("rank").cast("int"), "movie_id", "similarity_score")

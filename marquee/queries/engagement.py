"""Engagement jobs over served lists and client feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import engagement as eg
from marquee.operators.engagement import with_clicked
from marquee.plans import published, reports, routing
from marquee.plans.click_model import click_probabilities, fit_click_model
from marquee.queries.catalog import CURRENT_CATALOG_SQL, load_catalog
from marquee.queries.ratings import CLEAN_RATINGS_SQL, VALID_REQUESTS_SQL, load_clean_ratings
from marquee.session import run_dir
from marquee.sources import catalog as cat
from marquee.sources import feedback as fbk
from marquee.sources import requests as rq
from marquee.sources import sinks
from marquee.sources.impressions import served_impressions
from marquee.sources.tables import read_table

# Shared DuckDB statements: served impressions, accepted feedback, clicks.
ENGAGEMENT_SQL = "WITH" + CURRENT_CATALOG_SQL + r""",
titles AS (SELECT title, min(movie_id) AS movie_id FROM catalog GROUP BY title),
served AS (SELECT * FROM impressions QUALIFY row_number() OVER (PARTITION BY request_id, rank) = 1),
accepted AS (
  SELECT *, CASE action WHEN 'clicked' THEN 'implicit' WHEN 'watched' THEN 'explicit'
                        WHEN 'rated' THEN 'explicit' WHEN 'dismissed' THEN 'negative' ELSE 'other' END
              AS feedback_class
  FROM feedback_events
  WHERE user_id IS NOT NULL AND movie_title IS NOT NULL AND trim(movie_title) <> ''
    AND action IS NOT NULL AND trim(action) <> '' AND (rating IS NULL OR rating BETWEEN 1 AND 5)
  QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
fbid AS (SELECT a.*, t.movie_id FROM accepted a JOIN titles t ON trim(a.movie_title) = t.title),
served_c AS (
  SELECT s.*, EXISTS (SELECT 1 FROM fbid c WHERE c.action = 'clicked' AND c.user_id = s.user_id
                        AND c.movie_id = s.movie_id AND c.event_ts >= s.shown_at
                        AND c.event_ts < s.shown_at + INTERVAL 24 HOUR) AS clicked
  FROM served s)"""

CLICK_THROUGH_RATE_SQL = ENGAGEMENT_SQL + r"""
SELECT strategy, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
       count(*) FILTER (WHERE clicked) / count(*) AS ctr
FROM served_c GROUP BY strategy"""

AB_TEST_SQL = ENGAGEMENT_SQL + r""",
v AS (SELECT variant, count(DISTINCT user_id) AS users,
             count(DISTINCT user_id) FILTER (WHERE clicked) AS clicked_users
      FROM served_c WHERE variant IS NOT NULL GROUP BY variant),
v2 AS (SELECT *, clicked_users / users AS share FROM v),
c AS (SELECT users cu, clicked_users cc, share cs FROM v2 WHERE variant = 'control')
SELECT variant, users, clicked_users, share,
       CASE WHEN variant <> 'control' AND cs <> 0 THEN (share - cs) / cs END AS lift,
       CASE WHEN variant <> 'control' AND ((clicked_users + cc) / (users + cu)) * (1 - (clicked_users + cc) / (users + cu)) > 0
            THEN (share - cs) / sqrt(((clicked_users + cc) / (users + cu)) * (1 - (clicked_users + cc) / (users + cu))
                                     * (1 / users + 1 / cu)) END AS z_score
FROM v2 LEFT JOIN c ON true"""

FEEDBACK_FUNNEL_SQL = ENGAGEMENT_SQL + r""",
st AS (SELECT s.request_id, s.rank, s.strategy, f.action
       FROM served s JOIN fbid f ON f.user_id = s.user_id AND f.movie_id = s.movie_id
        AND f.event_ts >= s.shown_at AND f.event_ts < s.shown_at + INTERVAL 24 HOUR
       WHERE f.action IN ('clicked', 'watched', 'rated', 'dismissed')
       GROUP BY ALL)
SELECT strategy, (SELECT count(*) FROM served s2 WHERE s2.strategy = x.strategy) AS impressions,
       coalesce(clicked, 0) AS clicked, coalesce(watched, 0) AS watched,
       coalesce(rated, 0) AS rated, coalesce(dismissed, 0) AS dismissed
FROM (SELECT DISTINCT strategy FROM served) x LEFT JOIN (
  SELECT strategy, count(*) FILTER (WHERE action = 'clicked') AS clicked,
         count(*) FILTER (WHERE action = 'watched') AS watched,
         count(*) FILTER (WHERE action = 'rated') AS rated,
         count(*) FILTER (WHERE action = 'dismissed') AS dismissed
  FROM st GROUP BY strategy) USING (strategy)"""

ACTIVE_USERS_SQL = r"""
WITH i AS (SELECT DISTINCT CAST(shown_at AS DATE) AS day, user_id FROM impressions),
f AS (SELECT DISTINCT CAST(event_ts AS DATE) AS day, user_id FROM feedback_events WHERE user_id IS NOT NULL),
a AS (SELECT * FROM i UNION SELECT * FROM f)
SELECT day, count(*) AS active_users,
       (SELECT count(*) FROM i WHERE i.day = a.day) AS from_impressions,
       (SELECT count(*) FROM f WHERE f.day = a.day) AS from_feedback
FROM a GROUP BY day"""

DAILY_SERVICE_REPORT_SQL = ENGAGEMENT_SQL + r""",
pr AS (SELECT request_id, min(shown_at) AS shown_at, min(user_id) AS user_id, max(inference_time_ms) AS inf
       FROM served GROUP BY request_id),
sv AS (SELECT CAST(shown_at AS DATE) AS day, count(*) AS requests, count(DISTINCT user_id) AS users,
              avg(inf) AS avg_inference_ms, quantile_cont(inf, 0.95) AS p95_inference_ms FROM pr GROUP BY 1),
fb AS (SELECT CAST(event_ts AS DATE) AS day, count(*) AS feedback_events FROM accepted GROUP BY 1)
SELECT day, coalesce(requests, 0) AS requests, coalesce(users, 0) AS users, avg_inference_ms,
       p95_inference_ms, coalesce(feedback_events, 0) AS feedback_events
FROM sv FULL JOIN fb USING (day)"""

STRATEGY_DAILY_REPORT_SQL = ENGAGEMENT_SQL + r""",
pr AS (SELECT CAST(shown_at AS DATE) AS day, strategy, request_id, max(inference_time_ms) AS inf
       FROM served GROUP BY ALL),
r AS (SELECT day, strategy, count(*) AS requests, avg(inf) AS avg_inference_ms FROM pr GROUP BY ALL),
c AS (SELECT CAST(shown_at AS DATE) AS day, strategy, count(*) AS impressions,
             count(*) FILTER (WHERE clicked) AS clicked FROM served_c GROUP BY ALL)
SELECT day, strategy, requests, impressions, clicked, clicked / impressions AS ctr, avg_inference_ms
FROM c JOIN r USING (day, strategy)"""

GENRE_ENGAGEMENT_SQL = ENGAGEMENT_SQL + r""",
g AS (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM catalog)
SELECT CAST(date_trunc('week', shown_at) AS DATE) AS week_start, genre, count(*) AS impressions,
       count(*) FILTER (WHERE clicked) AS clicked, count(*) FILTER (WHERE clicked) / count(*) AS ctr
FROM served_c JOIN g USING (movie_id) GROUP BY ALL"""

MOVIE_ENGAGEMENT_TOP_SQL = ENGAGEMENT_SQL + r""",
m AS (SELECT movie_id, count(*) AS impressions, count(*) FILTER (WHERE clicked) AS clicked,
             count(*) FILTER (WHERE clicked) / count(*) AS ctr FROM served_c GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY impressions DESC, movie_id) AS INTEGER) AS rank, m.movie_id,
       c.title, impressions, clicked, ctr
FROM m LEFT JOIN catalog c USING (movie_id) ORDER BY impressions DESC, movie_id LIMIT 100"""

USER_FEEDBACK_PROFILE_SQL = ENGAGEMENT_SQL + r"""
SELECT user_id, count(*) FILTER (WHERE feedback_class = 'implicit') AS implicit,
       count(*) FILTER (WHERE feedback_class = 'explicit') AS explicit,
       count(*) FILTER (WHERE feedback_class = 'negative') AS negative,
       count(*) FILTER (WHERE feedback_class = 'other') AS other,
       avg(rating) AS avg_rating, min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM accepted GROUP BY user_id"""

SERVED_LIST_AUDIT_SQL = r"""
WITH r AS (SELECT request_id, rank, count(*) AS copies, min(movie_id) AS movie_id FROM impressions GROUP BY ALL),
l AS (SELECT request_id, count(*) AS served, count(DISTINCT movie_id) AS distinct_movies,
             max(copies) > 1 AS logged_twice FROM r GROUP BY request_id)
SELECT l.request_id, served, distinct_movies, served - distinct_movies AS repeated_movies,
       CAST(coalesce(p.num_recommendations, 10) AS INTEGER) AS requested,
       coalesce(served > coalesce(p.num_recommendations, 10), false) AND p.request_id IS NOT NULL AS over_limit,
       p.request_id IS NULL AS orphan, logged_twice
FROM l LEFT JOIN profile_requests p USING (request_id)"""

LATE_FEEDBACK_REPORT_SQL = r"""
SELECT CAST(received_at AS DATE) AS day, count(*) AS rows, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS redelivered,
       count(DISTINCT event_id) FILTER (WHERE epoch_us(received_at) - epoch_us(event_ts) > 600000000) AS late,
       max((epoch_us(received_at) - epoch_us(event_ts)) / 1e6) AS max_delay_s
FROM feedback_events GROUP BY 1"""

RANKING_SQL = ENGAGEMENT_SQL + "," + CLEAN_RATINGS_SQL + r""",
rel AS (SELECT user_id, movie_id FROM clean WHERE rating >= 4.0),
nrel AS (SELECT user_id, count(*) AS n FROM rel GROUP BY user_id),
top AS (SELECT request_id, strategy, user_id, movie_id, min(rank) AS rank FROM served
        WHERE rank BETWEEN 1 AND 5 GROUP BY ALL),
pl AS (SELECT t.request_id, t.strategy, t.user_id,
              count(rel.movie_id) AS hits,
              coalesce(sum(CASE WHEN rel.movie_id IS NOT NULL THEN 1 / log2(t.rank + 1) END), 0) AS dcg
       FROM top t LEFT JOIN rel USING (user_id, movie_id) GROUP BY ALL),
sc AS (SELECT pl.*, hits / 5 AS precision, hits / n AS recall,
              dcg / (SELECT sum(1 / log2(r + 1)) FROM range(1, least(n, 5) + 1) t(r)) AS ndcg
       FROM pl JOIN nrel USING (user_id)),
per AS (SELECT strategy, count(*) AS requests, avg(precision) AS precision_at_5, avg(recall) AS recall_at_5,
               avg(ndcg) AS ndcg_at_5 FROM sc GROUP BY strategy)"""

SERVED_RANKING_METRICS_SQL = RANKING_SQL + " SELECT * FROM per"

COMPARE_STRATEGIES_SQL = RANKING_SQL + r""",
lg AS (SELECT strategy, 'precision_at_5' AS metric, precision_at_5 AS value FROM per
       UNION ALL SELECT strategy, 'recall_at_5', recall_at_5 FROM per
       UNION ALL SELECT strategy, 'ndcg_at_5', ndcg_at_5 FROM per)
SELECT a.strategy, a.metric, a.value, b.value AS baseline_value,
       CASE WHEN b.value <> 0 THEN 100 * (a.value - b.value) / b.value END AS pct_change
FROM lg a LEFT JOIN (SELECT * FROM lg WHERE strategy = 'popularity') b USING (metric)"""

RECOMMENDATION_SUMMARY_SQL = ENGAGEMENT_SQL + "," + VALID_REQUESTS_SQL + r""",
pr AS (SELECT request_id, min(strategy) AS strategy, count(*) AS cnt, max(inference_time_ms) AS inf
       FROM served GROUP BY request_id)
SELECT v.request_id, v.user_id, coalesce(strategy, 'unknown') AS strategy, coalesce(cnt, 0) AS returned_count,
       '1.0.0' AS model_version, ['collaborative_filtering', 'content_based', 'popularity_based'] AS algorithms_used,
       inf AS inference_time_ms
FROM valid v LEFT JOIN pr USING (request_id)"""


CATALOG_EXPOSURE_SQL = ENGAGEMENT_SQL + r""",
s AS (SELECT strategy, request_id, movie_id, genres FROM served JOIN catalog USING (movie_id)),
x AS (SELECT strategy, movie_id, count(s.request_id) AS x
      FROM (SELECT DISTINCT strategy FROM s) CROSS JOIN (SELECT movie_id FROM catalog) LEFT JOIN s USING (strategy, movie_id)
      GROUP BY ALL),
i AS (SELECT *, row_number() OVER (PARTITION BY strategy ORDER BY x) AS i, count(*) OVER (PARTITION BY strategy) AS n FROM x),
g AS (SELECT strategy, avg(c) AS mean_genres FROM (
        SELECT strategy, request_id, len(list_distinct(flatten(list(genres)))) AS c FROM s GROUP BY ALL) GROUP BY 1)
SELECT strategy, CAST(sum(x) AS BIGINT) AS impressions, count(*) FILTER (WHERE x > 0) AS movies_shown,
       count(*) FILTER (WHERE x > 0) / any_value(n) AS coverage,
       sum((2 * i - n - 1) * x) / (any_value(n) * sum(x)) AS gini, any_value(mean_genres) AS mean_genres
FROM i JOIN g USING (strategy) GROUP BY strategy"""

ROUTING_AUDIT_SQL = ENGAGEMENT_SQL + r""",
lists AS (SELECT request_id, user_id, strategy, shown_at FROM served QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY rank) = 1),
n AS (SELECT l.request_id, l.user_id, l.strategy, count(DISTINCT r.movie_id) AS c
      FROM lists l LEFT JOIN ratings r ON r.user_id = l.user_id AND r.rating BETWEEN 1 AND 5 AND r.rated_at < l.shown_at GROUP BY ALL)
SELECT CASE WHEN c < 3 THEN 'popularity' WHEN c < 10 THEN 'hybrid' ELSE 'collaborative_primary' END AS expected_strategy,
       strategy, count(*) AS lists, count(DISTINCT user_id) AS users FROM n GROUP BY ALL"""

TRENDING_FROM_FEEDBACK_SQL = ENGAGEMENT_SQL + r""",
turns AS (SELECT DISTINCT user_id, movie_id, CAST(event_ts AS DATE) AS d FROM fbid WHERE feedback_class IN ('implicit', 'explicit')),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM turns),
now AS (SELECT day, movie_id, count(DISTINCT user_id) AS users FROM days JOIN turns ON d BETWEEN day - 6 AND day GROUP BY ALL),
before AS (SELECT day, movie_id, count(DISTINCT user_id) AS previous_users FROM days JOIN turns ON d BETWEEN day - 13 AND day - 7 GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY users DESC, movie_id) AS INTEGER) AS rank, movie_id, users,
       coalesce(previous_users, 0) AS previous_users
FROM now LEFT JOIN before USING (day, movie_id) QUALIFY rank <= 10"""


def load_served(spark: SparkSession, data_dir: str) -> DataFrame:
    return served_impressions(read_table(spark, data_dir, "impressions"))


def load_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return fbk.accepted_feedback(read_table(spark, data_dir, "feedback_events"))


def load_feedback_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    titles = cat.title_index(load_catalog(spark, data_dir))
    return fbk.resolve_feedback_titles(load_accepted(spark, data_dir), titles)


def trending_from_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten movies most users turned to in the past week, for every day, late feedback on the day it happened."""
    turned = load_feedback_with_ids(spark, data_dir).filter(F.col("feedback_class").isin("implicit", "explicit"))
    return reports.trending_movies(turned)


# The click model knows what had happened by this instant and estimates the lists served later.
KNOWN_UNTIL = "2026-04-24 00:00:00"


def click_model(spark: SparkSession, data_dir: str, until: str = KNOWN_UNTIL) -> DataFrame:
    """Estimated and actual clicks of the movies shown since ``until``; the model fitted before is published for later jobs."""
    served, feedback = load_served(spark, data_dir), load_feedback_with_ids(spark, data_dir)
    titles, time = cat.title_index(load_catalog(spark, data_dir)), F.lit(until).cast("timestamp")
    model, known = fit_click_model(served, feedback, titles, time)
    path = f"{run_dir(spark, 'models')}/clicks"
    model.save(path)
    published.publish(spark, published.model_name("clicks", data_dir), path)
    rows = with_clicked(served.filter(F.col("shown_at") >= time), feedback)
    return click_probabilities(model, rows, known, titles).select("request_id", "rank", "user_id", "movie_id", "clicked", "probability")


def load_relevant(spark: SparkSession, data_dir: str, relevant_at: float = 4.0) -> DataFrame:
    return load_clean_ratings(spark, data_dir).filter(F.col("rating") >= relevant_at).select(
        "user_id", "movie_id")


def click_through_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.click_through_rate(load_served(spark, data_dir), load_feedback_with_ids(spark, data_dir))


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.ab_test(load_served(spark, data_dir), load_feedback_with_ids(spark, data_dir))


def feedback_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.feedback_funnel(load_served(spark, data_dir), load_feedback_with_ids(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_users(read_table(spark, data_dir, "impressions"),
                                read_table(spark, data_dir, "feedback_events"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_active_users(read_table(spark, data_dir, "impressions"),
                                       read_table(spark, data_dir, "feedback_events"))


def daily_service_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_service_report(load_served(spark, data_dir), load_accepted(spark, data_dir))


def strategy_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.strategy_daily_report(load_served(spark, data_dir),
                                         load_feedback_with_ids(spark, data_dir))


def genre_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_engagement(load_served(spark, data_dir), load_feedback_with_ids(spark, data_dir),
                                    load_catalog(spark, data_dir))


def movie_engagement_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movie_engagement_top(load_served(spark, data_dir),
                                        load_feedback_with_ids(spark, data_dir),
                                        load_catalog(spark, data_dir))


def user_feedback_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_feedback_profile(load_accepted(spark, data_dir))


def served_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.served_list_audit(read_table(spark, data_dir, "impressions"),
                                     read_table(spark, data_dir, "profile_requests"))


def late_feedback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.late_feedback_report(read_table(spark, data_dir, "feedback_events"))


def served_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.served_ranking_metrics(load_served(spark, data_dir), load_relevant(spark, data_dir))


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    per = reports.served_ranking_metrics(load_served(spark, data_dir), load_relevant(spark, data_dir))
    return reports.compare_strategies(per)


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = rq.valid_requests(read_table(spark, data_dir, "profile_requests"))
    return reports.recommendation_summary(valid, load_served(spark, data_dir))


def write_recommendation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON event per served request, appended under a date-partitioned folder."""
    events = sinks.recommendation_events(read_table(spark, data_dir, "impressions"))
    out = f"{run_dir(spark, 'events')}/recommendation"
    staged = f"{out}-table"
    events.write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    sinks.append_json_events(written, out)
    return written.select("request_id", "event")


def write_feedback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON event per accepted feedback, appended under a date-partitioned folder."""
    events = sinks.feedback_events(load_accepted(spark, data_dir))
    out = f"{run_dir(spark, 'events')}/feedback"
    staged = f"{out}-table"
    events.write.mode("errorifexists").parquet(staged)
    written = spark.read.parquet(staged)
    sinks.append_json_events(written, out)
    return written.select("event_id", "event")


def catalog_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the catalog each strategy shows, how unevenly, and how many genres a list spans."""
    return eg.catalog_exposure(load_served(spark, data_dir), load_catalog(spark, data_dir))


def routing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Served lists by the strategy that served them and the one that the user's ratings called for."""
    first = load_served(spark, data_dir).groupBy("request_id").agg(
        F.min(F.struct("rank", "user_id", "strategy", "shown_at")).alias("first")).select("request_id", "first.*")
    rated = read_table(spark, data_dir, "ratings").filter("rating BETWEEN 1 AND 5")
    return routing.routing_audit(first, rated)

"""Engagement and service reports over served lists and feedback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators import engagement as eng
from marquee.operators import metrics
from marquee.operators.ranking import global_top_k, top_k

MODEL_VERSION = "1.0.0"
# Algorithm families reported with every recommendation response.
ALGORITHMS_USED = ["collaborative_filtering", "content_based", "popularity_based"]


def _counts(df: DataFrame, by: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def impressions_and_clicks(served: DataFrame, fb_ids: DataFrame, by: Sequence[Column | str],
                           names: Sequence[str]) -> DataFrame:
    """Impressions and clicked impressions per group, and their ratio ctr.

    Both counts pre-aggregate per task; only the clicked impressions (a subset)
    go through the interval join's output.
    """
    cols = [(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(by, names)]
    total = served.groupBy(*cols).agg(F.count(F.lit(1)).alias("impressions"))
    hit = eng.reached_impressions(served, eng.clicks(fb_ids))
    clicked = hit.groupBy(*cols).agg(F.count(F.lit(1)).alias("clicked"))
    return (total.join(clicked, list(names), "left")
            .withColumn("clicked", F.coalesce(F.col("clicked"), F.lit(0)).cast("long"))
            .withColumn("ctr", F.col("clicked") / F.col("impressions")))


def click_through_rate(served: DataFrame, fb_ids: DataFrame) -> DataFrame:
    return impressions_and_clicks(served, fb_ids, ["strategy"], ["strategy"])


def ab_test(served: DataFrame, fb_ids: DataFrame, control: str = "control") -> DataFrame:
    """Share of users who clicked, per variant, with lift and two-proportion z
    against the control variant (null on the control row or on a zero
    denominator)."""
    with_variant = served.filter(F.col("variant").isNotNull())
    users = (with_variant.select("variant", "user_id").distinct()
             .groupBy("variant").agg(F.count(F.lit(1)).alias("users")))
    hit = eng.reached_impressions(with_variant, eng.clicks(fb_ids))
    clicked = (hit.select("variant", "user_id").distinct()
               .groupBy("variant").agg(F.count(F.lit(1)).alias("clicked_users")))
    per = (users.join(clicked, "variant", "left")
           .withColumn("clicked_users", F.coalesce("clicked_users", F.lit(0)).cast("long"))
           .withColumn("share", F.col("clicked_users") / F.col("users")))
    ctl = per.filter(F.col("variant") == control).select(
        F.col("users").alias("c_users"), F.col("clicked_users").alias("c_clicked"),
        F.col("share").alias("c_share"))
    # At most one control row.
    joined = per.crossJoin(F.broadcast(ctl))
    pooled = (F.col("clicked_users") + F.col("c_clicked")) / (F.col("users") + F.col("c_users"))
    se = F.sqrt(pooled * (1 - pooled) * (1.0 / F.col("users") + 1.0 / F.col("c_users")))
    is_ctl = F.col("variant") == control
    lift = F.when(~is_ctl, F.try_divide(F.col("share") - F.col("c_share"), F.col("c_share")))
    z = F.when(~is_ctl, F.try_divide(F.col("share") - F.col("c_share"), se))
    out = joined.select("variant", "users", "clicked_users", "share",
                        lift.alias("lift"), z.alias("z_score"))
    # Without a control row, lift and z are null for every variant.
    no_ctl = per.join(ctl.select(F.lit(1).alias("x")), F.lit(True), "left_anti").select(
        "variant", "users", "clicked_users", "share",
        F.lit(None).cast("double").alias("lift"), F.lit(None).cast("double").alias("z_score"))
    return out.unionByName(no_ctl)


def feedback_funnel(served: DataFrame, fb_ids: DataFrame,
                    stages: Sequence[str] = eng.FUNNEL_STAGES) -> DataFrame:
    """Per strategy: impressions and how many reached each feedback stage within a day."""
    reached = eng.funnel_stages(served.select("user_id", "movie_id", "shown_at", "strategy"), fb_ids, stages)
    return reached.groupBy("strategy").agg(F.count(F.lit(1)).alias("impressions"),
                                           *[F.count_if(F.col(s)).alias(s) for s in stages])


def trending_movies(feedback: DataFrame, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` movies most users turned to in the ``days`` up to each day, ties by lower movie_id.

    ``feedback`` has user_id, movie_id and event_ts.  A user counts once per
    movie and period; previous_users counts those of the period before.  Days
    reach from the first to the last with feedback.
    """
    turns = feedback.select("user_id", "movie_id", F.to_date("event_ts").alias("on")).distinct()
    last = turns.agg(F.max("on").alias("last"))
    later = turns.select("user_id", "movie_id", "on", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("after"))
    now = F.col("after") < days
    per_user = later.select("user_id", "movie_id", F.date_add("on", F.col("after")).alias("day"), "after").groupBy(
        "day", "movie_id", "user_id").agg(F.max(now.cast("int")).alias("now"), F.max((~now).cast("int")).alias("before"))
    counts = per_user.groupBy("day", "movie_id").agg(F.sum("now").alias("users"), F.sum("before").alias("previous_users"))
    shown = counts.filter("users > 0").join(F.broadcast(last), F.col("day") <= F.col("last"))
    return top_k(shown, k, ["day"], [F.desc("users"), F.col("movie_id").asc()]).select(
        "day", "rank", "movie_id", "users", "previous_users")


def active_users(served: DataFrame, feedback: DataFrame) -> DataFrame:
    """Distinct active users per UTC day, overall and by source.

    (day, user) pairs are de-duplicated first, carrying which sources saw the
    user, so one more aggregation gives all three counts without a distinct
    aggregate per column.
    """
    imp = served.select(F.to_date("shown_at").alias("day"), "user_id",
                        F.lit(True).alias("imp"), F.lit(False).alias("fb"))
    fb = feedback.filter(F.col("user_id").isNotNull()).select(
        F.to_date("event_ts").alias("day"), "user_id", F.lit(False).alias("imp"), F.lit(True).alias("fb"))
    pairs = imp.unionByName(fb).groupBy("day", "user_id").agg(
        F.max("imp").alias("imp"), F.max("fb").alias("fb"))
    return pairs.groupBy("day").agg(F.count(F.lit(1)).alias("active_users"),
                                    F.count_if("imp").alias("from_impressions"),
                                    F.count_if("fb").alias("from_feedback"))


def approx_active_users(served: DataFrame, feedback: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct active users per UTC day with a mergeable HLL sketch
    (exact while a day's set is small, about 1.6% error beyond)."""
    imp = served.select(F.to_date("shown_at").alias("day"), "user_id")
    fb = feedback.filter(F.col("user_id").isNotNull()).select(
        F.to_date("event_ts").alias("day"), "user_id")
    return imp.unionByName(fb).groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("approx_active_users"))


def daily_service_report(served: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per UTC day: served requests, users, mean and P95 model time, accepted feedback."""
    per_request = served.groupBy("request_id").agg(
        F.min("shown_at").alias("shown_at"), F.min("user_id").alias("user_id"),
        F.max("inference_time_ms").alias("inference_time_ms"))
    serving = per_request.groupBy(F.to_date("shown_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("user_id").alias("users"),
        F.avg("inference_time_ms").alias("avg_inference_ms"),
        F.percentile("inference_time_ms", 0.95).alias("p95_inference_ms"))
    fb = accepted.groupBy(F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("feedback_events"))
    out = serving.join(fb, "day", "full")
    return out.select("day", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
                      F.coalesce("users", F.lit(0)).cast("long").alias("users"),
                      "avg_inference_ms", "p95_inference_ms",
                      F.coalesce("feedback_events", F.lit(0)).cast("long").alias("feedback_events"))


def strategy_daily_report(served: DataFrame, fb_ids: DataFrame) -> DataFrame:
    """Per UTC day and strategy: requests, impressions, clicks, ctr, mean model time."""
    day = F.to_date("shown_at")
    per_request = served.groupBy(day.alias("day"), "strategy", "request_id").agg(
        F.max("inference_time_ms").alias("inference_time_ms"))
    req = per_request.groupBy("day", "strategy").agg(
        F.count(F.lit(1)).alias("requests"), F.avg("inference_time_ms").alias("avg_inference_ms"))
    clicks = impressions_and_clicks(served, fb_ids, [day, "strategy"], ["day", "strategy"])
    return clicks.join(req, ["day", "strategy"]).select(
        "day", "strategy", "requests", "impressions", "clicked", "ctr", "avg_inference_ms")


def genre_engagement(served: DataFrame, fb_ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weekly impressions, clicks and ctr per genre of the shown movies.

    Impressions and clicks are first counted per (week, movie), so the join to
    the catalog's genres sees one row per week and movie, however popular.
    """
    week = F.to_date(F.date_trunc("week", "shown_at"))
    per_movie = impressions_and_clicks(served, fb_ids, [week, "movie_id"], ["week_start", "movie_id"])
    genres = catalog.select("movie_id", F.explode(F.array_distinct("genres")).alias("genre"))
    per_genre = per_movie.join(genres, "movie_id").groupBy("week_start", "genre").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicked").alias("clicked"))
    return per_genre.select("week_start", "genre", F.col("impressions").cast("long"),
                            F.col("clicked").cast("long"),
                            (F.col("clicked") / F.col("impressions")).alias("ctr"))


def movie_engagement_top(served: DataFrame, fb_ids: DataFrame, catalog: DataFrame,
                         k: int = 100) -> DataFrame:
    """The k most shown movies with clicks, ctr and current title."""
    per_movie = impressions_and_clicks(served, fb_ids, ["movie_id"], ["movie_id"])
    top = global_top_k(per_movie, k, [F.col("impressions").desc(), F.col("movie_id").asc()])
    return (top.join(catalog.select("movie_id", "title"), "movie_id", "left")
            .select(F.col("rank").cast("int"), "movie_id", "title", "impressions", "clicked", "ctr"))


def user_feedback_profile(accepted: DataFrame) -> DataFrame:
    """Per user: accepted feedback per class, mean given rating, first and last event."""
    c = F.col("feedback_class")
    return accepted.groupBy("user_id").agg(
        *[F.count_if(c == k).alias(k) for k in ["implicit", "explicit", "negative", "other"]],
        F.avg("rating").alias("avg_rating"),
        F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"))


def served_list_audit(raw_impressions: DataFrame, requests: DataFrame) -> DataFrame:
    """Every served list against its request: length, repeats, orphans, double logging."""
    per_row = raw_impressions.groupBy("request_id", "rank").agg(
        F.count(F.lit(1)).alias("copies"), F.min("movie_id").alias("movie_id"))
    per_list = per_row.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("served"), F.count_distinct("movie_id").alias("distinct_movies"),
        (F.max("copies") > 1).alias("logged_twice"))
    req = requests.select("request_id", F.coalesce("num_recommendations", F.lit(10)).cast("int")
                          .alias("requested"), F.lit(True).alias("matched"))
    joined = per_list.join(req, "request_id", "left")
    return joined.select(
        "request_id", "served", "distinct_movies",
        (F.col("served") - F.col("distinct_movies")).alias("repeated_movies"), "requested",
        F.coalesce(F.col("served") > F.col("requested"), F.lit(False)).alias("over_limit"),
        F.col("matched").isNull().alias("orphan"), "logged_twice")


def late_feedback_report(feedback: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per UTC day of arrival: rows, events, redeliveries, late events, largest delay."""
    delay = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / 1e6
    per_event = feedback.groupBy("event_id").agg(
        F.min("received_at").alias("first_received"), F.count(F.lit(1)).alias("copies"),
        F.max(delay).alias("delay_s"))
    return per_event.groupBy(F.to_date("first_received").alias("day")).agg(
        F.sum("copies").cast("long").alias("rows"), F.count(F.lit(1)).alias("events"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("redelivered"),
        F.count_if(F.col("delay_s") > late_after_s).alias("late"),
        F.max("delay_s").alias("max_delay_s"))


def served_ranking_metrics(served: DataFrame, relevant: DataFrame, k: int = 5) -> DataFrame:
    """Mean precision, recall and NDCG at k of served lists, per strategy."""
    lists = served.select("request_id", "strategy", "user_id", "rank", "movie_id")
    scored = metrics.list_metrics(lists, relevant, k, list_keys=("request_id", "strategy"))
    return metrics.mean_metrics(scored, ["strategy"], k)


def compare_strategies(per_strategy: DataFrame, baseline: str = "popularity", k: int = 5) -> DataFrame:
    """Long form (strategy, metric, value) with the baseline's value and % change."""
    names = [f"precision_at_{k}", f"recall_at_{k}", f"ndcg_at_{k}"]
    long = per_strategy.select("strategy", F.explode(F.array(*[
        F.struct(F.lit(n).alias("metric"), F.col(n).alias("value")) for n in names])).alias("m")
    ).select("strategy", "m.metric", "m.value")
    base = long.filter(F.col("strategy") == baseline).select(
        "metric", F.col("value").alias("baseline_value"))
    return (long.join(base, "metric", "left")
            .select("strategy", "metric", "value", "baseline_value",
                    F.try_divide(100.0 * (F.col("value") - F.col("baseline_value")),
                                 F.col("baseline_value")).alias("pct_change")))


def recommendation_summary(valid: DataFrame, served: DataFrame) -> DataFrame:
    """Per valid request: strategy, movies returned, model version, algorithms."""
    per_request = served.groupBy("request_id").agg(
        F.min("strategy").alias("strategy"), F.count(F.lit(1)).alias("returned_count"),
        F.max("inference_time_ms").alias("inference_time_ms"))
    joined = valid.select("request_id", "user_id").join(per_request, "request_id", "left")
    return joined.select(
        "request_id", "user_id", F.coalesce("strategy", F.lit("unknown")).alias("strategy"),
        F.coalesce("returned_count", F.lit(0)).cast("long").alias("returned_count"),
        F.lit(MODEL_VERSION).alias("model_version"),
        F.array(*[F.lit(a) for a in ALGORITHMS_USED]).alias("algorithms_used"),
        "inference_time_ms")

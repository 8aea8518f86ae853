"""Event sinks: one JSON object per served request or accepted feedback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import iso_micros

_KEEP_NULLS = {"ignoreNullFields": "false"}


def recommendation_events(served: DataFrame) -> DataFrame:
    """One JSON event per request_id of raw impressions, as the service logs it.

    num_recommendations is the number of distinct ranks served; repeated
    logging of a request does not change it.  A single shuffle on request_id
    carries both the de-duplication and the grouping.
    """
    per_request = served.groupBy("request_id").agg(
        F.min("shown_at").alias("shown_at"), F.min("user_id").alias("user_id"),
        F.min("strategy").alias("strategy"),
        F.count_distinct("rank").cast("int").alias("num_recommendations"),
        F.max("inference_time_ms").alias("inference_time_ms"))
    event = F.struct(iso_micros("shown_at").alias("timestamp"),
                     F.lit("recommendation").alias("event_type"), "user_id", "strategy",
                     "num_recommendations",
                     F.bround("inference_time_ms", 2).alias("inference_time_ms"))
    return per_request.select("request_id", F.to_json(event, _KEEP_NULLS).alias("event"),
                              F.to_date("shown_at").alias("date"))


def feedback_events(accepted: DataFrame) -> DataFrame:
    """One JSON event per accepted feedback; a missing rating is an explicit null."""
    event = F.struct(iso_micros("event_ts").alias("timestamp"),
                     F.lit("feedback").alias("event_type"), "user_id", "movie_title",
                     "action", "rating")
    return accepted.select("event_id", F.to_json(event, _KEEP_NULLS).alias("event"),
                           F.to_date("event_ts").alias("date"))


def append_json_events(events: DataFrame, path: str) -> None:
    """Append the ``event`` text as JSON lines under ``path``, one folder per date."""
    (events.select("event", "date").write.mode("append").partitionBy("date")
     .text(path))

"""Events the service printed to stdout, read back from the log lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Line prefixes the service prints before each JSON event, and before a failed
# recommendation request.
RECOMMENDATION_PREFIX = "📊 Recommendation Event: "
FEEDBACK_PREFIX = "👍 Feedback Event: "
ERROR_PREFIX = "❌ Recommendation error for user "


def _payload(prefix: str, line: str = "line") -> Column:
    return F.substring(F.col(line), len(prefix) + 1, 1 << 30)


def _event_lines(lines: DataFrame, prefix: str, line: str = "line") -> DataFrame:
    """Lines with the exact prefix followed by a complete JSON object, as variants."""
    body = _payload(prefix, line)
    parsed = lines.filter(F.startswith(F.col(line), F.lit(prefix))).select(
        F.try_parse_json(body).alias("v"), F.col(line).alias("line"), body.alias("body"))
    return parsed.filter(F.col("v").isNotNull() & F.startswith(F.ltrim("body"), F.lit("{")))


def _get(field: str, type_: str) -> Column:
    return F.try_variant_get("v", f"$.{field}", type_)


def _ts() -> Column:
    return _get("timestamp", "string").try_cast("timestamp").alias("ts")


def recommendation_events(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed recommendation events; repeated lines stay repeated.

    Columns: ts, event_type, user_id, strategy, num_recommendations,
    inference_time_ms (missing keys give null).
    """
    return _event_lines(lines, RECOMMENDATION_PREFIX, line).select(
        _ts(), _get("event_type", "string").alias("event_type"),
        _get("user_id", "bigint").alias("user_id"),
        _get("strategy", "string").alias("strategy"),
        _get("num_recommendations", "int").alias("num_recommendations"),
        _get("inference_time_ms", "double").alias("inference_time_ms"))


def feedback_log_events(lines: DataFrame, line: str = "line") -> DataFrame:
    """Typed feedback events.  Columns: ts, event_type, user_id, movie_title,
    action, rating (null when null or absent)."""
    return _event_lines(lines, FEEDBACK_PREFIX, line).select(
        _ts(), _get("event_type", "string").alias("event_type"),
        _get("user_id", "bigint").alias("user_id"),
        _get("movie_title", "string").alias("movie_title"),
        _get("action", "string").alias("action"),
        _get("rating", "double").alias("rating"))


def recommendation_event_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Like :func:`recommendation_events` but keeps the source line (for deduplication)."""
    return _event_lines(lines, RECOMMENDATION_PREFIX, line).select(
        "line", _ts(), _get("user_id", "bigint").alias("user_id"),
        _get("strategy", "string").alias("strategy"),
        _get("num_recommendations", "int").alias("num_recommendations"),
        _get("inference_time_ms", "double").alias("inference_time_ms"))


def is_error_line(line: str = "line") -> Column:
    return F.startswith(F.col(line), F.lit(ERROR_PREFIX))

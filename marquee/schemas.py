"""Declared schemas of the landed input tables.

Jobs read with these schemas instead of inferring them, so a changed or
corrupted file fails loudly and column pruning reaches the Parquet scan.
"""

from pyspark.sql import types as T

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("overview", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("vote_average", T.DoubleType()),
    T.StructField("vote_count", T.LongType()),
    T.StructField("trending", T.DoubleType()),
    T.StructField("fetched_at", T.TimestampType()),
])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("rated_at", T.TimestampType()),
])

PROFILE_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("liked_movies", T.ArrayType(T.StringType())),
    T.StructField("preferred_genres", T.ArrayType(T.StringType())),
    T.StructField("num_recommendations", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

IMPRESSIONS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("strategy", T.StringType()),
    T.StructField("section", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("shown_at", T.TimestampType()),
    T.StructField("inference_time_ms", T.DoubleType()),
])

FEEDBACK_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_title", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CACHED_LISTS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("liked_movies", T.ArrayType(T.StringType())),
    T.StructField("preferred_genres", T.ArrayType(T.StringType())),
    T.StructField("num_recommendations", T.IntegerType()),
    T.StructField("movie_ids", T.ArrayType(T.LongType())),
    T.StructField("cached_at", T.TimestampType()),
])

LOG_LINES = T.StructType([T.StructField("line", T.StringType())])

TABLES = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "profile_requests": PROFILE_REQUESTS,
    "impressions": IMPRESSIONS,
    "feedback_events": FEEDBACK_EVENTS,
    "cached_lists": CACHED_LISTS,
    "access_log": LOG_LINES,
    "app_log": LOG_LINES,
}

"""Service-log jobs: the proxy access log and the application's event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import monitoring as mon
from marquee.session import run_dir
from marquee.sources import access_log as al
from marquee.sources import app_log
from marquee.sources.tables import read_table

# DuckDB's patterns have no possessive quantifiers, and need none.
_LINE = al.LINE_PATTERN.replace("++", "+").replace("*+", "*").replace("'", "''")

# DuckDB statement of the parsed access log (all matching lines, with the line).
ACCESS_REQUESTS_SQL = r"""
m AS (
  SELECT line, regexp_extract(line, '""" + _LINE + r"""',
         ['addr','usr','tl','req','st','by','ref','ua','fwd','rt','uct','uht','urt']) AS g
  FROM access_log WHERE regexp_full_match(line, '""" + _LINE + r"""')
),
parsed AS (
  SELECT line, nullif(g.addr, '-') AS remote_addr, nullif(g.usr, '-') AS remote_user,
         CAST(strptime(g.tl, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS ts,
         CASE WHEN regexp_full_match(g.req, '(\S+) (\S+) (\S+)') THEN regexp_extract(g.req, '(\S+) (\S+) (\S+)', 1) END AS method,
         CASE WHEN regexp_full_match(g.req, '(\S+) (\S+) (\S+)') THEN split_part(regexp_extract(g.req, '(\S+) (\S+) (\S+)', 2), '?', 1) END AS path,
         CASE WHEN regexp_full_match(g.req, '(\S+) (\S+) (\S+)') AND strpos(regexp_extract(g.req, '(\S+) (\S+) (\S+)', 2), '?') > 0
              THEN substr(regexp_extract(g.req, '(\S+) (\S+) (\S+)', 2), strpos(regexp_extract(g.req, '(\S+) (\S+) (\S+)', 2), '?') + 1) END AS query,
         CASE WHEN regexp_full_match(g.req, '(\S+) (\S+) (\S+)') THEN regexp_extract(g.req, '(\S+) (\S+) (\S+)', 3) END AS protocol,
         try_cast(nullif(g.st, '-') AS INTEGER) AS status, try_cast(nullif(g.by, '-') AS BIGINT) AS body_bytes,
         nullif(g.ref, '-') AS referer, nullif(g.ua, '-') AS user_agent, nullif(g.fwd, '-') AS forwarded_for,
         try_cast(nullif(g.rt, '-') AS DOUBLE) AS request_time_s,
         try_cast(nullif(trim(string_split(g.uct, ',')[-1]), '-') AS DOUBLE) AS upstream_connect_s,
         try_cast(nullif(trim(string_split(g.uht, ',')[-1]), '-') AS DOUBLE) AS upstream_header_s,
         try_cast(nullif(trim(string_split(g.urt, ',')[-1]), '-') AS DOUBLE) AS upstream_response_s
  FROM m
),
dreq AS (SELECT * FROM parsed WHERE line IN (SELECT line FROM parsed) QUALIFY row_number() OVER (PARTITION BY line) = 1)"""

PARSE_ACCESS_LOG_SQL = "WITH" + ACCESS_REQUESTS_SQL + r"""
SELECT remote_addr, remote_user, ts, method, path, query, protocol, status, body_bytes, referer,
       user_agent, forwarded_for, request_time_s, upstream_connect_s, upstream_header_s, upstream_response_s
FROM parsed"""

REQUEST_COUNTS_SQL = "WITH" + ACCESS_REQUESTS_SQL + r"""
SELECT path, count(*) AS total, count(*) FILTER (WHERE status < 400) AS successful,
       count(*) FILTER (WHERE status >= 400) AS failed
FROM dreq WHERE status IS NOT NULL GROUP BY path"""

AVG_RESPONSE_TIME_SQL = "WITH" + ACCESS_REQUESTS_SQL + r"""
SELECT path, count(request_time_s) AS requests, 1000 * avg(request_time_s) AS avg_ms FROM dreq GROUP BY path
UNION ALL
SELECT '*', count(request_time_s), 1000 * avg(request_time_s) FROM dreq"""

RUNNING_AVG_RESPONSE_TIME_SQL = "WITH" + ACCESS_REQUESTS_SQL + r"""
SELECT row_number() OVER w AS seq, ts, 1000 * request_time_s AS request_time_ms,
       1000 * avg(request_time_s) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg_ms
FROM dreq WHERE request_time_s IS NOT NULL
WINDOW w AS (ORDER BY ts, line COLLATE "C")"""

REQUEST_RATE_SQL = "WITH" + ACCESS_REQUESTS_SQL + r"""
SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, path, count(*) AS requests, count(*) / 300 AS rate
FROM dreq GROUP BY ALL"""

LATENCY_PERCENTILES_SQL = "WITH" + ACCESS_REQUESTS_SQL + r"""
SELECT path, count(*) AS n,
       quantile_cont(1000 * request_time_s, 0.5) AS p50_ms,
       quantile_cont(1000 * request_time_s, 0.95) AS p95_ms,
       quantile_cont(1000 * request_time_s, 0.99) AS p99_ms
FROM dreq WHERE request_time_s IS NOT NULL GROUP BY path"""

LATENCY_HISTOGRAM_QUANTILE_SQL = "WITH" + ACCESS_REQUESTS_SQL + r""",
b AS (SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1, 2.5, 5, 10, 'infinity'::DOUBLE]) AS ub,
             unnest(generate_series(0, 11)) AS i),
r AS (SELECT date_trunc('hour', ts) AS hour, request_time_s AS t FROM dreq
      WHERE path = '/recommendations' AND request_time_s IS NOT NULL),
c AS (SELECT hour, i, ub, (SELECT count(*) FROM r r2 WHERE r2.hour = h.hour AND r2.t <= ub) AS cb,
             (SELECT count(*) FROM r r2 WHERE r2.hour = h.hour) AS n
      FROM (SELECT DISTINCT hour FROM r) h, b),
c2 AS (SELECT *, coalesce(lag(cb) OVER (PARTITION BY hour ORDER BY i), 0) AS ca,
              coalesce(lag(ub) OVER (PARTITION BY hour ORDER BY i), 0) AS lb FROM c),
f AS (SELECT * FROM c2 WHERE cb >= 0.95 * n QUALIFY row_number() OVER (PARTITION BY hour ORDER BY i) = 1)
SELECT hour, n, CASE WHEN ub = 'infinity'::DOUBLE THEN 10 ELSE lb + (ub - lb) * (0.95 * n - ca) / (cb - ca) END AS p95_s
FROM f"""

ERROR_RATE_SQL = "WITH" + ACCESS_REQUESTS_SQL + r"""
SELECT date_trunc('hour', ts) AS hour, count(*) AS requests,
       100 * count(*) FILTER (WHERE status BETWEEN 400 AND 499) / count(*) AS pct_4xx,
       100 * count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(*) AS pct_5xx
FROM dreq WHERE status IS NOT NULL GROUP BY 1"""

# DuckDB statements of events read back from the application log.
RECOMMENDATION_EVENTS_SQL = r"""
rj AS (SELECT line, substr(line, 25) AS j FROM app_log
       WHERE starts_with(line, '📊 Recommendation Event: ') AND json_valid(substr(line, 25))
         AND json_type(substr(line, 25)) = 'OBJECT'),
rev AS (SELECT line, try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS ts,
               json_extract_string(j, '$.event_type') AS event_type,
               try_cast(json_extract_string(j, '$.user_id') AS BIGINT) AS user_id,
               json_extract_string(j, '$.strategy') AS strategy,
               try_cast(json_extract_string(j, '$.num_recommendations') AS INTEGER) AS num_recommendations,
               try_cast(json_extract_string(j, '$.inference_time_ms') AS DOUBLE) AS inference_time_ms
        FROM rj)"""

PARSE_RECOMMENDATION_EVENTS_SQL = "WITH" + RECOMMENDATION_EVENTS_SQL + r"""
SELECT ts, event_type, user_id, strategy, num_recommendations, inference_time_ms FROM rev"""

PARSE_FEEDBACK_LOG_EVENTS_SQL = r"""
WITH fj AS (SELECT substr(line, 19) AS j FROM app_log
            WHERE starts_with(line, '👍 Feedback Event: ') AND json_valid(substr(line, 19))
              AND json_type(substr(line, 19)) = 'OBJECT')
SELECT try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) AS ts,
       json_extract_string(j, '$.event_type') AS event_type,
       try_cast(json_extract_string(j, '$.user_id') AS BIGINT) AS user_id,
       json_extract_string(j, '$.movie_title') AS movie_title,
       json_extract_string(j, '$.action') AS action,
       try_cast(json_extract_string(j, '$.rating') AS DOUBLE) AS rating
FROM fj"""

STRATEGY_USAGE_SQL = "WITH" + RECOMMENDATION_EVENTS_SQL + r""",
d AS (SELECT DISTINCT line, strategy FROM rev)
SELECT coalesce(strategy, 'unknown') AS strategy, count(*) AS requests,
       count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY 1"""


MOVING_SERVICE_METRICS_SQL = "WITH" + ACCESS_REQUESTS_SQL + r""",
w AS (SELECT time_bucket(INTERVAL 1 MINUTE, ts) + to_minutes(CAST(m AS INTEGER)) AS window_end, *
      FROM dreq CROSS JOIN range(1, 6) t(m))
SELECT window_end, path, count(*) AS requests, count(*) / 300 AS rate,
       CASE WHEN count(status) > 0 THEN 100 * count(*) FILTER (WHERE status BETWEEN 400 AND 499) / count(status) END AS pct_4xx,
       CASE WHEN count(status) > 0 THEN 100 * count(*) FILTER (WHERE status BETWEEN 500 AND 599) / count(status) END AS pct_5xx,
       quantile_cont(1000 * request_time_s, 0.95) AS p95_ms
FROM w GROUP BY ALL"""


def load_requests(spark: SparkSession, data_dir: str, keep_line: bool = False) -> DataFrame:
    """Parsed proxy requests, identical lines counted once."""
    return al.distinct_requests(read_table(spark, data_dir, "access_log"), keep_line=keep_line)


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matching line as a typed row, written partitioned by UTC date.

    The count of skipped lines is written beside the table.
    """
    lines = read_table(spark, data_dir, "access_log")
    out = run_dir(spark, "access")
    parsed = al.parse_access_lines(lines)
    parsed.withColumn("date", F.to_date("ts")).write.mode("errorifexists").partitionBy("date").parquet(
        f"{out}/requests")
    al.skipped_line_count(lines).write.mode("errorifexists").parquet(f"{out}/skipped")
    return spark.read.schema(al.requests_schema(spark)).parquet(f"{out}/requests").drop("date")


def request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.request_counts(load_requests(spark, data_dir))


def avg_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.avg_response_time(load_requests(spark, data_dir))


def running_avg_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.running_avg_response_time(load_requests(spark, data_dir, keep_line=True))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.request_rate(load_requests(spark, data_dir))


def moving_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's five-minute metrics per path, a point every minute."""
    return mon.moving_metrics(load_requests(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latency_percentiles(load_requests(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latency_percentiles(load_requests(spark, data_dir), approximate=True)


def latency_histogram_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latency_histogram_quantile(load_requests(spark, data_dir))


def error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.error_rate(load_requests(spark, data_dir))


def parse_recommendation_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendation events read back from the log, written as a table."""
    out = f"{run_dir(spark, 'events')}/recommendation_events"
    app_log.recommendation_events(read_table(spark, data_dir, "app_log")).write.mode(
        "errorifexists").parquet(out)
    return spark.read.parquet(out)


def parse_feedback_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feedback events read back from the log, written as a table."""
    out = f"{run_dir(spark, 'events')}/feedback_events"
    app_log.feedback_log_events(read_table(spark, data_dir, "app_log")).write.mode(
        "errorifexists").parquet(out)
    return spark.read.parquet(out)


def strategy_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "app_log").select("line").distinct()
    return mon.strategy_usage(app_log.recommendation_events(lines))

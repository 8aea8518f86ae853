"""The reverse-proxy access log, parsed into typed request rows.

Line format (combined log plus forwarded-for and four timings)::

    addr - user [dd/Mon/yyyy:HH:MM:SS zone] "request" status bytes "referer" "agent" "forwarded" rt=secs uct="secs" uht="secs" urt="secs"
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Possessive, so that a long request or agent is matched without recursion.
_QUOTED = r'"((?:[^"\\]++|\\.)*+)"'
# The whole line, one capture group per field.
LINE_PATTERN = (
    r"^(\S+) - (\S+) \[([^\]]+)\] " + _QUOTED + r" (\S+) (\S+) "
    + _QUOTED + " " + _QUOTED + " " + _QUOTED
    + r' rt=(\S+) uct="([^"]*)" uht="([^"]*)" urt="([^"]*)"$'
)
_FIELDS = ["remote_addr", "remote_user", "time_local", "request", "status", "body_bytes",
           "referer", "user_agent", "forwarded_for", "rt", "uct", "uht", "urt"]
_SEP = "\u0001"
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
REQUEST_PATTERN = r"^(\S+) (\S+) (\S+)$"


def _dash_null(c: Column) -> Column:
    return F.when(c != "-", c)


def _last_timing(c: Column) -> Column:
    """The last of comma-separated upstream attempts, in seconds; '-' is null."""
    last = F.trim(F.element_at(F.split(c, ","), -1))
    return F.when(last != "-", last).try_cast("double")


def matches_format(line: Column | str = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.rlike(LINE_PATTERN)


def parse_access_lines(lines: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Typed rows for the lines matching the whole format; others are dropped.

    The line is matched once and its groups split out, rather than running one
    regular expression per field.  ts is the local time with its offset
    applied (a UTC instant).  A request that is not 'METHOD target PROTOCOL'
    leaves method, path, query and protocol null.  Columns: remote_addr,
    remote_user, ts, method, path, query, protocol, status, body_bytes,
    referer, user_agent, forwarded_for, request_time_s, upstream_connect_s,
    upstream_header_s, upstream_response_s.
    """
    line = F.col(line_col)
    groups = F.split(F.regexp_replace(line, LINE_PATTERN,
                                      _SEP.join(f"${i}" for i in range(1, len(_FIELDS) + 1))),
                     _SEP)
    kept = [line.alias("line")] if keep_line else []
    raw = lines.filter(matches_format(line)).select(
        *kept, *[groups.getItem(i).alias(name) for i, name in enumerate(_FIELDS)])
    req_ok = F.col("request").rlike(REQUEST_PATTERN)
    target = F.when(req_ok, F.regexp_extract("request", REQUEST_PATTERN, 2))
    return raw.select(
        *(["line"] if keep_line else []),
        _dash_null(F.col("remote_addr")).alias("remote_addr"),
        _dash_null(F.col("remote_user")).alias("remote_user"),
        F.try_to_timestamp("time_local", F.lit(TIME_FORMAT)).alias("ts"),
        F.when(req_ok, F.regexp_extract("request", REQUEST_PATTERN, 1)).alias("method"),
        F.when(req_ok, F.split(target, r"\?", 2).getItem(0)).alias("path"),
        F.when(req_ok & target.contains("?"), F.split(target, r"\?", 2).getItem(1)).alias("query"),
        F.when(req_ok, F.regexp_extract("request", REQUEST_PATTERN, 3)).alias("protocol"),
        _dash_null(F.col("status")).try_cast("int").alias("status"),
        _dash_null(F.col("body_bytes")).try_cast("bigint").alias("body_bytes"),
        _dash_null(F.col("referer")).alias("referer"),
        _dash_null(F.col("user_agent")).alias("user_agent"),
        _dash_null(F.col("forwarded_for")).alias("forwarded_for"),
        _dash_null(F.col("rt")).try_cast("double").alias("request_time_s"),
        _last_timing(F.col("uct")).alias("upstream_connect_s"),
        _last_timing(F.col("uht")).alias("upstream_header_s"),
        _last_timing(F.col("urt")).alias("upstream_response_s"),
    )


def distinct_requests(access_log: DataFrame, keep_line: bool = False) -> DataFrame:
    """Parsed requests where identical lines count once (repeated log shipping)."""
    return parse_access_lines(access_log.select("line").distinct(), keep_line=keep_line)


def skipped_line_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: how many lines do not match the format (cut short or foreign)."""
    return lines.agg(F.count_if(~matches_format(line_col)).alias("skipped_lines"))


def requests_schema(spark: SparkSession) -> StructType:
    """The columns of requests written by ``date``, which files alone don't tell where no line matched."""
    return parse_access_lines(spark.createDataFrame([], "line string")).withColumn("date", F.to_date("ts")).schema

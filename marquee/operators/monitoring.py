"""Service monitoring over parsed proxy requests and application events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import range_partitioned

# Upper bounds (seconds) of the latency histogram buckets; the last is +Inf.
LATENCY_BUCKETS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0]
QUANTILES = [0.5, 0.95, 0.99]


def request_counts(requests: DataFrame) -> DataFrame:
    """Per path: total, successful (status under 400) and failed (400 or more)."""
    return (requests.filter(F.col("status").isNotNull()).groupBy("path")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.count_if(F.col("status") < 400).alias("successful"),
                 F.count_if(F.col("status") >= 400).alias("failed")))


def avg_response_time(requests: DataFrame) -> DataFrame:
    """Mean request time in ms per path plus a '*' row over all lines.

    A rollup computes both levels in one aggregation; the grouping id tells
    the grand total apart from the (real) group of malformed, null paths.
    """
    agg = requests.rollup("path").agg(
        F.count("request_time_s").alias("requests"),
        (F.avg("request_time_s") * 1000.0).alias("avg_ms"),
        F.grouping_id().alias("g"))
    return agg.select(F.when(F.col("g") == 1, F.lit("*")).otherwise(F.col("path")).alias("path"),
                      "requests", "avg_ms")


def running_avg_response_time(requests: DataFrame, partitions: int | None = None) -> DataFrame:
    """Mean request time after each request, in (ts, line) order.

    A global running aggregate would put every row in one task.  Instead the
    rows are range-partitioned on the order key (balanced by sampling, whatever
    the skew of days or hours), each partition computes local running sums,
    and the few per-partition totals give every partition its offset.
    Columns: seq, ts, request_time_ms, running_avg_ms.
    """
    spark = requests.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = requests.filter(F.col("request_time_s").isNotNull()).select(
        "ts", "line", (F.col("request_time_s") * 1000.0).alias("request_time_ms"))
    ranged = range_partitioned(rows, n, "ts", "line").withColumnRenamed("_p", "pid")
    w = Window.partitionBy("pid").orderBy("ts", "line")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (ranged.withColumn("lseq", F.row_number().over(w))
             .withColumn("lsum", F.sum("request_time_ms").over(running)))
    totals = ranged.groupBy("pid").agg(F.count(F.lit(1)).alias("cnt"),
                                       F.sum("request_time_ms").alias("tot"))
    # At most ``n`` rows: one per range partition.
    before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("pid", F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("seq0"),
                            F.coalesce(F.sum("tot").over(before), F.lit(0.0)).alias("sum0"))
    joined = local.join(F.broadcast(offsets), "pid")
    seq = (F.col("seq0") + F.col("lseq")).cast("long")
    return joined.select(seq.alias("seq"), "ts", "request_time_ms",
                         ((F.col("sum0") + F.col("lsum")) / seq).alias("running_avg_ms"))


def window_seconds(window: Column) -> Column:
    """The length of a window (a struct of start and end) in seconds."""
    return F.unix_timestamp(window["end"]) - F.unix_timestamp(window["start"])


def request_rate(requests: DataFrame, window: str = "5 minutes", slide: str | None = None) -> DataFrame:
    """Requests and requests per second per window and path.

    Windows follow each other, or begin ``slide`` after one another and overlap.
    """
    return (requests.groupBy(F.window("ts", window, slide).alias("w"), "path")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select(F.col("w.start").alias("window_start"), "path", "requests",
                    (F.col("requests") / window_seconds(F.col("w"))).alias("rate")))


def moving_metrics(requests: DataFrame, window: str = "5 minutes", slide: str = "1 minute") -> DataFrame:
    """Rate, error shares and exact P95 latency per path over overlapping windows, named by their end.

    Requests are counted per ``slide``, path, status class and latency before
    they are copied into the windows that hold them.
    """
    status, ms = F.floor(F.col("status") / 100), F.col("request_time_s") * 1000.0
    counts = requests.groupBy(F.window("ts", slide)["start"].alias("ts"), "path", status.alias("status"), ms.alias("ms")).agg(
        F.count(F.lit(1)).alias("n"))
    share = lambda digit: F.try_divide(100.0 * F.sum(F.when(F.col("status") == digit, F.col("n")).otherwise(0)),
                                       F.sum(F.when(F.col("status").isNotNull(), F.col("n"))))
    return counts.groupBy(F.window("ts", window, slide).alias("w"), "path").agg(
        F.sum("n").alias("requests"), share(4).alias("pct_4xx"), share(5).alias("pct_5xx"),
        F.percentile("ms", 0.95, F.col("n")).alias("p95_ms")).select(
        F.col("w.end").alias("window_end"), "path", "requests", (F.col("requests") / window_seconds(F.col("w"))).alias("rate"),
        "pct_4xx", "pct_5xx", "p95_ms")


def latency_percentiles(requests: DataFrame, approximate: bool = False,
                        accuracy: int = 10000) -> DataFrame:
    """P50, P95 and P99 of request time in ms per path, and the count n.

    The exact form interpolates linearly between order statistics; its
    aggregation buffer is a value-to-count map, bounded by the distinct
    latencies (millisecond resolution), not by the rows of a path.  The
    approximate form is a mergeable quantile sketch.
    """
    ms = (F.col("request_time_s") * 1000.0)
    vals = requests.filter(F.col("request_time_s").isNotNull()).withColumn("ms", ms)
    if approximate:
        q = F.percentile_approx("ms", QUANTILES, accuracy)
    else:
        q = F.percentile("ms", F.array(*[F.lit(p) for p in QUANTILES]))
    agg = vals.groupBy("path").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("path", "n", *[F.col("q")[i].alias(name) for i, name in
                                     enumerate(["p50_ms", "p95_ms", "p99_ms"])])


def latency_histogram_quantile(requests: DataFrame, path: str = "/recommendations",
                               q: float = 0.95, bounds=LATENCY_BUCKETS) -> DataFrame:
    """Hourly quantile estimated from cumulative latency buckets.

    Per hour the rows are reduced to at most len(bounds) + 1 bucket counts; the
    cumulative counts and the interpolation then run over those few rows.
    A quantile in the +Inf bucket is reported as the largest finite bound.
    Columns: hour, n, p95_s.
    """
    t = F.col("request_time_s")
    idx = None
    for i, b in enumerate(bounds):
        idx = F.when(t <= b, F.lit(i)) if idx is None else idx.when(t <= b, F.lit(i))
    idx = idx.otherwise(F.lit(len(bounds)))
    buckets = (requests.filter((F.col("path") == path) & t.isNotNull())
               .groupBy(F.date_trunc("hour", "ts").alias("hour"), idx.alias("b"))
               .agg(F.count(F.lit(1)).alias("cnt")))
    w = Window.partitionBy("hour").orderBy("b")
    bound_arr = F.array(*[F.lit(float(b)) for b in bounds])
    cum = (buckets.withColumn("c_b", F.sum("cnt").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("c_a", F.coalesce(F.lag("c_b").over(w), F.lit(0)))
           .withColumn("n", F.sum("cnt").over(Window.partitionBy("hour"))))
    hit = cum.filter(F.col("c_b") >= F.col("n") * q)
    first = hit.groupBy("hour").agg(F.min(F.struct("b", "c_b", "c_a", "n")).alias("s"))
    b = F.col("s.b")
    lo = F.when(b == 0, F.lit(0.0)).otherwise(F.element_at(bound_arr, b))
    hi = F.element_at(bound_arr, b + 1)
    est = F.when(b == len(bounds), F.lit(float(bounds[-1]))).otherwise(
        lo + (hi - lo) * (F.col("s.n") * q - F.col("s.c_a")) / (F.col("s.c_b") - F.col("s.c_a")))
    return first.select("hour", F.col("s.n").cast("long").alias("n"), est.alias("p95_s"))


def error_rate(requests: DataFrame) -> DataFrame:
    """Per UTC hour: requests with a status, and the 4xx and 5xx percentages."""
    s = F.col("status")
    return (requests.filter(s.isNotNull()).groupBy(F.date_trunc("hour", "ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 (100.0 * F.count_if(s.between(400, 499)) / F.count(F.lit(1))).alias("pct_4xx"),
                 (100.0 * F.count_if(s.between(500, 599)) / F.count(F.lit(1))).alias("pct_5xx")))


def strategy_usage(events: DataFrame) -> DataFrame:
    """Recommendation events per strategy ('unknown' when missing) and their share."""
    per = events.groupBy(F.coalesce("strategy", F.lit("unknown")).alias("strategy")).agg(
        F.count(F.lit(1)).alias("requests"))
    total = per.agg(F.sum("requests").alias("all"))
    return per.crossJoin(F.broadcast(total)).select(
        "strategy", "requests", (F.col("requests") / F.col("all")).alias("share"))

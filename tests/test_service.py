import pytest

from marquee.queries import service as q
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.moving_service_metrics, q.MOVING_SERVICE_METRICS_SQL),
    (q.parse_access_log, q.PARSE_ACCESS_LOG_SQL),
    (q.request_counts, q.REQUEST_COUNTS_SQL),
    (q.avg_response_time, q.AVG_RESPONSE_TIME_SQL),
    (q.running_avg_response_time, q.RUNNING_AVG_RESPONSE_TIME_SQL),
    (q.request_rate, q.REQUEST_RATE_SQL),
    (q.latency_percentiles, q.LATENCY_PERCENTILES_SQL),
    (q.latency_histogram_quantile, q.LATENCY_HISTOGRAM_QUANTILE_SQL),
    (q.error_rate, q.ERROR_RATE_SQL),
    (q.parse_recommendation_events, q.PARSE_RECOMMENDATION_EVENTS_SQL),
    (q.parse_feedback_log_events, q.PARSE_FEEDBACK_LOG_EVENTS_SQL),
    (q.strategy_usage, q.STRATEGY_USAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_percentiles_within_rank_tolerance(spark, request, which):
    import math
    data_dir = request.getfixturevalue(which)
    con = duck_for(data_dir)
    exact = {r[0]: sorted(r[1]) for r in con.execute(
        "WITH" + q.ACCESS_REQUESTS_SQL + " SELECT path, list(1000 * request_time_s) FROM dreq "
        "WHERE request_time_s IS NOT NULL GROUP BY path").fetchall()}
    got = q.approx_latency_percentiles(spark, data_dir).collect()
    assert {r.path for r in got} == set(exact)
    for r in got:
        vals = exact[r.path]
        n = len(vals)
        assert r.n == n
        for p, v in [(0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_long_quoted_fields_are_parsed(spark):
    """A made-up line with a very long request and an agent full of escapes."""
    from marquee.sources.access_log import parse_access_lines

    line = ('1.2.3.4 - - [01/Mar/2026:00:00:00 +0000] "GET /' + "x" * 32_000 + ' HTTP/1.1" 200 5 "-" "' + r"\x22" * 8_000
            + '" "-" rt=0.1 uct="-" uht="-" urt="-"')
    row = parse_access_lines(spark.createDataFrame([(line,)], "line string")).first()
    assert len(row.path) == 32_001 and len(row.user_agent) == 32_000

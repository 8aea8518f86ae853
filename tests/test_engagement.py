import json
from datetime import datetime

import pytest

from marquee.operators import engagement
from marquee.plans import reports, routing
from marquee.queries import engagement as q
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.catalog_exposure, q.CATALOG_EXPOSURE_SQL),
    (q.routing_audit, q.ROUTING_AUDIT_SQL),
    (q.click_through_rate, q.CLICK_THROUGH_RATE_SQL),
    (q.ab_test, q.AB_TEST_SQL),
    (q.feedback_funnel, q.FEEDBACK_FUNNEL_SQL),
    (q.trending_from_feedback, q.TRENDING_FROM_FEEDBACK_SQL),
    (q.active_users, q.ACTIVE_USERS_SQL),
    (q.daily_service_report, q.DAILY_SERVICE_REPORT_SQL),
    (q.strategy_daily_report, q.STRATEGY_DAILY_REPORT_SQL),
    (q.genre_engagement, q.GENRE_ENGAGEMENT_SQL),
    (q.movie_engagement_top, q.MOVIE_ENGAGEMENT_TOP_SQL),
    (q.user_feedback_profile, q.USER_FEEDBACK_PROFILE_SQL),
    (q.served_list_audit, q.SERVED_LIST_AUDIT_SQL),
    (q.late_feedback_report, q.LATE_FEEDBACK_REPORT_SQL),
    (q.served_ranking_metrics, q.SERVED_RANKING_METRICS_SQL),
    (q.compare_strategies, q.COMPARE_STRATEGIES_SQL),
    (q.recommendation_summary, q.RECOMMENDATION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_approx_active_users_within_bounds(spark, request, which):
    data_dir = request.getfixturevalue(which)
    exact = {r.day: r.active_users for r in q.active_users(spark, data_dir).collect()}
    approx = {r.day: r.approx_active_users for r in q.approx_active_users(spark, data_dir).collect()}
    assert exact.keys() == approx.keys()
    for day, n in exact.items():
        if n < 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.1 * n


def test_recommendation_events_round_trip(spark, mid_dir):
    con = duck_for(mid_dir)
    want = {r[0]: r[1:] for r in con.execute(
        "SELECT request_id, strftime(min(shown_at), '%Y-%m-%dT%H:%M:%S.%f'), min(user_id), min(strategy), "
        "count(DISTINCT rank), round_even(max(inference_time_ms), 2) FROM impressions GROUP BY 1").fetchall()}
    got = q.write_recommendation_events(spark, mid_dir).collect()
    assert len(got) == len(want)
    for row in got:
        ev = json.loads(row.event)
        assert ev["event_type"] == "recommendation"
        assert (ev["timestamp"], ev["user_id"], ev["strategy"], ev["num_recommendations"],
                ev["inference_time_ms"]) == want[row.request_id]


def test_feedback_events_keep_null_rating(spark, odd_dir):
    rows = q.write_feedback_events(spark, odd_dir).collect()
    events = [json.loads(r.event) for r in rows]
    assert len({r.event_id for r in rows}) == len(rows)
    assert all("rating" in e and e["event_type"] == "feedback" for e in events)
    assert any(e["rating"] is None for e in events)
    assert all(e["rating"] is None or 1 <= e["rating"] <= 5 for e in events)


def test_routing_audit_sorts_only_the_ratings_that_matter(spark):
    at = lambda minute: datetime(2026, 1, 1, 0, minute)
    ratings = spark.createDataFrame([(1, m, at(m)) for m in range(1, 13)] + [(1, 1, at(50))], "user_id long, movie_id long, rated_at timestamp")
    served = spark.createDataFrame([(i, 1, "hybrid", at(i)) for i in range(20)] + [(99, 2, "hybrid", at(5))],
                                   "request_id long, user_id long, strategy string, shown_at timestamp")
    audit = routing.routing_audit(served, ratings)
    assert {r.expected_strategy: (r.lists, r.users) for r in audit.collect()} == {
        "popularity": (5, 2), "hybrid": (7, 1), "collaborative_primary": (9, 1)}
    plan = audit._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == plan.count("WindowGroupLimit [") == 1


def test_funnel_offers_each_impression_once(spark):
    day = lambda d, hour=0: datetime(2026, 1, d, hour)
    served = spark.createDataFrame([(1, 7, day(1, 20), "a"), (1, 7, day(1, 1), "a"), (1, 8, day(1), "a"), (2, 7, day(3), "b")],
                                   "user_id long, movie_id long, shown_at timestamp, strategy string")
    # The first click comes exactly a day after the second impression, which is too late.
    events = spark.createDataFrame([(1, 7, "clicked", day(2, 1)), (1, 7, "rated", day(1, 20)), (1, 7, "rated", day(1, 2)),
                                    (1, 8, "watched", day(1, 23)), (2, 7, "clicked", day(2, 23)), (2, 7, "seen", day(3))],
                                   "user_id long, movie_id long, action string, event_ts timestamp")
    funnel = reports.feedback_funnel(served, events)
    assert {tuple(r) for r in funnel.collect()} == {("a", 3, 1, 1, 2, 0), ("b", 1, 0, 0, 0, 0)}
    # The impressions are joined once for all stages.
    plan = funnel._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1


def test_exposure_counts_genres_without_a_row_for_each(spark):
    served = spark.createDataFrame([(1, 1, "a"), (1, 2, "a"), (2, 3, "a"), (3, 3, "b"), (3, 9, "b")], "request_id long, movie_id long, strategy string")
    catalog = spark.createDataFrame([(1, ["x", "y"]), (2, ["y", "z", None]), (3, None)], "movie_id long, genres array<string>")
    exposure = engagement.catalog_exposure(served, catalog)
    assert {(r.strategy, r.impressions, r.movies_shown, r.mean_genres) for r in exposure.collect()} == {("a", 3, 3, 1.5), ("b", 1, 1, 0.0)}
    assert "Generate" not in exposure._jdf.queryExecution().optimizedPlan().toString()

import pytest

from marquee.queries import ratings as q
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.ingest_ratings, q.INGESTED_RATINGS_SQL),
    (q.eligible_ratings, q.ELIGIBLE_RATINGS_SQL),
    (q.interaction_matrix, q.INTERACTION_MATRIX_SQL),
    (q.holdout_split, q.HOLDOUT_SPLIT_SQL),
    (q.validate_requests, q.VALIDATE_REQUESTS_SQL),
    (q.route_users, q.ROUTE_USERS_SQL),
    (q.request_route_mix, q.REQUEST_ROUTE_MIX_SQL),
    (q.resolve_liked_titles, q.RESOLVE_LIKED_TITLES_SQL),
    (q.resolve_partial_titles, q.RESOLVE_PARTIAL_TITLES_SQL),
    (q.rating_distribution_by_genre, q.RATING_DISTRIBUTION_BY_GENRE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)


def test_rank_within_groups_matches_window_with_a_hot_group(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from marquee.operators.ranking import rank_within_groups

    # One group holds most rows; the others are small, with ties in the first key.
    rows = [(0, i // 3, i) for i in range(3000)] + [(g, i % 2, i) for g in range(1, 40) for i in range(7)]
    df = spark.createDataFrame(rows, "g long, t long, id long")
    order = [F.col("t").desc(), F.col("id").asc()]
    got = rank_within_groups(df, "g", order, partitions=6)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(tuple, got.select("g", "id", "rank").collect())) == \
        sorted(map(tuple, want.select("g", "id", "rank").collect()))

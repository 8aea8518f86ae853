import pytest

from marquee.queries import catalog as q
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.ingest_catalog, q.INGESTED_CATALOG_SQL),
    (q.catalog_quality_report, q.CATALOG_QUALITY_REPORT_SQL),
    (q.list_movies, q.LIST_MOVIES_SQL),
    (q.top_movies_per_genre, q.TOP_MOVIES_PER_GENRE_SQL),
    (q.popularity_scores, q.POPULARITY_SCORES_ONLY_SQL),
    (q.overall_trending, q.OVERALL_TRENDING_SQL),
    (q.genre_trending, q.GENRE_TRENDING_SQL),
    (q.quality_scores, q.QUALITY_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql)

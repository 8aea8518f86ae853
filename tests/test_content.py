import pytest

from marquee.operators import features
from marquee.queries import content as q
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (q.tfidf_features, q.TFIDF_FEATURES_SQL),
    (q.movie_keywords, q.MOVIE_KEYWORDS_SQL),
    (q.genre_features, q.GENRE_FEATURES_SQL),
    (q.item_features, q.ITEM_FEATURES_SQL),
    (q.content_similarity, q.CONTENT_SIMILARITY_SQL),
    (q.content_recommendations, q.CONTENT_RECOMMENDATIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck_for(data_dir), sql, tol=1e-6)


def test_stop_words_go_whole_and_in_any_case(spark):
    catalog = spark.createDataFrame([(1, "The cat the dog"), (2, "cat theatre"), (3, None), (4, "the THE")], "movie_id long, overview string")
    weights = features.tfidf_features(catalog, 2, ["THE", "Dog"]).collect()
    assert {(r.movie_id, r.term) for r in weights} == {(1, "cat"), (2, "cat"), (2, "theatre")}
    assert next(r.weight for r in weights if r.movie_id == 1) == pytest.approx(1)

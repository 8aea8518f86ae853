"""Deliveries with odd text, unreadable values and missing columns; all rows are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from marquee.schemas import TABLES
from marquee.sources.imports import Delivery, import_ratings, match_by_title, read_delivery


def test_text_comes_through_unchanged(spark, tmp_path):
    titles = ['a "quoted", title', "two\nlines", " blanks ", "back\\slash\\", "日本", ""]
    quoted = "\n".join(f'{i},"{t.replace(chr(34), 2 * chr(34))}",x' for i, t in enumerate(titles))
    (tmp_path / "movies.csv").write_text(f"id,name,more\n{quoted}\n9,,x\n", encoding="utf-8")
    rows = read_delivery(spark, Delivery(f"{tmp_path}/movies.csv", "csv", {"movie_id": "id", "title": "name"}), TABLES["movies"])
    assert {r.movie_id: r.title for r in rows.collect()} == {**dict(enumerate(titles)), 9: None}


def test_unreadable_rows_go_to_the_quarantine(spark, tmp_path):
    (tmp_path / "r.csv").write_text("time,score,item,user\n2026-01-01 00:00:00.000001,4.5,9007199254740993,1\nlater,4,2,1\n,4,x,1\n")
    (tmp_path / "r.json").write_text('{"u": 9223372036854775807, "m": 3, "r": "9", "t": "2026-01-01T00:00:00"}\n'
                                     '{"t": "2026-01-01T00:00:00", "r": 2, "m": 3, "u": 5, "other": [1]}\n')
    names = ["user_id", "movie_id", "rating", "rated_at"]
    got = import_ratings(spark, [Delivery(f"{tmp_path}/r.csv", "csv", dict(zip(names, ["user", "item", "score", "time"]))),
                                 Delivery(f"{tmp_path}/r.json", "json", dict(zip(names, "umrt")))])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 9007199254740993, 4.5, datetime(2026, 1, 1, 0, 0, 0, 1)),
                                                       (5, 3, 2.0, datetime(2026, 1, 1))]
    rejected = spark.read.parquet(got.inputFiles()[0].rsplit("/", 2)[0] + "/quarantine")
    assert sorted(r.reject_reason for r in rejected.collect()) == ["out_of_range", "unreadable: movie_id", "unreadable: rated_at"]


def test_a_mapping_to_a_missing_column_is_an_error(spark, tmp_path):
    (tmp_path / "r.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="stars"):
        read_delivery(spark, Delivery(f"{tmp_path}/r.csv", "csv", {"user_id": "a", "rating": "stars"}), TABLES["ratings"])


def test_large_ratings_files_are_split(spark, tmp_path):
    (tmp_path / "r.csv").write_text("u,m,note\n" + "".join(f"{i},{i % 7},x\n" for i in range(20_000)))
    (tmp_path / "notes.csv").write_text('u,m,note\n1,2,"two\nlines"\n3,4,x\n')
    columns = {"user_id": "u", "movie_id": "m"}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        rows = read_delivery(spark, Delivery(f"{tmp_path}/r.csv", "csv", columns), TABLES["ratings"])
        assert rows.rdd.getNumPartitions() > 5
        assert rows.filter("unreadable is null").distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    notes = read_delivery(spark, Delivery(f"{tmp_path}/notes.csv", "csv", columns, multiline=True), TABLES["ratings"])
    assert sorted((r.user_id, r.movie_id) for r in notes.collect()) == [(1, 2), (3, 4)]


def test_movies_of_others_are_matched_by_title_and_year(spark):
    catalog = spark.createDataFrame([(5, "Dune", "2021-01-01"), (3, "DUNE", "2021-05-01"), (1, "Dune", "1984-01-01"), (7, "Dune", None),
                                     (8, "1984 (1984)", "1984-10-10")], "movie_id long, title string, release_date string").withColumn(
                                         "release_date", F.to_date("release_date"))
    movies = spark.createDataFrame([("a", "dune (2021)"), ("b", " Dune  (1984)"), ("c", "dune"), ("d", "dune (2021) "), ("e", "dune (1999)"),
                                    ("f", "1984 (1984) (1984)"), ("g", None), ("a", "dune (2021)")], "source_id string, name string")
    assert sorted(map(tuple, match_by_title(movies, catalog).collect())) == [("a", 3), ("b", 1), ("f", 8)]

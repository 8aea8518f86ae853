"""Wrong settings are reported, not worked around."""

from types import SimpleNamespace

import pytest

from marquee.queries.catalog import ingest_catalog
from marquee.session import check_settings, shared_dir


def test_another_time_zone_is_refused(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        with pytest.raises(ValueError, match="UTC"):
            shared_dir(spark)
        with pytest.raises(ValueError, match="UTC"):
            ingest_catalog(spark, small_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_cluster_needs_a_shared_folder():
    def session(master, folder):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, getConf=lambda: {"spark.checkpoint.dir": folder})
        return SimpleNamespace(conf={"spark.sql.session.timeZone": "UTC"}, sparkContext=context)

    check_settings(session("local[4]", None))
    check_settings(session("spark://host:7077", "s3a://bucket/shared"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        check_settings(session("spark://host:7077", None))

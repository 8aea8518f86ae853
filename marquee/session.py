"""Session construction and shared scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: UTC everywhere and adaptive execution with
# skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "marquee", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a local session with the settings the jobs assume.

    On a cluster, submit with the same ``DEFAULT_CONF`` instead.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def check_settings(spark: SparkSession) -> None:
    """Raise if the session isn't set up as the jobs need it.

    Days, hours and log times are UTC.  Executors on other machines read what
    a job keeps, so a cluster needs ``spark.checkpoint.dir`` on shared storage.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone.removeprefix("Etc/") not in ("UTC", "GMT", "UCT", "Universal", "Zulu", "Z", "+00:00"):
        raise ValueError(f"spark.sql.session.timeZone is {zone}; the jobs need UTC")
    sc = spark.sparkContext
    if not (sc.master.startswith("local[") or sc.master == "local" or sc.getCheckpointDir()
            or sc.getConf().get("spark.checkpoint.dir")):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Where it is unset, which only a local session may leave it, a new local
    folder is registered as the session's checkpoint folder, so later calls in
    the same session agree.
    """
    check_settings(spark)
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if not path:
        path = tempfile.mkdtemp(prefix="marquee-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    path = f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path

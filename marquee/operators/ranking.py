"""Top-k per group.

``row_number() <= k`` over a window is planned by Spark as a group limit that
runs before and after the shuffle, so even a group holding a large share of
the rows ships at most k rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int | Column | None, partition_by: Sequence[str],
          order_by: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_by`` order, numbered 1..k.

    ``k`` may be a column (a per-row limit such as a requested list length) or
    None (number every row, keep all).  ``order_by`` must end with a unique
    key so the result is deterministic.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is None:
        return ranked
    limit = k if isinstance(k, Column) else F.lit(k)
    return ranked.filter(F.col(rank_col) <= limit)


def global_top_k(df: DataFrame, k: int, order_by: Sequence[Column],
                 rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    Planned as a take-ordered (each task keeps its own k best, one task merges
    k per input partition), never as a full sort of the input.
    """
    head = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return head.withColumn(rank_col, F.row_number().over(w))


def range_partitioned(df: DataFrame, partitions: int, *order: Column | str) -> DataFrame:
    """``df`` range-partitioned on ``order`` with its partition number stored in ``_p``.

    The partition number is written out with a reliable checkpoint (the
    session's shared checkpoint folder): range bounds come from sampling,
    and input order after a shuffle is not deterministic, so recomputing the
    partitioning could place a row differently.  Stored, every later use and
    every retried task sees the same value.
    """
    from marquee.session import shared_dir

    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *order).withColumn("_p", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def dense_index(df: DataFrame, key: str, index_col: str = "idx", partitions: int | None = None) -> DataFrame:
    """Number the distinct values of ``key`` 0, 1, 2, ... in ascending order.

    The values are range-partitioned (balanced by sampling), each partition
    numbers its own rows, and the per-partition counts (one row per
    partition) give each partition its offset, so no single task sees every
    value.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = range_partitioned(df.select(key).distinct(), n, key)
    local = keys.withColumn("_i", F.row_number().over(Window.partitionBy("_p").orderBy(key)) - 1)
    sizes = keys.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_p", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_o"))
    return local.join(F.broadcast(offsets), "_p").select(
        key, (F.col("_o") + F.col("_i")).cast("int").alias(index_col))


def rank_within_groups(df: DataFrame, group: str, order_by: Sequence[Column], rank_col: str = "rank",
                       partitions: int | None = None) -> DataFrame:
    """row_number() over (partition by ``group`` order by ``order_by``), without
    putting a large group in one task.

    Rows are range-partitioned on (group, order), so a group with a large
    share of the rows spans several partitions.  Each partition ranks its own
    rows; the row counts per (partition, group), at most one row per
    partition for any group, give every partition's offset within its group.
    ``order_by`` must end with a unique key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = range_partitioned(df, n, F.col(group), *order_by)
    local = ranged.withColumn("_i", F.row_number().over(Window.partitionBy("_p", group).orderBy(*order_by)))
    sizes = ranged.groupBy("_p", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_p", group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_o"))
    return local.join(offsets, ["_p", group]).withColumn(
        rank_col, (F.col("_o") + F.col("_i")).cast("int")).drop("_p", "_i", "_o")


def numbered(df: DataFrame, order_by: Sequence[Column], position_col: str = "position") -> DataFrame:
    """All rows numbered 1, 2, 3, ... in ``order_by`` order, without putting them into one task."""
    return rank_within_groups(df.withColumn("_all", F.lit(0)), "_all", order_by, position_col).drop("_all")


def first_unseen(wanted: DataFrame, seen: DataFrame, positions: DataFrame, key: str) -> DataFrame:
    """For each ``key`` the first ``need`` movies of a common order that it hasn't seen.

    ``wanted`` has the key and ``need``, ``seen`` the key and movie_id,
    ``positions`` movie_id and its position from 1.  With r_1 < r_2 < ... the
    positions that a key has seen, r_i - i unseen movies stand before the i-th
    of them, so the j-th unseen movie stands at j plus the number of i with
    r_i - i < j.  Nothing longer than ``need`` is gathered per key.  Adds nth
    (from 1) and movie_id to the columns of ``wanted``.
    """
    places = seen.join(positions, "movie_id").select(key, "position").distinct()
    nth_seen = F.row_number().over(Window.partitionBy(key).orderBy("position"))
    skips = (places.withColumn("before", F.col("position") - nth_seen).join(wanted.select(key, "need"), key)
             .filter(F.col("before") < F.col("need")).groupBy(key, "before").agg(F.count(F.lit(1)).alias("n"))
             .groupBy(key).agg(F.collect_list(F.struct("before", "n")).alias("skips")))
    places = wanted.filter("need > 0").join(skips, key, "left").withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("need"))))
    skipped = F.aggregate(F.coalesce("skips", F.array().cast("array<struct<before: int, n: bigint>>")), F.lit(0).cast("long"),
                          lambda total, s: total + F.when(s["before"] < F.col("nth"), s["n"]).otherwise(0))
    return places.withColumn("position", (F.col("nth") + skipped).cast("int")).drop("skips").join(
        positions.select("movie_id", "position"), "position").drop("position")

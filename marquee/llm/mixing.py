"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  A source is taken whole as often as the
budget allows; the rest of its budget is filled in the order of exponential
keys, ``-ln(u) / quality`` with a uniform ``u`` drawn from a hash of the
document, so that better documents tend to come first.  The order is reduced
to one row per source: the key at which its budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.joins import spread_join
from marquee.llm.storage import stored, table
from marquee.operators.ranking import dense_index, range_partitioned

MOST_EPOCHS = 3
LEAST_QUALITY = 1e-6
WEIGHTS = (1, 2, 3)  # of the sources in the order of their names, repeating


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def text_quality(text: Column, words: Column) -> Column:
    """A weight in (0, 1], lower the more capitals, digits and marks stand side by side in a text."""
    runs = F.coalesce(F.regexp_count(text, F.lit(r"[^\p{Ll}\s]{2,}+")), F.lit(0))
    return 1 / (1 + 4 * runs / F.greatest(words, F.lit(1)))


def _keyed(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """Each document (``_doc``, a struct of its columns) with its source's sort key, size and exponential key.

    A ``quality`` that is null or not above zero counts as the least there is.
    """
    hashed = F.xxhash64("_doc.doc_id", "_doc.text", F.lit(17))
    uniform = (F.shiftrightunsigned(hashed, 11) + 0.5) / F.lit(2.0 ** 53)
    # Sources sort by code point, a missing one last.
    source = F.coalesce(F.concat(F.lit("0"), "_doc.source"), F.lit("1"))
    given = F.lit(None).cast("double") if quality is None else F.when(
        (quality > LEAST_QUALITY) & ~F.isnan(quality), quality).otherwise(LEAST_QUALITY)
    return (docs.select(F.struct("*").alias("_doc"), given.alias("_quality"))
            .select("_doc", "_quality", source.alias("_source"), word_count(F.col("_doc.text")).alias("_size"), uniform.alias("_u"))
            .withColumn("_key", -F.log("_u") / (
                text_quality(F.col("_doc.text"), F.col("_size")) if quality is None else F.col("_quality")))
            .drop("_u", "_quality"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take from each source (``_source``, ``_total``): ``_target``.

    The sources share the words of all in proportion to their weights.  A
    target stops at ``MOST_EPOCHS`` times its source, and the others share what
    is left, so that every target is either that limit or a common level times
    the source's weight.
    """
    order = dense_index(sizes, "_source")
    cycle = F.array(*map(F.lit, WEIGHTS))
    weighted = stored(sizes.join(order, "_source").select(
        "_source", "_total", F.element_at(cycle, F.col("idx") % len(WEIGHTS) + 1).alias("_weight")), "source-weights")
    limit, level = MOST_EPOCHS * F.col("_total"), 0.0
    while True:
        full = limit <= level * F.col("_weight")
        row = weighted.agg(F.sum("_total").alias("all"), F.sum(F.when(full, limit)).alias("full"),
                           F.sum(F.when(~full, F.col("_weight"))).alias("weight")).first()
        raised = ((row["all"] or 0) - (row["full"] or 0)) / row["weight"] if row["weight"] else level
        if raised <= level:
            break
        level = raised
    return weighted.select("_source", "_total", F.least(limit.cast("double"), level * F.col("_weight")).alias("_target"))


def source_budgets(keyed: DataFrame) -> DataFrame:
    """One row per source: its target, whole epochs, the key that ends the fractional one, and the words left there.

    ``keyed`` has ``_source``, ``_key`` and ``_size``.  Documents are ranged by
    source and key, so that a large source spans many tasks; each task adds up
    its own words, and the sums of earlier tasks are added to them.
    """
    targets = source_targets(keyed.groupBy("_source").agg(F.sum("_size").alias("_total")))
    # Rounded first: a target just below a whole number of epochs is that number, with no rest.
    words = F.round("_target").cast("long")
    epochs = F.when(F.col("_total") > 0, F.floor(words / F.col("_total"))).otherwise(0)
    targets = targets.withColumn("_epochs", epochs).withColumn("_rest", words - F.col("_epochs") * F.col("_total"))
    # Repeated rows share a key and are taken alike.
    keys = keyed.groupBy("_source", "_key").agg(F.sum("_size").alias("_size"), F.count(F.lit(1)).alias("_alike"))
    tasks = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = range_partitioned(keys, tasks, "_source", "_key")
    earlier = Window.partitionBy("_source").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_p", "_source").agg(F.sum("_size").alias("_sum")).select(
        "_p", "_source", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier")).join(
        targets.select("_source", "_rest"), "_source")
    within = Window.partitionBy("_p", "_source").orderBy("_key").rowsBetween(Window.unboundedPreceding, 0)
    reached = ranged.withColumn("_reached", F.sum("_size").over(within)).join(sums, ["_p", "_source"]).withColumn(
        "_before", F.col("_earlier") + F.col("_reached") - F.col("_size"))
    last = (reached.filter((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_size") > F.col("_rest")))
            .select("_source", F.col("_key").alias("_last"),
                    F.floor((F.col("_rest") - F.col("_before")) / F.col("_alike")).alias("_part")))
    return targets.join(last, "_source", "left")


def _extra_words() -> Column:
    """Words of the fractional epoch that a document gives: all before the last key, a part at it."""
    return (F.when(F.col("_last").isNull(), 0).when(F.col("_key") < F.col("_last"), F.col("_size"))
            .when(F.col("_key") == F.col("_last"), F.col("_part")).otherwise(0))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mixed corpus takes, repeats counted.

    A null text has no words, and a null source is a source of its own.
    Documents without words, and sources of such documents, give none.
    """
    keyed = stored(_keyed(table(spark, tables_dir, "documents")).select(
        F.col("_doc.doc_id").alias("doc_id"), "_source", "_size", "_key"), "document-keys")
    mixed = spread_join(keyed, source_budgets(keyed), ["_source"], ["_key"])
    return mixed.select("doc_id", F.col("_size").alias("size"), F.col("_total").alias("source_size"),
                        F.col("_target").alias("target"),
                        (F.col("_epochs") * F.col("_size") + _extra_words()).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """``docs`` mixed to the sources' targets: a row for each time that a document is taken.

    Documents stay whole: the one in which a budget ends is taken once more if
    at least half of it fits.  All columns are kept as they are.  ``quality``
    weighs the documents of a source; without it the marks in a text do.
    """
    # Keys are written once, so that both uses of them agree whatever computes the quality.
    keyed = stored(_keyed(docs, quality), "keyed-documents")
    budgets = stored(source_budgets(keyed.drop("_doc")), "source-budgets")
    times = F.col("_epochs") + F.when((F.col("_size") > 0) & (2 * _extra_words() >= F.col("_size")), 1).otherwise(0)
    repeats = F.explode(F.array_repeat(F.lit(0), times.cast("int")))
    return spread_join(keyed, budgets, ["_source"], ["_key"]).select("_doc", repeats).select("_doc.*")

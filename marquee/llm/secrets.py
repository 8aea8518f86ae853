"""Secrets in texts, and whether the corpus shows them to be somebody's own.

Patterns give candidates with their places.  The values are then counted over
the whole corpus: one that many owners or many documents show is a copied
example, one that stays in a few places looks like a live credential.  Shapes of well-known
services' tokens are reported only in the second case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.joins import spread_join
from marquee.llm.storage import stored, table

# Owners and documents that a live credential may be seen with.
MOST_OWNERS = 2
MOST_DOCUMENTS = 10

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_ASSIGNED = 8
# Kind, pattern of the whole span; in the order in which spans at one place are listed, after assigned values.
SHAPES = {
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
    "service": r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{20,}|AIza[A-Za-z0-9_-]{35}"
               r"|[rs]k_live_[A-Za-z0-9]{16,}|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
}
KINDS = ["assign", *SHAPES]
BASE = 3  # kinds that are reported whoever shows them
_SPAN = "array<struct<start: int, kind: int, end: int, value: string>>"


def _matches(text: Column, kind: int, pattern: str, value: int = 0) -> Column:
    """The matches of ``pattern`` in order: kind, number, characters since the match before, size, and a group's text."""
    every = lambda group: F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    return F.transform(F.arrays_zip(gaps.alias("gap"), every(0).alias("span"), every(value).alias("value")),
                       lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("nth"), m["gap"].alias("gap"),
                                             F.char_length(m["span"]).alias("size"), m["value"].alias("value")))


def secret_spans(texts: DataFrame) -> DataFrame:
    """All candidates in texts (``_row``, ``_text`` and other columns, which stay): start, kind (a place in ``KINDS``), end and value.

    A match starts behind all gaps and matches before it, so their running sum
    over a text's matches of one kind gives the places.
    """
    text = F.col("_text")
    found = [_matches(text, 0, ASSIGNED, 2), *(_matches(text, kind, p) for kind, p in enumerate(SHAPES.values(), start=1))]
    others = [c for c in texts.columns if c != "_text"]
    rows = texts.select(*others, F.explode(F.concat(*found)).alias("_match")).filter("_match.size is not null").select(*others, "_match.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("_row", "kind").orderBy("nth")).cast("int")
    placed = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("size"))
    wanted = (F.col("kind") != 0) | (F.char_length("value") >= LEAST_ASSIGNED)
    return placed.filter(wanted).select(*others, F.struct("start", "kind", "end", "value").alias("_span"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def ownership(candidates: DataFrame) -> DataFrame:
    """In how many documents and with how many owners each ``_value`` is seen.

    ``candidates`` has ``_value``, ``_owner`` and ``_row``, the document's number.
    """
    held = candidates.distinct().groupBy("_value", "_owner").agg(F.count(F.lit(1)).alias("_documents"))
    return held.groupBy("_value").agg(F.count(F.lit(1)).alias("_owners"), F.sum("_documents").alias("_documents"))


def find_secrets(docs: DataFrame, owner: str = "source", most_owners: int = MOST_OWNERS,
                 most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """Each document (``_doc``, a struct of its columns) with its spans: ``_base``, ``_added`` and ``_live``.

    ``_base`` holds the spans of the basic kinds, ``_added`` those of service
    tokens that at most ``most_owners`` owners show in at most
    ``most_documents`` documents, ``_live`` those of either that are as rare.  A null text has none; a missing owner counts as
    one owner.
    """
    text = F.coalesce("_doc.text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("_doc"))
    suspect = text.rlike("|".join(f"(?:{p})" for p in [*SHAPES.values(), ASSIGNED]))
    lists = ("_base", "_added", "_live")
    none = F.array().cast(_SPAN)
    clean = keyed.filter(~suspect).select("_doc", *(none.alias(c) for c in lists))
    found = stored(keyed.filter(suspect).withColumn("_row", F.monotonically_increasing_id()), "suspects")
    owned = found.select("_row", F.coalesce(F.col("_doc")[owner].cast("string"), F.lit("")).alias("_owner"), text.alias("_text"))
    spans = stored(secret_spans(owned).withColumn("_value", F.sha2("_span.value", 256)), "secrets")
    few = (F.col("_owners") <= most_owners) & (F.col("_documents") <= most_documents)
    rare = ownership(spans.select("_value", "_owner", "_row")).filter(few).select("_value", F.lit(True).alias("_rare"))
    marked = spread_join(spans, rare, ["_value"], ["_row", "_span"], "left")
    base, live = F.col("_span.kind") < BASE, F.coalesce("_rare", F.lit(False))
    chosen = zip(lists, (base, ~base & live, live))
    by_text = marked.groupBy("_row").agg(*(F.array_sort(F.collect_list(F.when(c, F.col("_span")))).alias(name) for name, c in chosen))
    return found.join(by_text, "_row", "left").select("_doc", *(F.coalesce(c, none).alias(c) for c in lists)).unionByName(clean)


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each kind every document shows, where they stand, and which look live."""
    found = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
    count = lambda kind: F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "_doc.doc_id", *(count(i).alias(f"n_{name}") for i, name in enumerate(KINDS[:BASE])),
        F.sha2(listed(F.col("_base")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("_base", "_added"))).alias("spans"), listed(F.col("_live")).alias("live_spans"))

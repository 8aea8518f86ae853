"""Licence passages in texts, by the Dice coefficient over word bigrams.

Lines, paragraphs, whole texts and runs of words within them are compared with
the passages of known licences.  Two bounds spare most comparisons without losing a match: a
passage can only be similar to texts of about its own number of bigrams, and a
text that is similar to any passage holds one of a few words that the
passages' bigrams can't do without.

Some licences differ in a word or two.  Words count for a licence only if no
passage of another one fits them better.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.license_texts import PASSAGES, VERSIONS
from marquee.llm.storage import stored, table

LEAST_SIMILARITY = 0.8
PARAGRAPH_END = r"\n[^\p{L}\p{N}]*\n"
# Words that most English texts hold.
COMMON = frozenset("a an and any are as at be but by for from if in is it may not of on or that the this to under was with "
                   "without you".split())


def passage_bigrams(text: str) -> set[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return {f"{a} {b}" for a, b in zip(words, words[1:])}


def similar_sizes(size: int, least: float) -> range:
    """Numbers of bigrams with which a Dice coefficient of ``least`` to ``size`` bigrams is possible."""
    share = Fraction(str(least)) / (2 - Fraction(str(least)))
    return range(math.ceil(size * share), math.floor(size / share) + 1)


def rivals(passages: list[tuple[str, set[str]]], least: float) -> list[dict[str, list[list[str]]]]:
    """For each passage, those of other licences (by name) to which a text that is similar to it can be similar too.

    The Jaccard distance is a metric, so two passages near one text are at most twice as far from each other.
    """
    nearest = 2 * least / (2 - least) - 1
    found: list[dict[str, list[list[str]]]] = []
    for name, a in passages:
        near = [(other, sorted(b)) for other, b in passages if other != name and len(a & b) >= nearest * len(a | b)]
        found.append({other: [b for o, b in near if o == other] for other, _ in near})
    return found


def needed_words(passages: list[set[str]], least: float) -> list[str]:
    """Words of which every text that is similar to any passage holds at least one.

    A similar text shares at least the share of a passage's bigrams that
    ``similar_sizes`` starts with.  Words are added until the bigrams without
    any of them are fewer than that; words that later ones made needless are taken out.
    """
    chosen: set[str] = set()
    open_ = [(p, similar_sizes(len(p), least)[0]) for p in passages]
    while True:
        rest = [[b for b in p if not chosen & set(b.split())] for p, _ in open_]
        uncovered = Counter(w for bigrams, (_, fewest) in zip(rest, open_) if len(bigrams) >= fewest
                            for b in bigrams for w in set(b.split()))
        if not uncovered:
            break
        # Long words are rare in other texts.
        chosen.add(max(uncovered, key=lambda w: (w not in COMMON, min(len(w), 7), uncovered[w], w)))
    for word in sorted(chosen):
        if all(sum(not (chosen - {word}) & set(b.split()) for b in p) < fewest for p, fewest in open_):
            chosen.remove(word)
    return sorted(chosen)


def word_pairs(text: Column) -> Column:
    """The pairs of neighbouring words in their order, in lower case and without marks."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    # Within a lambda the words of a text are split once, not for every mention.
    pairs = F.transform(F.array(words), lambda w: F.zip_with(
        F.slice(w, 1, F.size(w) - 1), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b)))
    return F.get(pairs, F.lit(0))


def dice(bigrams: Column, known: Column) -> Column:
    return 2 * F.size(F.array_intersect(bigrams, known)) / (F.size(bigrams) + F.size(known))


def closest(matches: DataFrame, similarity_to: Callable[[Column], Column]) -> DataFrame:
    """``matches`` to which no rival passage is closer; ``_sure`` where none is as close either."""
    rival = F.coalesce(F.array_max(F.transform("_rivals", similarity_to)), F.lit(0.0))
    return (matches.withColumn("_rival", rival).filter(F.col("similarity") >= F.col("_rival"))
            .withColumn("_sure", F.col("similarity") > F.col("_rival")))


def similar_runs(texts: DataFrame, known: list[tuple[str, set[str]]], others: list[list[list[str]]], least: float) -> DataFrame:
    """The similarities of runs of words to passages that are as long.

    ``texts`` has ``_row``, ``doc_id`` and ``_text``.  Runs start with a bigram
    of the passage, and no rival passage fits the words from there on better.
    Only texts that hold enough of a passage's bigrams, in whatever places, are
    searched for it.
    """
    passages = texts.sparkSession.createDataFrame(
        [(i, name, sorted(bigrams), similar_sizes(len(bigrams), least)[0], other, max(map(len, [bigrams, *other])))
         for i, ((name, bigrams), other) in enumerate(zip(known, others))],
        "_passage int, license string, _known array<string>, _fewest int, _rivals array<array<string>>, _longest int")
    every = F.array(*map(F.lit, sorted(set().union(*(bigrams for _, bigrams in known)))))
    held = (texts.filter(F.regexp_count("_text", F.lit(r"[\p{L}\p{N}]++")) > 1)
            .select("_row", "doc_id", word_pairs(F.col("_text")).alias("_pairs"))
            .withColumn("_held", F.array_intersect("_pairs", every))
            .join(F.broadcast(passages), F.size(F.array_intersect("_held", "_known")) >= F.col("_fewest")))
    starts = F.filter(F.sequence(F.lit(1), F.size("_pairs")), lambda i: F.array_contains("_known", F.get("_pairs", i - 1)))
    runs = F.explode(F.transform(starts, lambda i: F.slice("_pairs", i, F.col("_longest"))))
    run_dice = lambda known: dice(F.array_distinct(F.slice("_run", 1, F.size(known))), known)
    similar = (held.select("_row", "doc_id", "license", "_passage", "_known", "_rivals", runs.alias("_run"))
               .withColumn("similarity", run_dice(F.col("_known"))).filter(F.col("similarity") >= least))
    return closest(similar, run_dice).select("_row", "doc_id", "license", "_passage", "similarity", "_sure")


def find_licenses(docs: DataFrame, passages: dict[str, list[str]] = PASSAGES, least: float = LEAST_SIMILARITY,
                  versions: dict[str, list[str]] = VERSIONS) -> DataFrame:
    """The licences that each document shows, by its ``doc_id`` and ``text``; other columns are ignored.

    One row for each document and licence, with the highest similarity of any
    of its passages and how many of the document's parts are similar to one:
    lines, paragraphs and the whole text, or else passages that stand within
    them.  Lines without letters and digits, such as empty lines of a comment,
    part paragraphs.

    A part or run counts for the licence whose passage is closest to it.  Where
    several are equally close, those of them count that the document also names
    without doubt, or else all.  A name in ``versions`` is left out where one
    of its versions is found.  The order of bigrams doesn't count, so two
    notices without a word between them can show a third licence.

    Documents without a licence, and null texts, have no row; repeated documents
    have rows of their own.
    """
    known = [(name, passage_bigrams(text)) for name, texts in passages.items() for text in texts]
    by_name = rivals(known, least)
    others = [[b for texts in near.values() for b in texts] for near in by_name]
    sized = docs.sparkSession.createDataFrame(
        [(size, name, sorted(bigrams), other) for (name, bigrams), other in zip(known, others)
         for size in similar_sizes(len(bigrams), least)],
        "_size int, license string, _known array<string>, _rivals array<array<string>>")
    text = F.col("_doc.text")
    holds = F.lower(text).rlike(f"(?<![a-z0-9])(?:{'|'.join(needed_words([b for _, b in known], least))})")
    parts = F.array_distinct(F.concat(F.split("_text", "\n"), F.split("_text", PARAGRAPH_END), F.array("_text")))
    texts = stored(docs.select(F.struct("*").alias("_doc")).filter(holds).select(
        F.monotonically_increasing_id().alias("_row"), F.col("_doc.doc_id").alias("doc_id"), text.alias("_text")), "license-texts")
    found = (texts.select("_row", "doc_id", F.explode(parts).alias("_part"))
             .filter(F.regexp_count("_part", F.lit(r"[\p{L}\p{N}]++")) > 1)
             .withColumn("_bigrams", F.array_distinct(word_pairs(F.col("_part")))).withColumn("_size", F.size("_bigrams"))
             .join(F.broadcast(sized), "_size"))  # as many rows as the passages allow sizes, whatever the texts
    similar = found.withColumn("similarity", dice(F.col("_bigrams"), F.col("_known"))).filter(F.col("similarity") >= least)
    similar = closest(similar, lambda passage: dice(F.col("_bigrams"), passage))
    runs = similar_runs(texts, known, others, least)
    both = similar.select("_row", "doc_id", "license", "similarity", "_sure", F.xxhash64("_part").alias("_part")).unionByName(
        runs, allowMissingColumns=True)
    n_parts = F.coalesce(F.nullif(F.size(F.collect_set("_part")), F.lit(0)), F.size(F.collect_set("_passage"))).cast("long")
    best = both.groupBy("_row", "doc_id", "license").agg(
        F.max("similarity").alias("similarity"), n_parts.alias("n_parts"), F.max("_sure").alias("_sure"))
    related = {name: {other for (n, _), near in zip(known, by_name) if n == name for other in near} for name in passages}
    # At most one row for each licence meets in a document's window.
    document = Window.partitionBy("_row")
    best = (best.withColumn("_all", F.collect_set("license").over(document))
            .withColumn("_named", F.collect_set(F.when(F.col("_sure"), F.col("license"))).over(document)))
    in_doubt = ~F.col("_sure") & F.arrays_overlap("_named", names_of(related))
    return best.filter(~in_doubt & ~F.arrays_overlap("_all", names_of(versions))).drop("_row", "_sure", "_all", "_named")


def names_of(names: dict[str, Iterable[str]]) -> Column:
    """The names that belong to a row's licence, or none."""
    chosen = F.lit(None)
    for name, others in names.items():
        chosen = F.when(F.col("license") == name, F.array(*map(F.lit, sorted(others))).cast("array<string>")).otherwise(chosen)
    return F.coalesce(chosen, F.array().cast("array<string>"))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence that a document shows, with the similarity of its closest passage."""
    return find_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))

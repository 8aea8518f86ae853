"""Fill-in-the-middle training texts: a text's middle moves behind its end.

A text is cut into units, by default its code points.  One count gives their
number, and one match of a pattern made for the row captures prefix, middle
and suffix by counted possessive quantifiers, which never backtrack; the
replacement puts the three in their new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.storage import table

CODE_POINT = r"[\x{0}-\x{10FFFF}]"
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM = 90  # percent of the texts that may be changed
SUFFIX_FIRST = 20  # percent of those that begin with their suffix

# The order of prefix (1), middle (2) and suffix (3) behind their marks, and the order back from there.
FORMS = {
    "psm": (f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", f"{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*+)", "$1$3$2"),
    "spm": (f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2", f"{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*+)", "$2$3$1"),
}


def _draws(doc_id: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the document's id alone; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def infill(docs: DataFrame, seed: int = 1, unit: str = CODE_POINT) -> DataFrame:
    """``docs`` with ``infill``: a struct of n, form, prefix_chars, middle_chars and output.

    ``n`` counts the units, matches of the pattern ``unit`` that follow each
    other without a gap; ``form`` is psm, spm or plain.  Plain texts stay as
    they are: empty or null ones, those that hold a mark already, and a tenth
    of the others.  Their ``prefix_chars`` and ``middle_chars``, counted in
    units, are null.  Equal ids are cut alike where their texts have the same
    length; an existing column ``infill`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    first, second, plain, order = _draws(F.col("doc_id"), seed)
    n = F.regexp_count(text, F.lit(unit)).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((F.char_length(text) == 0) | marked | (plain % 100 >= PLAIN_FROM), "plain")
            .when(order % 100 < SUFFIX_FIRST, "spm").otherwise("psm"))
    counted = docs.withColumn("infill", F.struct(n.alias("n"), form.alias("form")))
    n, form = F.col("infill.n"), F.col("infill.form")
    cuts = [first % (n + 1), second % (n + 1)]
    placed = counted.withColumn("infill", F.struct(
        n.alias("n"), form.alias("form"),
        F.when(form != "plain", F.least(*cuts)).alias("prefix_chars"),
        F.when(form != "plain", F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars")))
    pattern = F.format_string(rf"\A((?:{unit}){{%d}}+)((?:{unit}){{%d}}+)((?s:.*+))\z",
                              F.col("infill.prefix_chars"), F.col("infill.middle_chars"))
    moved = F.regexp_replace(text, pattern, F.when(form == "spm", FORMS["spm"][0]).otherwise(FORMS["psm"][0]))
    output = F.when(form == "plain", text).otherwise(moved)
    return placed.withColumn("infill", F.col("infill").withField("output", output))


def restored(output: Column, form: Column) -> Column:
    """The text that ``infill`` turned into ``output``."""
    text = output
    for name, (_, pattern, back) in FORMS.items():
        text = F.when(form == name, F.regexp_replace(output, rf"(?s)\A{pattern}\z", back)).otherwise(text)
    return text


def infilled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut, with hashes of the training text and of the text rebuilt from it."""
    docs = infill(table(spark, tables_dir, "documents").select("doc_id", "text"))
    output, form = F.col("infill.output"), F.col("infill.form")
    return docs.select(
        "doc_id", "infill.n", "infill.form", "infill.prefix_chars", "infill.middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))

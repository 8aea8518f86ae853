"""From raw documents to packed training sequences.

Each stage works on all that the stage before it has kept: documents of low
quality go, lines that many documents share stay only where they first stand,
one document of each class of near duplicates stays, sources are mixed to their target weights, and the
tokens of what is left are packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.llm import lines, mixing, near_duplicates, packing, quality
from marquee.llm.storage import stored, table
from marquee.llm.tokens import tokenizer_json


def quality_model(spark: SparkSession, sf_dir: str) -> quality.FactorisationMachine:
    """The classifier, which learns from the labelled ones among all documents."""
    return quality.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier keeps."""
    return quality.keep_good(docs, quality_model(spark, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with each line that at least ten of them share only at its first place."""
    return lines.cleaned_documents(docs, keep_first=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of copies and near copies."""
    return near_duplicates.first_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their sources' target weights ask for, those that the classifier prefers first."""
    score = quality.scorer(spark, quality_model(spark, sf_dir))
    return mixing.mixed_documents(docs, score(docs["text"], docs["n_chars"]))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens (``ids``, little-endian 32-bit numbers) with their places in training sequences."""
    return packing.pack(docs, tokenizer_json(), keep_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each reading what the one before has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""Removal of lines that many documents share.

Only hashes move: every line becomes a 128-bit hash with its document and
position, rows are ranged by hash and document and sorted, and each task
streams over its runs of equal hashes.  A run that continues in another task
is decided once the tasks' counts of it are added up.  What comes back to the
texts is a compressed bitmap per document of the lines that it loses.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.joins import spread_join
from marquee.llm.storage import stored, table

LEAST_DOCUMENTS = 10
_WHITE = b" \t\n\x0b\x0c\r"
_RUN = ["_h1", "_h2"]
_ROW = ["_id", "_text"]


def line_hashes(rows: DataFrame) -> DataFrame:
    """Every line with something in it: the hash of its key, its document and its position.

    The key is the line without ASCII white space at its ends, with A-Z in lower case.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, owners, positions = [], [], []
            for i, text in enumerate(batch["_bytes"]):
                for position, line in enumerate(text.split(b"\n")):
                    if key := line.strip(_WHITE).lower():
                        hashes.append(hashlib.md5(key, usedforsecurity=False).digest())
                        owners.append(i)
                        positions.append(position)
            halves = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
            yield pd.DataFrame({"_h1": halves[:, 0], "_h2": halves[:, 1], "_id": batch["_id"].to_numpy()[owners],
                                "_text": batch["_text"].to_numpy()[owners], "_line": np.array(positions, dtype=np.int32)})

    return rows.mapInPandas(split, "_h1 long, _h2 long, _id long, _text long, _line int")


def _frequent(batches: Iterator[pd.DataFrame], least: int) -> Iterator[pd.DataFrame]:
    """The lines of sorted rows that at least ``least`` documents hold, or may hold.

    A run of equal hashes within a batch is decided at once.  The first and
    last run of a batch may go on in another batch or task: their lines stay
    ``_open``.  ``_new`` is 1 where a run comes to another document, and
    ``_first`` marks the place at which a run starts in its batch.
    """
    before = None
    for batch in batches:
        columns, positions = batch[[*_RUN, *_ROW]].to_numpy(), batch["_line"].to_numpy()
        new = np.ones(len(columns), dtype=bool)
        new[1:] = (columns[1:] != columns[:-1]).any(axis=1)
        new[0] = before is None or (columns[0] != before).any()
        before = columns[-1]
        starts = np.concatenate([[0], np.flatnonzero((columns[1:, :2] != columns[:-1, :2]).any(axis=1)) + 1])
        sizes = np.diff([*starts, len(columns)])
        opened = np.zeros(len(starts), dtype=bool)
        opened[[0, -1]] = True
        kept = np.repeat(opened | (np.add.reduceat(new, starts, dtype=np.int64) >= least), sizes)
        start = np.repeat(starts, sizes)
        # Repeated rows have the first place in common.
        first = (columns == columns[start]).all(axis=1) & (positions == positions[start])
        yield batch.assign(_open=np.repeat(opened, sizes), _new=new.astype(np.int32), _first=first)[kept]


def lost_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """A compressed bitmap (``_lost``) for each document that loses lines.

    With ``keep_first`` a shared line stays at its first place by document and position.

    ``docs`` has the document's id and a hash of its text (``_id``, ``_text``)
    and the text itself (``_bytes``); rows that repeat both are one document.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = line_hashes(docs).repartitionByRange(tasks, *_RUN, *_ROW).sortWithinPartitions(*_RUN, *_ROW, "_line")
    found = stored(lines.mapInPandas(lambda batches: _frequent(batches, least),
                                     f"{', '.join(f'{c} long' for c in (*_RUN, *_ROW))}, _line int, _open boolean, _new int, _first boolean"),
                   "frequent-lines")
    opened = found.filter("_open")
    whole = opened.groupBy(*_RUN).agg(F.sum("_new").alias("_docs")).filter(F.col("_docs") >= least).select(*_RUN)
    closed = found.filter("not _open")
    if keep_first:
        place = F.struct(*_ROW, "_line")
        whole = whole.join(opened.filter("_first").groupBy(*_RUN).agg(F.min(place).alias("_kept")), _RUN)
        closed = closed.filter("not _first")
    shared = spread_join(opened, whole, _RUN, [*_ROW, "_line"])
    if keep_first:
        shared = shared.filter(place != F.col("_kept"))
    lost = closed.select(*_ROW, "_line").union(shared.select(*_ROW, "_line"))

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        return positions.map(_bitmap)

    return lost.groupBy(*_ROW).agg(F.collect_list("_line").alias("_lines")).select(*_ROW, bitmap("_lines").alias("_lost"))


def _bitmap(positions: np.ndarray) -> bytes:
    bits = np.zeros(int(max(positions)) + 1, dtype=bool)
    bits[positions] = True
    return zlib.compress(np.packbits(bits).tobytes(), 1)


def _without(text: str, lost: bytes | None) -> tuple[str, int, int]:
    """The lines of ``text`` whose bits aren't set, their number before, and how many went."""
    if lost is None:
        return text, text.count("\n") + 1, 0
    lines = text.split("\n")
    keep = np.ones(len(lines), dtype=bool)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(lost), np.uint8))[:len(lines)]
    keep[:len(bits)] = bits == 0
    return "\n".join(itertools.compress(lines, keep.tolist())), len(lines), int(len(lines) - keep.sum())


def without_shared_lines(docs: DataFrame, least: int = LEAST_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Each document (``_doc``, a struct of its columns) with ``_kept``: its text without shared lines.

    ``_kept`` holds text, n_lines (before) and n_dropped.  A line goes from
    every document if at least ``least`` documents hold its key, or from all
    places but the first with ``keep_first``; lines without any character but
    white space stay.  A null text is one empty line.
    """
    text = F.coalesce("_doc.text", F.lit(""))
    keyed = docs.select(F.struct("*").alias("_doc")).select(
        "_doc", F.coalesce("_doc.doc_id", F.lit(0)).cast("long").alias("_id"),
        F.xxhash64(F.isnull("_doc.doc_id"), text).alias("_text"))
    lost = lost_lines(keyed.select("_id", "_text", text.cast("binary").alias("_bytes")), least, keep_first)

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pd.Series, bitmaps: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t, b) for t, b in zip(texts, bitmaps)], columns=["text", "n_lines", "n_dropped"])

    return keyed.join(lost, _ROW, "left").select("_doc", kept(text, "_lost").alias("_kept"))


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document has and loses to others, and the hash of what stays."""
    cleaned = without_shared_lines(table(spark, tables_dir, "documents"))
    return cleaned.select("_doc.doc_id", "_kept.n_lines", "_kept.n_dropped", F.sha2("_kept.text", 256).alias("kept_sha256"))


def cleaned_documents(docs: DataFrame, keep_first: bool = False) -> DataFrame:
    """``docs`` with shared lines taken out of their texts and ``n_chars`` counted anew.

    With ``keep_first`` the first document that holds a shared line keeps it,
    so that no content is lost, however many copies of a text there are.
    """
    new = {"text": F.col("_kept.text"), "n_chars": F.char_length("_kept.text").cast("long")}
    return without_shared_lines(docs, keep_first=keep_first).select(*(new.get(c, F.col("_doc")[c]).alias(c) for c in docs.columns))

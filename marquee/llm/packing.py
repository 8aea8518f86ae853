"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest; all
pieces are then packed by best-fit decreasing: longest first, each into the
open sequence with the least room that still holds it.  Pieces of one length
are interchangeable, so the packing is decided on the number of pieces per
length, a table no longer than a sequence, and every piece finds its place by
its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored, table
from marquee.llm.tokens import WordTokenizer, tokenizer_json

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
_DOCUMENTS = 500  # whose tokens a task holds at once


class RoomTree:
    """A segment tree over remaining capacities that finds the least one in use from a given size up."""

    def __init__(self, most: int):
        self.size = 1 << (most + 1).bit_length()
        self.used = [False] * (2 * self.size)

    def set(self, capacity: int, used: bool) -> None:
        i = capacity + self.size
        self.used[i] = used
        while i > 1:
            i //= 2
            self.used[i] = self.used[2 * i] or self.used[2 * i + 1]

    def least_from(self, capacity: int) -> int | None:
        i = capacity + self.size
        while not self.used[i]:
            while i & 1:  # a right child: everything up to here is empty
                i //= 2
            if i == 0:
                return None
            i += 1
        while i < self.size:
            i = 2 * i if self.used[2 * i] else 2 * i + 1
        return i - self.size


def best_fit(pieces: dict[int, int], most: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Places for ``pieces[length]`` pieces of every length, as runs of equally filled sequences.

    Each row is (length, first rank, sequence, pieces per sequence, offset):
    from that rank on, pieces go in turn into that sequence and the following
    ones, so many into each, starting at the offset.  The result is that of
    placing piece by piece, at a cost that depends on the number of lengths.
    """
    runs, opened, tree, sequences = [], defaultdict(list), RoomTree(most), 0
    for length in sorted((n for n, count in pieces.items() if count), reverse=True):
        rank, left = 0, pieces[length]
        while left:
            room = tree.least_from(length)
            if room is None:
                room, each = most, most // length
                first, count = sequences, -(-left // each)
                sequences += count
            else:
                each = room // length
                first, count = opened[room].pop()
            # Once a piece is in, its sequence is the tightest for the next one, until it is full.
            full = min(count, left // each)
            rest = left - full * each if full < count else 0
            runs.append((length, rank, first, each, most - room))
            for start, n, filled in ((first, full, each), (first + full, int(rest > 0), rest),
                                     (first + full + (rest > 0), count - full - (rest > 0), 0)):
                if n:
                    opened[room - filled * length].append((start, n))
                    tree.set(room - filled * length, room > filled * length)
            tree.set(room, bool(opened[room]))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(runs, dtype=np.int64).reshape(-1, 5)


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """Every document's tokens and the end mark, in pieces of at most ``most`` tokens.

    ``tokenizer`` is the content of a tokenizer file.  Columns: doc_id, piece,
    start, length, ids_crc32, with ``keep_ids`` the ids as little-endian
    32-bit numbers, and _part and _nth: the task, and the piece's number among
    those of its length in that task.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long, _part int, _nth long"
    schema += ", ids binary" if keep_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, seen = _encoder(content.value), TaskContext.get().partitionId(), [0] * (most + 1)
        for batch in (whole[at:at + _DOCUMENTS] for whole in batches for at in range(0, len(whole), _DOCUMENTS)):
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encoder.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * most)):
                    own = ids[at:at + 4 * most]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(own), part, seen[length],
                                 *([own] if keep_ids else [])))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=names)

    # The id travels as text: pandas would turn numbers beside a null into floating-point ones.
    source = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return source.mapInPandas(cut, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


_encoders: dict[int, WordTokenizer] = {}


def _encoder(content: str) -> WordTokenizer:
    """One tokenizer for each Python process, so that tasks share its cached words."""
    key = hash(content)
    if key not in _encoders:
        _encoders[key] = WordTokenizer(content)
    return _encoders[key]


def pack(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with the sequence that holds each and its offset there.

    A null or empty text is a document of the end mark alone.  Repeated rows
    and null ids are packed like any others; an empty table gives no pieces.
    """
    pieces = stored(token_pieces(docs, tokenizer, most, keep_ids), "token-pieces")
    counts = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = docs.sparkSession.sparkContext.broadcast(best_fit(lengths, most))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs = plan.value
        run = runs[np.searchsorted(order_key(runs[:, 0], runs[:, 1]), order_key(length, rank), side="right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3],
                             "offset": run[:, 4] + nth % run[:, 3] * run[:, 0]})

    def order_key(length, rank) -> np.ndarray:
        """Longest first, then by rank: the order of the plan's rows."""
        return (most - np.asarray(length)) * (np.int64(1) << 48) + np.asarray(rank)

    placed = pieces.join(before, ["length", "_part"]).withColumn("_at", place("length", F.col("_before") + F.col("_nth")))
    kept = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if keep_ids else [])]
    return placed.select(*kept, "_at.sequence_id", "_at.offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens stand in the packed training sequences."""
    return pack(table(spark, tables_dir, "documents"), tokenizer_json())

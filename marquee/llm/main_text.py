"""Main text of web pages by a graphical model over the tree of their blocks.

Every block is content or not.  Its tag, names, length and links speak for
one or the other, and potentials between parent and child make blocks agree
with what encloses them.  Messages up and down the tree give each block's
exact marginal probability, which also yields the gradient of the likelihood
of labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.html_tree import Block, Page, parse
from marquee.llm.labelled_pages import labelled_pages
from marquee.llm.storage import table

PAIRS = ((0, 1), (1, 0), (1, 1))  # parent and child; both without content is the base


def _exp(x: float) -> float:
    return math.exp(min(x, 500.0))


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def block_features(block: Block) -> list[str]:
    """What a block shows by itself; nothing if it isn't shown."""
    if block.unseen:
        return []
    names = {w for n in ("class", "id", "role") for w in re.findall("[a-z]+", block.names.get(n, "").lower())}
    length = min(10, block.characters.bit_length())
    links = "linked" if 2 * block.linked > block.characters else "plain"
    return ["any", f"tag {block.tag}", f"place {block.place}", *(f"name {w}" for w in sorted(names)), f"length {length}", links]


class BlockModel:
    """Weights of features, and of pairs of parent and child by the child's tag."""

    def __init__(self) -> None:
        self.feature: dict[str, float] = defaultdict(float)
        self.pair: dict[tuple, float] = defaultdict(float)

    def beliefs(self, page: Page) -> tuple[list[float], list[tuple]]:
        """Log-odds of each block being content; for each block but the first, its pair weights and both sides' log-odds."""
        blocks = page.blocks
        up = [sum(self.feature.get(f, 0.0) for f in block_features(b)) for b in blocks]
        weights = [[self.pair.get(("any", *p), 0.0) + self.pair.get((b.tag, *p), 0.0) if not b.unseen else 0.0 for p in PAIRS]
                   for b in blocks]
        sent = [0.0] * len(blocks)
        for i in range(len(blocks) - 1, 0, -1):  # children come after their parents
            child, parent, both = weights[i]
            sent[i] = _add(parent, both + up[i]) - _add(0.0, child + up[i])
            up[blocks[i].parent] += sent[i]
        belief, edges = list(up), []
        for i in range(1, len(blocks)):
            child, parent, both = weights[i]
            above = belief[blocks[i].parent] - sent[i]
            belief[i] = up[i] + _add(child, both + above) - _add(0.0, parent + above)
            edges.append((weights[i], above, up[i]))
        return belief, edges


def block_labels(page: Page) -> list[int]:
    """1 for blocks whose closest ``data-content`` mark says so."""
    labels: list[int] = []
    for b in page.blocks:
        own = b.names.get("data-content")
        labels.append(int(own) if own in ("0", "1") else labels[b.parent] if b.parent >= 0 else 0)
    return labels


def train(pages: Iterable[str], epochs: int = 12, rate: float = 0.3, decay: float = 1e-3) -> BlockModel:
    """Fit a model to pages with ``data-content`` marks by AdaGrad steps on each page's likelihood."""
    model, seen = BlockModel(), defaultdict(lambda: 1e-3)
    parsed = [(p, block_labels(p)) for p in map(parse, pages)]
    for _ in range(epochs):
        for page, labels in parsed:
            belief, edges = model.beliefs(page)
            slope: dict = defaultdict(float)
            for block, label, odds in zip(page.blocks, labels, belief):
                error = label - 1 / (1 + _exp(-odds))
                for f in block_features(block):
                    slope[f] += error
            for i, (weights, above, own) in enumerate(edges, start=1):
                tag, true = page.blocks[i].tag, (labels[page.blocks[i].parent], labels[i])
                scores = [w + above * p + own * c for w, (p, c) in zip(weights, PAIRS)]
                top = max(0.0, *scores)
                total = math.exp(-top) + sum(math.exp(s - top) for s in scores)
                for pair, s in zip(PAIRS, scores):
                    error = (pair == true) - math.exp(s - top) / total
                    slope["any", *pair] += error
                    slope[tag, *pair] += error
            for key, value in slope.items():
                own = model.pair if isinstance(key, tuple) else model.feature
                value -= decay * own[key]
                seen[key] += value * value
                own[key] += rate * value / math.sqrt(seen[key])
    model.feature, model.pair = dict(model.feature), dict(model.pair)
    return model


def main_text(model: BlockModel, source: str | None) -> str:
    """The blocks of a page that are rather content than not, white space within them as single spaces."""
    page = parse(source or "")
    belief, _ = model.beliefs(page)
    return " ".join(word for block, text in page.texts if belief[block] > 0 for word in text.split())


def extracted(pages: DataFrame, model: BlockModel) -> DataFrame:
    """``pages`` with the main text of ``html`` as ``text``, in place of any such column; empty for a null page or one without content."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for sources in batches:
            yield pd.Series([main_text(shared.value, s) for s in sources], dtype=object)

    return pages.withColumn("text", text("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extracted(pages, train(labelled_pages())).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

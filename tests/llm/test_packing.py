"""Tokenisation with a word cache, best-fit plans, and packed documents."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm.packing import best_fit, pack
from marquee.llm.tokens import WordTokenizer, tokenizer_json


@pytest.fixture(scope="module")
def content():
    return tokenizer_json()


def test_cached_words_give_the_tokenizers_own_ids(content):
    plain, cached = Tokenizer.from_str(content), WordTokenizer(content)
    rng = random.Random(5)
    alphabet = list("abcABC019 .,'!?-_\n\t") + ["'s", "'LL", "é", "É", "ß", "Σ", "σας", "İ", "́", "漢", "字", "\x1f", "\x85",
                                                " ", " ", "²", "٣", "🙂", "<|endoftext|>", " the ", "don't"]
    rare = [*map(chr, range(32)), "\x7f", "\x9f", "\u209e", "\u0378", "\ufeff", "\u2028", "\u180e", "\U0001fae9", "\U0003ffff", "\u1c8a", "\ua7dc"]
    rare += [chr(c) for c in rng.sample(range(0x80, 0xD800), 3000)] + [chr(c) for c in rng.sample(range(0x10000, 0x110000), 1000)]
    texts = ["", " ", "\n\n", "build \x1b[31mfailed\x1b[0m", "a\x00b", *("".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(3000)),
             *("".join(rng.choices(alphabet, k=9) + rng.choices(rare, k=3) + rng.choices(alphabet, k=9)) for _ in range(9000))]
    for text in texts:
        assert np.frombuffer(cached.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def one_by_one(pieces, most):
    """Sequences that best-fit decreasing fills when it places piece by piece."""
    rooms = []
    for length in sorted((n for n, count in pieces.items() for _ in range(count)), reverse=True):
        fitting = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if fitting:
            rooms[min(fitting)[1]] -= length
        else:
            rooms.append(most - length)
    return sorted(rooms)


def test_runs_are_best_fit_decreasing():
    rng = random.Random(1)
    for most in (1, 7, 30, 100):
        for _ in range(60):
            pieces = {rng.randint(1, most): rng.randint(0, 9) for _ in range(rng.randint(0, 12))}
            runs, taken = best_fit(pieces, most), {}
            for length, count in pieces.items():
                own = runs[runs[:, 0] == length]
                for rank in range(count):
                    _, first, sequence, each, offset = own[np.searchsorted(own[:, 1], rank, side="right") - 1]
                    at = sequence + (rank - first) // each, offset + (rank - first) % each * length
                    taken.setdefault(at[0], []).append((at[1], length))
            rooms = []
            for places in taken.values():
                end = 0
                for offset, length in sorted(places):
                    assert offset == end
                    end += length
                rooms.append(most - end)
            assert sorted(rooms) == one_by_one(pieces, most)


def test_every_document_is_packed_whole(spark, content):
    texts = [None, "", "word", "word", "word " * 50, "a b c " * 7, "the end"]
    rows = [(i if i != 3 else None, t, "made up") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = pack(docs, content, most=16, keep_ids=True).toPandas()
    plain = Tokenizer.from_str(content)
    for (doc_id, text, _) in rows:
        own = packed[packed["doc_id"].isna() if doc_id is None else packed["doc_id"] == doc_id].sort_values("piece")
        ids = b"".join(own["ids"])
        assert np.frombuffer(ids, "<u4").tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert own["start"].tolist() == [16 * i for i in range(len(own))]
        assert [zlib.crc32(i) for i in own["ids"]] == own["ids_crc32"].tolist()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 16
    assert packed["sequence_id"].nunique() == -(-packed["length"].sum() // 16)
    assert pack(docs.limit(0), content).count() == 0

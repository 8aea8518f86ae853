"""Vector searches against all pairs in numpy."""

import numpy as np
import pytest

from marquee.llm import vectors
from marquee.llm.inner_product_search import highest_inner_products
from marquee.llm.one_bit_search import encode, nearest_neighbours, rotated

SCHEMA = "vec_id long, embedding array<float>, vector string"


def collection(rng, n=700, size=12):
    rows = rng.normal(0, 1, (n, size)) * rng.exponential(1, (n, 1))
    rows[n // 3:n // 2] = rows[0]  # one vector that many ids share
    rows[5] = rows[6] * 2
    return [(i, v.astype(np.float32).tolist(), "x") for i, v in enumerate(rows)]


@pytest.fixture
def embeddings(spark, tmp_path):
    """A table of vectors with odd rows: null, empty, zero, non-finite, of another length, and repeated."""
    rows = collection(np.random.default_rng(3))
    odd = [(1000, None, "x"), (1100, [], "x"), (1200, [0.0] * 12, "x"), (1300, [float("nan")] + [1.0] * 11, "x"),
           (1400, [None] + [1.0] * 11, "x"), (1500, [1.0, 2.0], "x"), (1501, [2.0, 1.0], "x"), (1600, [float("inf")] * 12, "x"),
           rows[7], rows[100], (None, rows[3][1], "x")]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    return str(tmp_path), [r for r in rows + odd if r[0] is not None]


def by_all_pairs(rows, every, k, scored):
    out = []
    for query_id, query in {i: v for i, v, _ in rows if i % every == 0}.items():
        found = [(-scored(query, v), i) for i, v, _ in rows if i != query_id and len(v) == len(query)]
        out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:k], start=1)]
    return sorted(out)


def usable(rows, zero):
    return [r for r in rows if r[1] and None not in r[1] and np.isfinite(r[1]).all() and (zero or any(r[1]))]


def test_nearest_by_cosine(spark, embeddings, monkeypatch):
    folder, rows = embeddings

    def cosine(a, b):
        a, b = np.array(a, np.float64), np.array(b, np.float64)
        return float((a * b).sum() / (np.sqrt((a * a).sum()) * np.sqrt((b * b).sum())))

    expected = by_all_pairs(usable(rows, False), 50, 5, cosine)
    for tile in (16_384, 100):
        monkeypatch.setattr(vectors, "TILE_VECTORS", tile)
        monkeypatch.setattr(vectors, "TILE_QUERIES", tile // 20)
        got = sorted(tuple(r) for r in nearest_neighbours(spark, folder).collect())
        assert [r[:2] for r in got] == [r[:2] for r in expected]
        assert [r[3] for r in got] == pytest.approx([r[3] for r in expected], abs=1e-12)
        assert np.mean([a[2] == b[2] for a, b in zip(got, expected)]) > 0.99


def test_highest_inner_products(spark, embeddings, monkeypatch):
    folder, rows = embeddings
    whole = [(i, np.floor(np.array(v, np.float64) * 1024).astype(int).tolist(), x) for i, v, x in usable(rows, True)]
    expected = by_all_pairs(whole, 100, 10, lambda a, b: sum(x * y for x, y in zip(a, b)))
    for tile in (16_384, 100):
        monkeypatch.setattr(vectors, "TILE_VECTORS", tile)
        assert sorted(tuple(r) for r in highest_inner_products(spark, folder).collect()) == expected


def test_codes_bound_the_error_of_estimates():
    rng = np.random.default_rng(0)
    own, asked = rng.normal(size=(2000, 64)), rng.normal(size=(50, 64))
    codes, align = encode(own)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    estimate = signs @ rotated(asked).T / (signs.shape[1] ** 0.5 * align[:, None])
    true = own @ asked.T / np.linalg.norm(own, axis=1)[:, None] / np.linalg.norm(asked, axis=1)
    error = 3.5 * np.sqrt((1 - align ** 2) / (signs.shape[1] - 1)) / align
    assert np.mean(np.abs(estimate - true) <= error[:, None]) > 0.999


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest_neighbours(spark, str(tmp_path)).count() == highest_inner_products(spark, str(tmp_path)).count() == 0

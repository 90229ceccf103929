import math

import numpy as np
import pytest

from catalogframes.llm import vector_codes
from catalogframes.llm.queries import compressed_vectors


def plain_codes(rows, parts, entries, rounds):
    """K-means on whole numbers, one vector at a time."""
    whole = {i: [math.floor(4096 * x) for x in np.array(v, np.float32).tolist()] for i, v in rows}
    width = len(next(iter(whole.values()))) // parts
    books, codes, errors = [], {i: [] for i in whole}, dict.fromkeys(whole, 0)
    for p in range(parts):
        own = {i: v[p * width:(p + 1) * width] for i, v in whole.items()}
        book = [own[i] for i in sorted(own)[:entries]]

        def nearest(v):
            return min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(book))

        for _ in range(rounds):
            taken = {j: [v for v in own.values() if nearest(v)[1] == j] for j in range(len(book))}
            book = [[sum(c) // len(taken[j]) for c in zip(*taken[j])] if taken[j] else e for j, e in enumerate(book)]
        for i, v in own.items():
            far, j = nearest(v)
            codes[i].append(j)
            errors[i] += far
        books.append(book)
    return codes, errors, books


def test_codes_match_plain_k_means(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK_ROWS", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 1, (5, 12))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.02, 12)).tolist()) for i in range(300)]
    rows += [(i, rows[3][1]) for i in range(300, 340)]  # one common vector
    odd = [(-1, None), (-2, [0.1, None]), (-3, [math.nan] * 12), (-4, [math.inf] * 12), (-5, [])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "vec_id long, embedding array<float>, whole string, error int")
    found, books = vector_codes.compress(table.repartition(3), parts=4, entries=6, rounds=3)
    codes, errors, plain_books = plain_codes(rows, 4, 6, 3)
    assert [b.tolist() for b in books] == plain_books
    assert found.columns == ["vec_id", "whole", "code", "error"]
    assert sorted((r.vec_id, r.code, r.error) for r in found.collect()) == sorted((i, codes[i], errors[i]) for i in codes)


def test_few_repeated_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.5, 0.0])], "vec_id long, embedding array<double>")
    found, books = vector_codes.compress(table, parts=2)
    assert sorted((r.vec_id or 0, r.error) for r in found.collect()) == [(0, 0), (1, 0), (1, 0)]
    found, books = vector_codes.compress(table.where("vec_id > 5"))
    assert found.count() == 0 and books == []
    with pytest.raises(ValueError, match="components"):
        vector_codes.compress(table, parts=3)


def test_curve_visits_each_cell_once_and_moves_by_one():
    cells = np.array([(a, b, c) for a in range(4) for b in range(4) for c in range(4)])
    place = vector_codes.hilbert_place(cells, 2)
    assert sorted(place) == list(range(64))
    assert (np.abs(np.diff(cells[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_columns_of_the_job(spark, tmp_path):
    rows = [(i, [float(i % 3)] * 8, None if i % 2 else 4) for i in range(20)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = compressed_vectors(spark, str(tmp_path)).collect()
    assert len(found) == 20 and {len(r.code) for r in found} == {16} and {r.label_error for r in found} == {0}
    assert len({r.codebooks_sha256 for r in found}) == 1

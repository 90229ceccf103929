import math

import numpy as np
from pyspark.sql import functions as F

from catalogframes.llm import topk


def test_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK_ROWS", 50)
    monkeypatch.setattr(topk, "QUERY_ROWS", 7)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(0, 0.2, 12).tolist()) for i in range(400)]
    rows += [(i, rows[20][1]) for i in range(400, 430)]  # ties
    odd = [(500, None), (501, [0.1, None]), (502, [math.nan]), (503, [math.inf]), (None, [0.5]), (510, [0.9]), (520, [])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = topk.top_k(vectors, F.col("vec_id") % 10 == 0, k=5).collect()
    sound = rows + [(510, [0.9]), (520, [])]
    whole = {i: np.floor(1024 * np.array(v + [0] * (12 - len(v)), dtype=np.float32).astype(float)).astype(int) for i, v in sound}
    expected = []
    for q in whole:
        if q % 10 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            expected += [(q, r + 1, i, -s) for r, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_few_vectors(spark):
    vectors = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in topk.top_k(vectors, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2 * 1024 * 1024)]
    assert topk.top_k(vectors.where("vec_id > 5"), F.lit(True)).count() == 0

"""Hard negatives against a plain search through all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import negative_mining
from tidemark.llm.negative_mining import mine_negatives

SCHEMA = "vec_id long, label int, vector array<long>, tile string, rank int"


def expected(rows):
    out = set()
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        found = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for s, positive, _ in [f for f in found if f[2] == label][:5]:
            near = [(n, i) for n, i, other in found if other != label and 30 * -s <= 100 * -n <= 90 * -s][:10]
            out |= {(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("scale", [3, 40, 2 * 10**8])
def test_equals_a_plain_search(spark, scale, monkeypatch):
    monkeypatch.setattr(negative_mining, "LEAF", 16)
    rng = np.random.default_rng(scale)
    middle = rng.normal(size=(6, 5)) * scale
    rows = [(i, int(rng.integers(3)), [int(x) for x in middle[i % 6] + rng.normal(size=5) * scale / 2]) for i in range(600)]
    rows += [(600 + i, i % 3, rows[0][2]) for i in range(200)]  # copies of one vector
    rows += [(800, 1, [scale]), (801, 1, []), (810, 2, [scale] * 9)]
    odd = [(None, 1, [1] * 5), (900, None, [1] * 5), (910, 1, None), (920, 1, [1, None, 1, 1, 1])]
    docs = spark.createDataFrame([(*r, "own", 0) for r in rows + odd + rows[:50]], SCHEMA)
    got = mine_negatives(spark, docs, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = got.collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows)


def test_no_vectors(spark):
    assert mine_negatives(spark, spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).collect() == []

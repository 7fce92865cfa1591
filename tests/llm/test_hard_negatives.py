"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketprep.llm import hard_negatives
from marketprep.llm.hard_negatives import mine_hard_negatives, spanning_tree

SCHEMA = "id long, label int, vector array<double>, rank string, block int"


def mined(spark, rows):
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    found = mine_hard_negatives(df, F.col("id") % 10 == 0, "id", "vector", "label")
    return sorted(tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect())


def all_pairs(rows):
    found = []
    for a, label, v in rows:
        if a % 10:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found += [(a, i, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(20_000, 10_000, 250), (60, 7, 3)])
def test_all_pairs_give_the_same_rows(spark, monkeypatch, sizes):
    for name, size in zip(("ROWS", "ANCHORS", "TREE"), sizes, strict=True):
        monkeypatch.setattr(hard_negatives, name, size)
    rng = np.random.default_rng(1)
    # Few different components, so that many scores are equal, and 40 copies of one vector.
    rows = [(i, int(rng.integers(3)), rng.integers(-3, 9, 4).astype(float).tolist()) for i in range(260)]
    rows += [(300 + i, i % 3, [8.0, 8.0, 8.0, 8.0]) for i in range(40)]
    assert mined(spark, rows) == all_pairs(rows)


def test_incomplete_rows_take_no_part(spark):
    rows = [(10, 1, [2.0, 1.0]), (11, 1, [2.0]), (12, 2, [2.0, 0.0]), (13, None, [2.0, 0.0]), (14, 2, None), (15, 2, [2.0, None]), (16, 2, [])]
    assert mined(spark, rows) == [(10, 11, 1, 12, 4, 4)]
    assert mined(spark, []) == mined(spark, rows[3:]) == []


def test_scores_beyond_floating_point_stay_exact(spark):
    big = float(2**30)
    rows = [(10, 1, [big, 1.0]), (11, 1, [big, 3.0]), (12, 2, [big, 2.0]), (13, 2, [big, 4.0])]
    assert mined(spark, rows) == [(10, 11, 1, 12, 2**60 + 3, 2**60 + 2)]


def test_a_spanning_tree_takes_the_shortest_edges():
    edges = list(spanning_tree(np.array([[0.0], [10.0], [1.0], [3.0]])))
    assert edges == [(0, 2, 1.0), (2, 3, 2.0), (3, 1, 7.0)]

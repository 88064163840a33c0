"""Hard negatives against a plain search on small random vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from termsmith.llm.negatives import mine_hard_negatives, vertical_scan

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    sound = [(i, [math.floor(256 * x) for x in v], y) for i, v, y, _ in rows if y is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in sound:
        if anchor % 10:
            continue
        others = [(-sum(a * b for a, b in zip(vector, v)), i, y) for i, v, y in sound if i != anchor and len(v) == len(vector)]
        others.sort()
        for score, positive, _ in [x for x in others if x[2] == label][:5]:
            window = [x for x in others if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window[:5], 1)}
    return found


def test_negatives_equal_a_plain_search(spark):
    rng = random.Random(8)
    value = lambda: float(np.float32(rng.choice([-0.5, 0.0, 0.25, 0.5, rng.gauss(0.1, 0.3)])))  # many ties
    rows = [(i, [value() for _ in range(20)], i % 3, "clash") for i in range(400)]
    rows += [(400, [value() for _ in range(4)], 1, ""), (401, [value() for _ in range(4)], 1, ""), (402, [value() for _ in range(4)], 2, "")]
    rows += [(403, None, 1, ""), (404, [], 1, ""), (410, [None] * 20, 1, ""), (411, [math.nan] * 20, 1, ""), (412, [math.inf] * 20, 1, ""), (420, rows[3][1], None, "")]
    rng.shuffle(rows)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 10 = 0").collect()
    expected = plain_negatives(rows)
    assert len(expected) > 100 and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_scan_drops_rows_but_never_a_best_one():
    rng = np.random.default_rng(1)
    columns = rng.integers(-60, 60, (64, 3000)) * np.linspace(3, 0.01, 64).astype(np.int64)[:, None].clip(1)
    anchor = (rng.integers(-60, 60, 64) * np.linspace(5, 0, 64)).astype(np.int64)
    bounds = np.array([columns.min(axis=1), columns.max(axis=1)])
    rows, scores = vertical_scan(columns, bounds, anchor, np.ones(3000, bool), [(0, 9000)], 5)
    exact = anchor @ columns
    assert (exact[rows] == scores).all() and len(rows) < 100
    inside = np.sort(exact[(exact >= 0) & (exact <= 9000)])[-5:]
    assert set(inside) <= set(scores)


def test_no_vectors(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").collect() == []

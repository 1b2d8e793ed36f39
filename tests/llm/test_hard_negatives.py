"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest

from tablesync.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, home string"


def plain(rows, every, k, percent):
    """Every anchor against every row, one by one."""
    rows = [(i, np.floor(np.array(v, dtype=np.float32).astype(float) * 256), label) for i, v, label, _ in rows]
    found = set()
    for i, v, label in rows:
        if i % every:
            continue
        score = sorted((-int(v @ w), j, other) for j, w, other in rows if j != i and len(w) == len(v))
        for p, j, _ in [s for s in score if s[2] == label][:k]:
            near = [s for s in score if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p][:k]
            found |= {(i, j, rank, n, -p, -s) for rank, (s, n, _) in enumerate(near, 1)}
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_negatives_equal_those_of_scoring_all_pairs(spark, monkeypatch, seed):
    monkeypatch.setattr(hard_negatives, "RUN", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 20)
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] + rng.normal(size=8) * 0.3).tolist(), int(rng.integers(3)), "x") for k in range(400)]
    # one vector that very many rows share, zero vectors, and vectors of another length
    rows += [(400 + k, centres[0].tolist(), k % 3, None) for k in range(150)]
    rows += [(600 + k, [0.0] * 8, k % 2, None) for k in range(10)] + [(700 + k, [1.0, k / 9], k % 2, None) for k in range(20)]
    odd = [(None, [1.0] * 8, 1, None), (1000, None, 1, None), (1010, [1.0] * 7 + [None], 1, None),
           (1020, [float("nan")] * 8, 1, None), (1030, [float("inf")] * 8, 1, None), (1040, [1.0] * 8, None, None), (1050, [], 1, None)]
    table = spark.createDataFrame(rows + odd + rows[:5], SCHEMA)
    found = hard_negatives.mine(spark, table, every=10, positives=4, negatives=4, directions=6).collect()
    assert {tuple(r) for r in found} == plain(rows, 10, 4, 80) and len(found) == len(set(found)) > 500
    assert found[0].asDict().keys() == {"anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"}


def test_empty_table_has_no_negatives(spark):
    assert hard_negatives.mine(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_bounds_hold_every_score():
    rng = np.random.default_rng(4)
    vectors, directions = np.floor(rng.normal(size=(300, 5)) * 100), rng.normal(size=(4, 5))
    angles, norms = hard_negatives.angles_to(vectors, directions), np.linalg.norm(vectors, axis=1)
    for run in np.array_split(np.argsort(angles[:, 0]), 20):
        low, high = hard_negatives.score_bounds(angles, norms, angles[run], norms[run])
        scores = vectors @ vectors[run].T
        assert (low <= scores.min(axis=1)).all() and (scores.max(axis=1) <= high).all()

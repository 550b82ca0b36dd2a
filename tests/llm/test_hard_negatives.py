"""Hard negatives against all scores, on small made-up vectors."""

import math
import random

import pytest

from eventlane.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<float>, size string"


def expected(rows):
    rows = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v in rows if label is not None and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (label, a) in rows.items():
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), k, other) for k, (other, v) in rows.items() if k != anchor and len(v) == len(a))
        for up, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and -30 * up <= -100 * s[0] <= -90 * up]
            out += [(anchor, positive, rank, k, -up, -score) for rank, (score, k, _) in enumerate(fits[:10], 1)]
    return sorted(out)


def made_up_rows(n, scale=1.0):
    """Clustered vectors with copies, zeros and rows that take no part."""
    draw = random.Random(n)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = []
    for k in range(n):
        centre = draw.choice(centres)
        vector = [round(scale * (c + draw.gauss(0, 0.4)) * 64) / 64 for c in centre]
        rows.append((k, draw.randrange(3), vector))
    same = rows[3][2]
    rows += [(n + k, k % 3, same) for k in range(60)]
    odd = [(None, None), (1, None), (1, []), (1, [float("nan")] * 6), (1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1, [0.0] * 6), (1, [float("inf")] * 6), (2, [1.0, 2.0]), (1, [2.0, 1.0]), (1, [1.5, 1.0])]
    return rows + [(10 * (n + k), *row) for k, row in enumerate(odd)]


@pytest.mark.parametrize(("at_once", "window"), [(16_384, 1 << 20), (12, 500)])
def test_against_all_scores(spark, monkeypatch, at_once, window):
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hn, "WINDOW_BYTES", window)
    rows = made_up_rows(400)
    got = hn.hard_negatives(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == expected(rows) != []


def test_huge_numbers(spark):
    """Scores of more than 53 bits are exact."""
    rows = [(k, label, [x * 2.0**18 for x in v] if v and None not in v else v) for k, label, v in made_up_rows(60)]
    got = hn.hard_negatives(spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA), "vec_id % 10 = 0")
    assert sorted(map(tuple, got.collect())) == expected(rows) != []


def test_bounds_skip_windows():
    """A window that lies far from an anchor isn't scored."""
    import numpy as np

    directions, near, far = np.eye(2), np.array([[256.0, 10.0]]), np.array([[-256.0, 10.0]])
    asks = hn.Asks(np.array([0]), np.array([0]), near, hn._angles(near, directions), np.array([0]), np.array([1000]), np.array([10**9]), True, 5)
    search = hn.Search(asks)
    window = lambda v: {"low_angles": hn._angles(v, directions).min(axis=0), "high_angles": hn._angles(v, directions).max(axis=0), "low_norm": hn._norms(v).min(), "high_norm": hn._norms(v).max()}
    assert len(search.overlapping(window(near), search.bar)) == 1
    assert len(search.overlapping(window(far), search.bar)) == 0


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, "vec_id % 10 = 0").collect() == []

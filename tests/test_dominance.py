"""Exact dominance counts against brute force, with one group holding most rows and null values."""

import datetime as dt
import random

import numpy as np
import pytest

from tessera.operators.dominance import dominance_counts, earlier_greater


@pytest.mark.parametrize("m", [0, 1, 2, 3, 7, 64, 257])
def test_earlier_greater_matches_brute_force(m):
    rng = np.random.default_rng(m)
    v = rng.integers(0, 20, m)
    up = v + rng.integers(0, 15, m)
    w = rng.integers(1, 4, m)
    want = [sum(int(w[q]) for q in range(p) if v[p] < v[q] < up[p]) for p in range(m)]
    assert earlier_greater(v, up, w).tolist() == want


def _rows():
    rnd = random.Random(3)
    start = dt.datetime(2020, 1, 1)
    groups = [("r1", "hot")] * 6 + [("r2", "a"), ("r2", "b"), (None, "c"), ("r3", None)]
    rows = []
    for k in range(400):
        g = rnd.choice(groups)
        # Coarse hours give many equal times, which must not count as smaller or larger.
        x = None if rnd.random() < 0.03 else start + dt.timedelta(hours=rnd.randint(0, 30))
        y = None if rnd.random() < 0.03 else start + dt.timedelta(hours=rnd.randint(0, 30))
        rows.append((k, g[0], g[1], x, y))
    return rows


@pytest.mark.parametrize("buckets", [1, 3, 9])
def test_dominance_counts_match_brute_force(spark, buckets):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, repo string, path string, x timestamp, y timestamp")
    want = {}
    for r in rows:
        if None in r:
            continue
        want[r[0]] = sum(1 for w in rows if None not in w and w[1:3] == r[1:3] and w[3] < r[3] and w[4] > r[4])
    got = dominance_counts(df, "id", ["repo", "path"], "x", "y", "n", buckets).collect()
    assert {r["id"]: r["n"] for r in got} == want
    assert {(r["id"], r["x"], r["y"]) for r in got} == {(r[0], r[3], r[4]) for r in rows if r[0] in want}


@pytest.mark.parametrize("buckets", [4, 9])
def test_dominance_counts_with_one_value_holding_a_third_of_rows(spark, buckets):
    rnd = random.Random(11)
    rows = []
    for k in range(300):
        x = 7 if k % 3 == 0 else rnd.randint(0, 15)
        y = 5 if k % 3 == 1 else rnd.randint(0, 15)
        rows.append((k, "g", x, y))
    df = spark.createDataFrame(rows, "id long, g string, x long, y long")
    want = {r[0]: sum(1 for w in rows if w[2] < r[2] and w[3] > r[3]) for r in rows}
    got = dominance_counts(df, "id", ["g"], "x", "y", "n", buckets).collect()
    assert {r["id"]: r["n"] for r in got} == want

"""Jobs without exact SQL, checked against brute force on small data."""

import numpy as np

from oracle import duck
from tessera.jobs import dedup, terms
from tessera.operators.svd import truncated_svd


def test_truncated_svd_matches_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.random((40, 25)) * (rng.random((40, 25)) < 0.3)
    a[7] = 0.0  # a row with no cells
    cells = [(i, j, float(a[i, j])) for i in range(40) for j in range(25) if a[i, j] != 0]
    df = spark.createDataFrame(cells, "row bigint, col bigint, w double")
    res = truncated_svd(df, 6)
    s = np.linalg.svd(a, compute_uv=False)[:6]
    assert np.max(np.abs(res.sigma - s) / s) < 1e-8
    v = np.zeros((25, len(res.sigma)))
    for r in res.col_factors.collect():
        v[r["col"]] = r["vec"]
    assert np.max(np.abs(v.T @ v - np.eye(len(res.sigma)))) < 1e-8


def test_truncated_svd_of_wide_matrix_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.random((20, 45)) * (rng.random((20, 45)) < 0.3)
    a[:, 9] = 0.0  # a column with no cells
    cells = [(i, j, float(a[i, j])) for i in range(20) for j in range(45) if a[i, j] != 0]
    df = spark.createDataFrame(cells, "row bigint, col bigint, w double")
    res = truncated_svd(df, 8)
    s_full = np.linalg.svd(a, compute_uv=False)
    assert np.max(np.abs(res.sigma - s_full[:8]) / s_full[:8]) < 1e-8
    v = np.zeros((45, len(res.sigma)))
    for r in res.col_factors.collect():
        v[r["col"]] = r["vec"]
    u = np.zeros((20, len(res.sigma)))
    for r in res.row_factors.collect():
        u[r["row"]] = r["vec"]
    assert np.max(np.abs(v.T @ v - np.eye(len(res.sigma)))) < 1e-8
    assert np.max(np.abs(a @ v - u * res.sigma)) < 1e-8
    for j in range(len(res.sigma)):
        big = np.flatnonzero(np.isclose(np.abs(v[:, j]), np.abs(v[:, j]).max(), rtol=0, atol=1e-12))[0]
        assert v[big, j] > 0


def test_near_duplicates_match_brute_force(spark, odd):
    sets = {}
    for f, term, _tf in duck(odd).execute(terms.TERM_FREQ_SQL).fetchall():
        sets.setdefault(f, set()).add(term)
    ids = sorted(sets)
    exact = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.9:
                exact[(a, b)] = j
    got = {(r.file_a, r.file_b): r.jaccard for r in dedup.near_duplicate_files(spark, odd).collect()}
    assert set(got) == set(exact)
    approx = {(r.file_a, r.file_b): r.jaccard for r in dedup.approx_near_duplicates(spark, odd).collect()}
    assert all(j >= 0.8 for j in approx.values())
    assert len(set(exact) & set(approx)) >= 0.9 * len(exact)


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    exact = dict(duck(sf001).execute(terms.APPROX_DISTINCT_TERMS_SQL).fetchall())
    for r in terms.approx_distinct_terms(spark, sf001).collect():
        assert abs(r.terms_est - exact[r.repo_id]) <= 0.05 * max(exact[r.repo_id], 1)

"""The distributed SVD against NumPy on small made-up matrices."""

import numpy as np
import pytest

from tessera.operators import svd
from tessera.operators.svd import truncated_svd


def cells(spark, a):
    r, c = np.nonzero(a)
    return spark.createDataFrame([(int(i) * 10, int(j) + 5, float(a[i, j])) for i, j in zip(r, c)], "row long, col long, w double")


def matrix(rng, n, m, sigma):
    u, v = (np.linalg.qr(rng.standard_normal((size, len(sigma))))[0] for size in (n, m))
    return u * sigma @ v.T


def compare(spark, a, k, **options):
    got = truncated_svd(cells(spark, a), k, **options)
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    s = s[:k][s[:k] > 1e-9 * s[0]]
    assert len(got.sigma) == len(s) and np.abs(got.sigma / s - 1).max() < 1e-6
    right = np.array([r["vec"] for r in got.col_factors.orderBy("col").collect()])
    left = np.array([r["vec"] for r in got.row_factors.orderBy("row").collect()])
    assert np.abs(right.T @ right - np.eye(len(s))).max() < 1e-6
    held = a[np.abs(a).sum(axis=1) > 0][:, np.abs(a).sum(axis=0) > 0]
    best = (u[:, :len(s)] * s @ vt[:len(s)])[np.abs(a).sum(axis=1) > 0][:, np.abs(a).sum(axis=0) > 0]
    assert held.shape == (len(left), len(right)) and np.abs(left * got.sigma @ right.T - best).max() < 1e-6 * s[0]


@pytest.mark.parametrize("shape", [(60, 35), (35, 60)])
def test_singular_values_from_one_to_a_hundred_millionth(spark, shape):
    compare(spark, matrix(np.random.default_rng(1), *shape, np.logspace(0, -8, 12)), 12, oversample=14)


def test_many_blocks_and_a_cut_rank(spark):
    rng = np.random.default_rng(2)
    a = np.where(rng.random((90, 70)) < 0.15, rng.random((90, 70)), 0)
    a[:, 0] = 1.0
    compare(spark, a, 5, block_rows=16, oversample=40)


def test_slowly_falling_values_settle_in_few_passes(spark):
    compare(spark, matrix(np.random.default_rng(4), 80, 60, np.linspace(1, 0.4, 60)), 8, oversample=20, max_passes=22)


def test_several_parts_and_keys_of_text(spark, monkeypatch):
    monkeypatch.setattr(svd, "PART_KEYS", 20)
    monkeypatch.setattr(svd, "KEYS_AT_ONCE", 4)
    a = matrix(np.random.default_rng(5), 70, 30, np.linspace(2, 1, 6))
    got = truncated_svd(cells(spark, a).selectExpr("concat('d', row) row", "col", "w"), 6, block_rows=10)
    assert np.abs(got.sigma / np.linspace(2, 1, 6) - 1).max() < 1e-9
    left = {r["row"]: np.array(r["vec"]) for r in got.row_factors.collect()}
    right = np.array([r["vec"] for r in got.col_factors.orderBy("col").collect()])
    assert all(np.abs(left[f"d{i * 10}"] * got.sigma @ right.T - a[i]).max() < 1e-9 for i in range(70))


def test_zeros_and_values_that_do_not_settle(spark):
    zero = spark.createDataFrame([(1, 2, 0.0)], "row long, col long, w double")
    none = truncated_svd(zero, 3)
    assert len(none.sigma) == 0 and none.row_factors.count() == 0
    with pytest.raises(RuntimeError, match="still move"):
        truncated_svd(cells(spark, matrix(np.random.default_rng(3), 50, 40, np.linspace(1, 0.9, 40))), 5, oversample=6, max_passes=2)


def test_a_piece_gives_back_only_the_rows_it_has_cells_in():
    rows = np.arange(12.0).reshape(4, 3)
    places, total = svd.piece_product(np.array([900, 7, 900]), np.array([0, 2, 3]), np.array([1.0, 2.0, -1.0]), rows)
    assert places.tolist() == [7, 900]
    assert total.tolist() == [(2 * rows[2]).tolist(), (rows[0] - rows[3]).tolist()]


def test_sums_of_many_cells_and_factors_from_squares():
    rng = np.random.default_rng(6)
    at, of, w = rng.integers(0, 40, 1_000) * 7, rng.integers(0, 30, 1_000), rng.standard_normal(1_000)
    at[:300] = 14  # more cells of one row than are multiplied at once
    rows, a = rng.standard_normal((30, 5)), np.zeros((280, 30))
    np.add.at(a, (at, of), w)
    places, total = svd.piece_product(at, of, w, rows)
    assert places.tolist() == sorted(set(at.tolist())) and np.abs(total - (a @ rows)[places]).max() < 1e-12
    r = svd.root_of_squares(total.T @ total)
    assert np.abs(np.linalg.svd(r)[1] / np.linalg.svd(total)[1] - 1).max() < 1e-12

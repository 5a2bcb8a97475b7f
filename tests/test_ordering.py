"""Range buckets and dense positions against plain Python."""

import bisect
import random

import pytest
from pyspark.sql import functions as F

from tessera.operators.ordering import dense_positions, range_bucket


@pytest.mark.parametrize("n_buckets", [1, 2, 3, 5, 10, 17, 40])
def test_range_bucket_counts_boundaries_at_most_key(spark, n_buckets):
    rnd = random.Random(n_buckets)
    keys = [rnd.randint(0, 60) for _ in range(500)]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, i long")
    got = df.select("k", range_bucket(df, ["k"], n_buckets, sample_rows_per_bucket=4).alias("b")).collect()
    buckets = {}
    for r in got:
        buckets.setdefault(r["k"], set()).add(r["b"])
    # Equal keys share a bucket, and buckets grow with the key.
    assert all(len(b) == 1 for b in buckets.values())
    ordered = [next(iter(buckets[k])) for k in sorted(buckets)]
    assert ordered == sorted(ordered)
    assert 0 <= min(ordered) and max(ordered) < n_buckets


def test_range_bucket_matches_bisect_on_boundaries(spark):
    # With one sampled row per bucket on distinct keys, bucket = number of boundaries <= key.
    df = spark.createDataFrame([(k,) for k in range(200)], "k long")
    for n in [4, 9, 16, 30, 50]:
        rows = df.select("k", range_bucket(df, ["k"], n, sample_rows_per_bucket=1000).alias("b")).collect()
        step = 200 / n
        bounds = sorted({int(step * i) for i in range(1, n)})
        assert all(r["b"] == bisect.bisect_right(bounds, r["k"]) for r in rows), n


def test_dense_positions_where_one_key_holds_most_rows(spark):
    rnd = random.Random(5)
    vals = [rnd.choice([7, 7, 7, rnd.randint(0, 30), None]) for _ in range(3000)]
    df = spark.createDataFrame([(v, i) for i, v in enumerate(vals)], "v long, i long").repartition(5)
    got = sorted((r["pos"], r["v"], r["i"]) for r in dense_positions(df, [F.desc("v")], "pos").collect())
    assert [p for p, _, _ in got] == list(range(1, 3001))
    assert [v for _, v, _ in got] == sorted((v for v in vals if v is not None), reverse=True) + [None] * vals.count(None)
    assert len({i for _, _, i in got}) == 3000
    assert dense_positions(df.limit(0), ["v"], "pos").collect() == []

"""Late and repeated arrivals, exact similarity thresholds, long paths, even range buckets."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from tessera.jobs import dedup
from tessera.operators.ordering import range_bucket


def test_pair_at_the_threshold_and_a_large_file(spark, monkeypatch):
    sets = {1: range(10), 2: range(9), 3: range(8), 4: range(100, 5100), 5: range(100, 5100)}
    pairs = spark.createDataFrame([(i, f"t{t}") for i, s in sets.items() for t in s], "file_id long, term string")
    df = pairs.groupBy("term").agg(F.count("*").alias("df"))
    monkeypatch.setattr(dedup, "_term_sets", lambda *_: (pairs, df))
    got = {(r["file_a"], r["file_b"]): r["jaccard"] for r in dedup.near_duplicate_files(spark, "").collect()}
    assert got == {(1, 2): 0.9, (4, 5): 1.0}


def test_range_buckets_are_even(spark):
    rows = spark.range(200_000)
    sizes = [r["count"] for r in rows.groupBy(range_bucket(rows, ["id"], 8).alias("b")).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 200_000 / 8

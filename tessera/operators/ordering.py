"""Dense 1-based positions in a global order, without funnelling rows into one task.

``row_number() over (order by ...)`` with no partitioning runs in a single
task.  That is fine for sets that are bounded by a parameter (a top-n, a
capped vocabulary) and is what ``small_positions`` does.  Sets that grow with
the data are numbered by ``dense_positions``: Spark deals the rows to ranges
of keys and sorts each, and a row's position is its place in its range plus
the sizes of the ranges before.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.session import ScratchTables, materialize


def _order_cols(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def small_positions(df: DataFrame, order: list[str | Column], name: str = "pos") -> DataFrame:
    """Positions for a set whose size is bounded by a parameter (single task)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_order_cols(order))).cast("bigint"))


def dense_positions(df: DataFrame, keys: list[str | Column], name: str = "pos") -> DataFrame:
    """Add ``name`` = 1-based position of each row in the order of ``keys``.

    Rows with equal keys take consecutive positions in an arbitrary order, and
    may lie in several ranges, so one very common key is no task of its own.
    The input is written once to the shared folder first: Spark samples it for
    the bounds of the ranges.  The sorted ranges are written too, which fixes
    every row's place before the ranges are counted.
    """
    with ScratchTables(df.sparkSession) as scratch:
        rows = scratch.write(df.withColumn("_tie", F.monotonically_increasing_id()), "positions-input")
        order = [*_order_cols(keys), F.col("_tie")]
        # The id's upper bits number the range, its lower 33 the row inside it.
        placed = materialize(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_tie")
                             .withColumn("_place", F.monotonically_increasing_id()), "positions")
    placed = placed.withColumn("_range", F.shiftright("_place", 33))
    # One row per range, a number fixed by configuration.
    before = placed.groupBy("_range").count().select(
        "_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    return (placed.join(F.broadcast(before), "_range")
            .withColumn(name, F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_range", "_before", "_place"))


def range_bucket(df: DataFrame, keys: list[str], n_buckets: int, sample_rows_per_bucket: int = 64,
                 seed: int = 7) -> Column:
    """Bucket number (0-based, ascending with ``keys``) from boundaries sampled out of ``df``.

    Rows with equal keys always share a bucket, and the boundaries are
    literals in the plan, so a recomputed task assigns the same buckets.
    Only ``n_buckets * sample_rows_per_bucket`` sampled keys reach the
    driver.  ``df`` should be a written table: it is counted and sampled.
    """
    key_struct = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)])
    if n_buckets <= 1:
        return F.lit(0)
    total = df.count()
    if total == 0:
        return F.lit(0)
    want = min(total, n_buckets * sample_rows_per_bucket)
    sample = (df.sample(False, min(1.0, want / total), seed).select(key_struct.alias("k"))
              .orderBy("k").collect())
    bounds = []
    if sample:
        step = len(sample) / n_buckets
        seen = set()
        for i in range(1, n_buckets):
            b = sample[int(step * i)]["k"]
            if tuple(b) not in seen:
                seen.add(tuple(b))
                bounds.append(b)
    if not bounds:
        return F.lit(0)
    lits = [F.struct(*[F.lit(v).alias(f"k{i}") for i, v in enumerate(b)]) for b in bounds]
    return _count_at_most(lits, key_struct)


def _count_at_most(bounds: list[Column], key: Column) -> Column:
    """Number of ascending ``bounds`` that are <= ``key``, in about 2 * sqrt(len(bounds)) comparisons.

    Every g-th boundary is compared first; that fixes a run of g - 1
    boundaries, and only those are compared next.
    """
    g = max(1, math.isqrt(len(bounds) - 1) + 1)
    if g <= 2:
        return F.size(F.filter(F.array(*bounds), lambda b: b <= key))
    coarse = F.size(F.filter(F.array(*bounds[g - 1::g]), lambda b: b <= key))
    run = F.slice(F.array(*bounds), coarse * g + 1, F.lit(g - 1))
    return coarse * g + F.size(F.filter(run, lambda b: b <= key))

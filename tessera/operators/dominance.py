"""Exact two-dimensional dominance counts per group, without pairing rows.

For rows (group, x, y) the operator counts, for every row v, the rows w of
the same group with ``x_w < x_v`` and ``y_w > y_v`` (both strict).  A join
of each row with its group would do work quadratic in the group size, and a
window over the group would sort one hot group inside one task.  Instead:

* ``x`` and ``y`` are each cut into range buckets over the whole table
  (sampled boundaries, equal keys share a bucket), so a hot group spans
  many buckets and every bucket holds a bounded share of the rows;
* rows of the same x-bucket are counted exactly among themselves, and so
  are rows of the same y-bucket whose x-bucket is smaller;
* all remaining dominating rows lie in a strictly smaller x-bucket and a
  strictly larger y-bucket, so a grid of counts per (x-bucket, y-bucket)
  cell answers them; the grid of one group is bounded by the square of
  the bucket count, a setting, not by the data.

Each of the three counts runs in ``mapInPandas`` over hash partitions sorted
within the partition, with a vectorised merge-style count in NumPy
(``earlier_greater``), so a task handles a partition's rows in O(m log^2 m).
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import range_bucket
from tessera.session import materialize, ship_by_value

ship_by_value(__name__)


def earlier_greater(values: np.ndarray, upper: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each position p: sum of ``weights[q]`` over q < p with values[p] < values[q] < upper[p].

    Level by level, blocks of 2*span positions are split into a left and a
    right half; every right-half row adds the weights of left-half rows in
    its value range.  Every earlier row is counted at exactly one level.
    """
    m = len(values)
    out = np.zeros(m, dtype=np.int64)
    if m < 2:
        return out
    uniq = np.unique(values)
    r = np.searchsorted(uniq, values).astype(np.int64)
    ur = np.searchsorted(uniq, upper, side="left").astype(np.int64)
    scale = np.int64(len(uniq) + 1)
    pos = np.arange(m, dtype=np.int64)
    w = weights.astype(np.int64)
    span = 1
    while span < m:
        block = pos // (2 * span)
        right = ((pos // span) & 1) == 1
        left = ~right
        lkeys = block[left] * scale + r[left]
        order = np.argsort(lkeys, kind="stable")
        lk = lkeys[order]
        cw = np.concatenate(([0], np.cumsum(w[left][order])))
        base = block[right] * scale
        lo = np.searchsorted(lk, base + r[right], side="right")
        hi = np.maximum(np.searchsorted(lk, base + ur[right], side="left"), lo)
        out[right] += cw[hi] - cw[lo]
        span *= 2
    return out


def _group_ids(frame: pd.DataFrame, cols: list[str]) -> np.ndarray:
    """Consecutive group numbers for rows already sorted by ``cols``."""
    change = np.zeros(len(frame), dtype=bool)
    if len(frame):
        change[0] = True
        for c in cols:
            v = frame[c].to_numpy()
            change[1:] |= v[1:] != v[:-1]
    return np.cumsum(change) - 1


def _counter(group_cols: list[str], value_col: str, weight_col: str | None, out_col: str):
    """mapInPandas body: per sorted partition, earlier-greater counts of ``value_col`` within each group."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        p = pd.concat(frames, ignore_index=True)
        gid = _group_ids(p, group_cols).astype(np.int64)
        v = p[value_col].to_numpy().astype(np.int64)
        vr = np.unique(v, return_inverse=True)[1].astype(np.int64)
        span = np.int64(vr.max() + 2)
        values = gid * span + vr
        upper = (gid + 1) * span
        weights = p[weight_col].to_numpy() if weight_col else np.ones(len(p), dtype=np.int64)
        p[out_col] = earlier_greater(values, upper, weights)
        yield p
    return run


def _bucketed_counts(cells: DataFrame, group: list[str], x: str, y: str, w: str, t: str, u: str,
                     name: str, parts: int) -> DataFrame:
    """Weighted count, per row of ``cells``, of rows with the same group, smaller x and larger y.

    ``t`` and ``u`` are range buckets of (group, x) and (group, y): equal x
    must never sit in different ``t`` buckets, nor equal y in different ``u``.
    """
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in cells.schema.fields]
    a_schema = ", ".join(fields + ["_a long"])
    # Same x-bucket: exact count, rows in (x, y) order so equal x never counts.
    with_a = (cells.repartition(parts, *group, t).sortWithinPartitions(*group, t, x, y)
              .mapInPandas(_counter([*group, t], y, w, "_a"), a_schema))
    # Same y-bucket, smaller x-bucket: rows in (x-bucket, y) order.
    with_ab = (with_a.repartition(parts, *group, u).sortWithinPartitions(*group, u, t, y)
               .mapInPandas(_counter([*group, u], y, w, "_b"), a_schema + ", _b long"))
    # Smaller x-bucket and larger y-bucket: weighted count over the grid of cells.
    grid = (cells.groupBy(*group, t, u).agg(F.sum(w).alias("_n"))
            .repartition(parts, *group).sortWithinPartitions(*group, t, u))
    g_types = ", ".join(f for f, c in zip(fields, cells.schema.fields) if c.name in group)
    s_cells = grid.mapInPandas(_counter(group, u, "_n", "_s"),
                               f"{g_types}, {t} int, {u} int, _n long, _s long").drop("_n")
    return (with_ab.join(s_cells, [*group, t, u])
            .withColumn(name, F.col("_a") + F.col("_b") + F.col("_s")).drop("_a", "_b", "_s"))


def _tie_counts(cells: DataFrame, group: list[str], x: str, y: str, w: str, name: str,
                n_buckets: int, parts: int) -> DataFrame:
    """Weighted dominance counts where x and y have few equal values per group (bucket numbers)."""
    tb = range_bucket(cells, [*group, x], n_buckets)
    ub = range_bucket(cells, [*group, y], n_buckets)
    cols = list(dict.fromkeys([*group, x, y, w, "_x", "_y"]))
    tagged = cells.select(*cols).withColumn("_tt", tb.cast("int")).withColumn("_uu", ub.cast("int"))
    return _bucketed_counts(tagged, group, x, y, w, "_tt", "_uu", name, parts).select(
        *[c for c in group if c not in ("_x", "_y")], "_x", "_y", name)


def dominance_counts(df: DataFrame, key: str, group: list[str], x: str, y: str, name: str = "dominating",
                     buckets: int | None = None) -> DataFrame:
    """Rows (key, *group, x, y, name): ``name`` counts rows of the same group with smaller x and larger y.

    ``key`` must be unique and non-null per row.  ``x`` and ``y`` are
    integers or timestamps (taken in microseconds).  Rows with a null in
    ``group``, ``x`` or ``y`` neither count nor are counted and are left out.

    Rows are first collapsed into weighted cells of equal (group, x, y), so
    bucket keys are unique and even a value shared by most rows is spread
    over buckets.  Rows of equal x (or equal y) may then sit in different
    buckets, where the bucketed count wrongly includes them; two correction
    counts remove them, each a dominance count over bucket numbers inside
    one tie, where equal values are bounded by the bucket size.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = buckets or max(1, parts)
    valid = F.lit(True)
    for c in [*group, x, y]:
        valid = valid & F.col(c).isNotNull()
    base = materialize(
        df.filter(valid).select(key, *group, _as_long(df, x, "_x"), _as_long(df, y, "_y")), "dominance-input")
    cells = materialize(base.groupBy(*group, "_x", "_y").agg(F.count(F.lit(1)).alias("_w")), "dominance-cells")
    tb = range_bucket(cells, [*group, "_x", "_y"], n_buckets)
    ub = range_bucket(cells, [*group, "_y", "_x"], n_buckets)
    tagged = materialize(cells.withColumn("_t", tb.cast("int")).withColumn("_u", ub.cast("int")),
                         "dominance-buckets")
    cell_key = [*group, "_x", "_y"]
    main = _bucketed_counts(tagged, group, "_x", "_y", "_w", "_t", "_u", "_c", parts).select(*cell_key, "_c")
    # Equal y, earlier x-bucket, later y-bucket: counted by the grid although y is not larger.
    same_y = _tie_counts(tagged, [*group, "_y"], "_t", "_u", "_w", "_e1", n_buckets, parts)
    # Equal x, earlier x-bucket, larger y: counted although x is not smaller.
    same_x = _tie_counts(tagged, [*group, "_x"], "_t", "_y", "_w", "_e2", n_buckets, parts)
    per_cell = (main.join(same_y, cell_key).join(same_x, cell_key)
                .select(*cell_key, (F.col("_c") - F.col("_e1") - F.col("_e2")).alias(name)))
    return (base.join(per_cell, cell_key)
            .select(key, *group, _restore(df, x, "_x"), _restore(df, y, "_y"), name))


def _as_long(df: DataFrame, col: str, alias: str):
    if _is_time(df, col):
        return F.unix_micros(F.col(col).cast("timestamp")).alias(alias)
    return F.col(col).cast("long").alias(alias)


def _restore(df: DataFrame, col: str, micros: str):
    if _is_time(df, col):
        return F.timestamp_micros(F.col(micros)).cast(df.schema[col].dataType).alias(col)
    return F.col(micros).cast(df.schema[col].dataType).alias(col)


def _is_time(df: DataFrame, col: str) -> bool:
    return df.schema[col].dataType.typeName() in ("timestamp", "timestamp_ntz", "date")

"""Distributed truncated SVD of a sparse matrix held as long cells.

The matrix A is a DataFrame of cells ``(row, col, w)`` (documents x terms).
The keys of its shorter side are dealt to blocks, those of its longer side to
parts, whose cells are packed once.  The only dense matrix that is kept has a
row per key of the shorter side and ``m`` columns, as one binary row per block.

The decomposition is subspace iteration with momentum (Rutishauser, Numerische
Mathematik 1969): ``m`` vectors are multiplied by A and its transpose in one
step.  Each part gets the rows that it has cells for and returns its share of
the product, so nothing of the longer side is written or sent.  Subtracting a
share of the vectors before makes each step a Chebyshev polynomial that holds
down what lies outside the ``m`` vectors.  They are made orthonormal by a QR of
every partition and one of the stacked R factors (``m x m`` each), so singular
values far below the largest are not lost as they are in products X^T X.  The
iteration stops when the leading singular values no longer move; if they still
do after ``max_passes``, that is an error.

The result is V (column factors), U (row factors) and S, with the sign of each
concept fixed so that the V entry of largest magnitude is positive (ties:
smaller column id).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ScratchTables, materialize, ship_by_value

ship_by_value(__name__)

log = logging.getLogger(__name__)

BLOCK_ROWS = 2_048      # keys of the shorter side in one block, about
PART_KEYS = 65_536      # keys of the longer side in one part, at most about
PART_ROWS = 100_000     # dense rows that a part may need at once, at most about
CELLS_A_ROW = 32        # cells in a part for each dense row sent to it, where there are so many
KEYS_AT_ONCE = 4_096    # keys of a part multiplied at once
CELLS_AT_ONCE = 64      # cells multiplied by dense rows at once; the rows fit in a processor's cache
FACTORS_AT_ONCE = 16    # R factors merged by one task, or by the driver at last

# Directions shorter than this share of the longest are rounding errors.
NOTHING = 1e-14
# Dividing by lengths below this share of the longest brings rounding errors up.
SHORT = 1e-5
# Lengths above this share of the longest lose nothing when they come from their squares.
LONG = 0.1


@dataclass
class SVDResult:
    sigma: np.ndarray          # k singular values, descending
    row_factors: DataFrame     # (row, vec): U, k entries
    col_factors: DataFrame     # (col, vec): V, k entries
    passes: int


def vector_sum(df: DataFrame, key: str, vec: str = "vec") -> DataFrame:
    """(key, vec): element-wise sum of equal-length arrays per key (partial + final aggregate)."""
    return df.groupBy(key).agg(vector_to_array(Summarizer.sum(array_to_vector(F.col(vec)))).alias("vec"))


def in_blocks(cells: DataFrame, key: str, block_rows: int) -> DataFrame:
    """(key, block, place): every key's block, and its place there in key order."""
    keys = cells.select(key).distinct()
    blocks = max(1, keys.count() // block_rows)
    placed = keys.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    return placed.withColumn("place", F.row_number().over(Window.partitionBy("block").orderBy(key)) - 1)


def dense(rows: pa.Array, m: int) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), np.float64).reshape(-1, m) for x in rows]


def start_block(index: DataFrame, m: int, seed: int) -> DataFrame:
    """(block, x, before): normal random numbers, the same for the same keys, and zeros."""

    def run(batches):
        for batch in batches:
            for b, n in zip(*(c.to_pylist() for c in batch.columns)):
                yield block_row(b, np.random.default_rng([seed, b]).standard_normal((n, m)), np.zeros((n, m)))

    return index.groupBy("block").agg(F.count("*").alias("n")).mapInArrow(run, VECTORS)


VECTORS = "block int, x binary, before binary"


def block_row(block: int, x: np.ndarray, before: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *(pa.array([v.tobytes()], pa.binary()) for v in (x, before))], ["block", "x", "before"])


def piece_product(at: np.ndarray, of: np.ndarray, w: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the sums at[i] += w[i] rows[of[i]]; a piece has cells in few rows of its block, and only those come back."""
    order = np.argsort(at, kind="stable")
    of, w = of[order], w[order]
    places, at = np.unique(at[order], return_inverse=True)
    total, taken = np.zeros((len(places), rows.shape[1])), np.empty((CELLS_AT_ONCE, rows.shape[1]))
    for i in range(0, len(at), CELLS_AT_ONCE):
        a = at[i:i + CELLS_AT_ONCE]
        # A small dense matrix of these cells: their sums are one matrix product.
        few = np.zeros((a[-1] - a[0] + 1, len(a)))
        few[a - a[0], np.arange(len(a))] = w[i:i + CELLS_AT_ONCE]
        total[a[0]:a[-1] + 1] += few @ np.take(rows, of[i:i + CELLS_AT_ONCE], axis=0, out=taken[:len(a)], mode="clip")
    return places.astype(np.int32), total


def root_of_squares(squares: np.ndarray) -> np.ndarray:
    """A matrix R with R^T R = ``squares``, which serves as an R factor."""
    values, v = np.linalg.eigh(squares)
    return np.sqrt(np.maximum(values, 0))[:, None] * v.T


def pack_parts(cells: DataFrame, index: DataFrame, near: str, far: str, parts: int) -> DataFrame:
    """One row per part: its keys of the longer side, the dense rows it needs (places in blocks), and its cells by number of both."""
    kind = cells.schema[far].dataType.simpleString()
    dealt = cells.join(index, near).select(F.pmod(F.xxhash64(far), F.lit(parts)).cast("int").alias("part"), F.col(far).alias("key"), "block", "place", "w")

    def run(part, table):
        keys = table["key"].combine_chunks().dictionary_encode()
        at = (table["block"].to_numpy().astype(np.int64) << 32) + table["place"].to_numpy()
        needed, of = np.unique(at, return_inverse=True)
        key = keys.indices.to_numpy()
        order = np.argsort(key, kind="stable")
        blocks, first = np.unique(needed >> 32, return_index=True)
        places = [p.astype(np.int32).tobytes() for p in np.split(needed & 0xFFFFFFFF, first[1:])]
        numbers = [x[order].tobytes() for x in (key.astype(np.int32), of.astype(np.int32), table["w"].to_numpy())]
        return pa.table({"part": pa.array([part[0].as_py()], pa.int32()), "keys": pa.array([keys.dictionary.to_pylist()], pa.list_(keys.type.value_type)),
                         "blocks": pa.array([blocks.tolist()], pa.list_(pa.int32())), "places": pa.array([places], pa.list_(pa.binary())),
                         **{name: pa.array([x], pa.binary()) for name, x in zip(("key", "of", "w"), numbers)}})

    return dealt.groupBy("part").applyInArrow(run, f"part int, keys array<{kind}>, blocks array<int>, places array<binary>, key binary, of binary, w binary")


def needed_rows(parts: DataFrame, x: DataFrame, mix: np.ndarray) -> DataFrame:
    """(part, block, x): the rows of ``x`` times ``mix`` that each part has cells for."""

    def run(batches):
        for batch in batches:
            for b, rows, wanted in zip(batch.column("block").to_pylist(), dense(batch.column("x"), len(mix)), batch.column("wanted")):
                rows = rows @ mix
                for need in wanted:
                    own = rows[np.frombuffer(need["places"].as_buffer(), np.int32)]
                    yield pa.RecordBatch.from_arrays([pa.array([need["part"].as_py()], pa.int32()), pa.array([b], pa.int32()), pa.array([own.tobytes()], pa.binary())],
                                                     ["part", "block", "x"])

    needs = parts.select("part", F.explode(F.arrays_zip("blocks", "places")).alias("need")).groupBy(F.col("need.blocks").alias("block")).agg(
        F.collect_list(F.struct("part", F.col("need.places").alias("places"))).alias("wanted"))
    return x.join(needs, "block").select("block", "x", "wanted").mapInArrow(run, "part int, block int, x binary")


def part_products(rows: pa.Table, packed: pa.Table, m: int):
    """For some keys of a part at a time: the number of the first, the product of their cells with the dense rows, and these cells."""
    order = np.argsort(rows["block"].to_numpy())
    x = np.concatenate([dense([rows["x"][i]], m)[0] for i in order.tolist()])
    key, of, w = (np.frombuffer(packed[name][0].as_buffer(), kind) for name, kind in (("key", np.int32), ("of", np.int32), ("w", np.float64)))
    keys = len(packed["keys"][0])
    for first in range(0, keys, KEYS_AT_ONCE):
        a, b = np.searchsorted(key, [first, first + KEYS_AT_ONCE])
        yield first, piece_product(key[a:b] - first, of[a:b], w[a:b], x)[1], (key[a:b] - first, of[a:b], w[a:b])


def multiply(parts: DataFrame, x: DataFrame, mix: np.ndarray, pull: float = 0.0, middle: np.ndarray | None = None, level: bool = False) -> DataFrame:
    """A^T A times X, the vectors ``x`` times ``mix``, less the momentum that holds down squared singular values up to ``pull``.

    The result has X itself as ``before``, and the R factors of A X in rows of
    negative block numbers; they come from squares, which is faster, where all
    singular values are ``level``.  With ``middle`` it is A^T (A X middle), and
    ``before`` is X middle.
    """
    m = mix.shape[1]

    def partial(rows, packed):
        needed = [len(p.as_buffer()) // 4 for p in packed["places"][0]]
        total, r = np.zeros((sum(needed), m if middle is None else middle.shape[1])), np.zeros((m if level else 0, m))
        for _, y, (key, of, w) in part_products(rows, packed, m):
            r = r + y.T @ y if level else np.linalg.qr(np.vstack([r, y]), mode="r")
            at, sums = piece_product(of, key, w, y if middle is None else y @ middle)
            total[at] += sums
        r = root_of_squares(r) if level else r
        shares = [x.tobytes() for x in np.split(total, np.cumsum(needed)[:-1])]
        return pa.table({"block": pa.array([*packed["blocks"][0].as_py(), -1 - packed["part"][0].as_py() % FACTORS_AT_ONCE], pa.int32()),
                         "places": pa.array([*packed["places"][0].as_py(), None], pa.binary()),
                         "x": pa.array([*shares, r.tobytes()], pa.binary()), "before": pa.nulls(len(needed) + 1, pa.binary())})

    def own(batches):
        for batch in batches:
            for b, now, last in zip(batch.column("block").to_pylist(), *(dense(batch.column(c), len(mix)) for c in ("x", "before"))):
                now = now @ mix
                held = -pull / 2 * now - pull**2 / 16 * (last @ mix) if pull else np.zeros_like(now)
                now, held = (now, held) if middle is None else (now @ middle, held @ middle)
                yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.nulls(1, pa.binary()), *(pa.array([v.tobytes()], pa.binary()) for v in (held, now))],
                                                 ["block", "places", "x", "before"])

    def add_up(batches):
        # A block's own row comes first, as its places are null.
        block = None
        for batch in batches:
            for b, places, share, last in zip(batch.column("block").to_pylist(), batch.column("places"), batch.column("x"), batch.column("before")):
                if b != block:
                    if block is not None:
                        yield block_row(block, total, before)
                    block, total, before = b, np.zeros((0, m)), np.zeros((0, m))
                if b < 0:
                    total = np.linalg.qr(np.vstack([total, *dense([share], m)]), mode="r")
                elif not places.is_valid:
                    width = m if middle is None else middle.shape[1]
                    total, before = dense([share], width)[0].copy(), dense([last], width)[0]
                else:
                    total[np.frombuffer(places.as_buffer(), np.int32)] += dense([share], total.shape[1])[0]
        if block is not None:
            yield block_row(block, total, before)

    x = x.filter("block >= 0")
    shares = needed_rows(parts, x, mix).groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(partial, "block int, places binary, x binary, before binary")
    every = shares.union(x.mapInArrow(own, "block int, places binary, x binary, before binary"))
    return every.repartition("block").sortWithinPartitions("block", F.col("places").isNotNull()).mapInArrow(add_up, VECTORS)


def triangles(x: DataFrame, m: int) -> tuple[np.ndarray, np.ndarray]:
    """R factors of a QR decomposition of all blocks, and of the rows of negative block numbers."""

    def merged(rows):
        r = [np.zeros((0, m)), np.zeros((0, m))]
        for block, part in rows:
            r[block < 0] = np.linalg.qr(np.vstack([r[block < 0], part]), mode="r")
        return r

    def run(batches):
        r = merged(row for batch in batches for row in zip(batch.column("block").to_pylist(), dense(batch.column("x"), m)))
        yield pa.RecordBatch.from_arrays([pa.array([0, -1], pa.int32()), pa.array([part.tobytes() for part in r], pa.binary())], ["block", "x"])

    parts, many = x.select("block", "x").mapInArrow(run, "block int, x binary"), x.rdd.getNumPartitions()
    while many > FACTORS_AT_ONCE:
        many = -(-many // FACTORS_AT_ONCE)
        parts = parts.repartition(many).mapInArrow(run, "block int, x binary")
    return tuple(merged((p["block"], np.frombuffer(p["x"], np.float64).reshape(-1, m)) for p in parts.collect()))


def lengths_of(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and right singular vectors (rows)."""
    return np.linalg.svd(r, full_matrices=False)[1:]


def change(x: DataFrame, mix: np.ndarray) -> DataFrame:
    """The vectors of every block, and those before, times a small matrix."""

    def run(batches):
        for batch in batches:
            for b, now, last in zip(batch.column("block").to_pylist(), *(dense(batch.column(c), len(mix)) for c in ("x", "before"))):
                yield block_row(b, now @ mix, last @ mix)

    return x.filter("block >= 0").mapInArrow(run, VECTORS)


def orthonormal(x: DataFrame, r: np.ndarray, turn: np.ndarray, scratch: ScratchTables) -> tuple[DataFrame, np.ndarray]:
    """(y, mix): y times mix has orthonormal columns that span those of x times turn, given the R factor of x."""
    lengths, v = lengths_of(r @ turn)
    kept = lengths > NOTHING * lengths[0]
    mix = turn @ (v[kept].T / lengths[kept])
    if lengths[kept][-1] < SHORT * lengths[0]:
        # A second turn removes the rounding errors.
        x = scratch.replace(change(x, mix), "svd-vectors")
        again, v = lengths_of(triangles(x, mix.shape[1])[0])
        mix = v.T / again
    return x, mix


def factors(x: DataFrame, mix: np.ndarray, index: DataFrame, key: str) -> DataFrame:
    """(key, vec): the rows of all blocks times a small matrix, by key."""

    def run(batches):
        for batch in batches:
            for b, rows in zip(batch.column("block").to_pylist(), dense(batch.column("x"), mix.shape[0])):
                out = rows @ mix
                offsets = np.arange(len(out) + 1, dtype=np.int32) * mix.shape[1]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(out), b, np.int32)), pa.array(np.arange(len(out), dtype=np.int32)),
                                                  pa.ListArray.from_arrays(pa.array(offsets), pa.array(out.ravel()))], ["block", "place", "vec"])

    return x.mapInArrow(run, "block int, place int, vec array<double>").join(index, ["block", "place"]).select(F.col(key).alias("key"), "vec")


def part_factors(parts: DataFrame, x: DataFrame, mix: np.ndarray) -> DataFrame:
    """(key, vec): the rows of A X for every key of the longer side, X being ``x`` times ``mix``."""
    m = mix.shape[1]

    def run(rows, packed):
        out = np.concatenate([y for _, y, _ in part_products(rows, packed, m)])
        offsets = pa.array(np.arange(len(out) + 1, dtype=np.int32) * m)
        return pa.table({"key": packed["keys"][0].values, "vec": pa.ListArray.from_arrays(offsets, pa.array(out.ravel()))})

    kind = parts.schema["keys"].dataType.elementType.simpleString()
    return needed_rows(parts, x, mix).groupBy("part").cogroup(parts.groupBy("part")).applyInArrow(run, f"key {kind}, vec array<double>")


def truncated_svd(cells: DataFrame, k: int, row: str = "row", col: str = "col", w: str = "w",
                  oversample: int | None = None, max_passes: int = 100, tol: float = 1e-12,
                  zero_tol: float = 1e-9, seed: int = 17, block_rows: int = BLOCK_ROWS) -> SVDResult:
    """Rank-k SVD of the matrix given by cells (row, col, w).

    Singular values below ``zero_tol`` of the largest are treated as zero
    and dropped, so fewer than k concepts come back for a low-rank matrix, and
    none for one of zeros.
    """
    spark = cells.sparkSession
    with ScratchTables(spark) as scratch:
        a = cells.select(F.col(row).alias("r"), F.col(col).alias("c"), F.col(w).cast("double").alias("w"))
        a = scratch.write(a.filter("w != 0 and r is not null and c is not null"), "svd-cells")
        n = a.agg(F.count("*").alias("cells"), F.count_distinct("r").alias("r"), F.count_distinct("c").alias("c")).first()
        if not n["cells"]:
            none = cells.limit(0)
            empty = F.array().cast("array<double>").alias("vec")
            return SVDResult(np.zeros(0), none.select(row, empty), none.select(col, empty), 0)
        near, far = ("c", "r") if n["c"] <= n["r"] else ("r", "c")
        index = scratch.write(in_blocks(a, near, block_rows), "svd-index")
        # A part gets each dense row once, however many of its cells need it.
        most = CELLS_A_ROW * n[near] if n[near] <= PART_ROWS else PART_ROWS
        parts = scratch.write(pack_parts(a, index, near, far, 1 + max(n["cells"] // most, n[far] // PART_KEYS)), "svd-parts")

        # The wider the block, the fewer passes; the data that all passes move
        # stays about the same.
        m = min(oversample or 3 * k, n[near])
        x = scratch.write(start_block(index, m, seed), "svd-vectors")
        x, mix = orthonormal(x, triangles(x, m)[0], np.eye(m), scratch)
        before, passes, pull, level = None, 0, 0.0, False
        while True:
            m = mix.shape[1]
            x = scratch.replace(multiply(parts, x, mix, pull, level=level), "svd-vectors")
            r, of_product = triangles(x, m)
            sigma, v = lengths_of(of_product)
            top = sigma[:k]
            if before is not None and len(before) == len(top):
                moved = np.abs(top - before) - NOTHING * top[0]
                log.info("svd pass %d: largest change %.3e", passes, moved.max())
                if (moved <= tol * top).all():
                    break
            if passes == max_passes:
                raise RuntimeError(f"singular values still move after {max_passes} passes")
            before, passes = top, passes + 1
            kept = sigma > NOTHING * sigma[0]
            turn = v[kept].T / sigma[kept]
            steep = sigma[kept][-1] < SHORT * sigma[0]
            if steep:
                # The squares of such singular values are too far apart for one step.
                x = scratch.replace(multiply(parts, x.select("block", F.col("before").alias("x"), "before"), np.eye(m), middle=turn), "svd-vectors")
                turn = np.eye(turn.shape[1])
                r = triangles(x.filter("block >= 0"), len(turn))[0]
            x, mix = orthonormal(x, r, turn, scratch)
            level = sigma[-1] > LONG * sigma[0]
            # Whatever lies outside the block has smaller singular values than all in it.
            pull = float(sigma[-1] ** 2) if m < n[near] and kept.all() and not steep else 0.0
        kept = sigma[:k] > zero_tol * sigma[0]
        sigma, v = sigma[:k][kept], v[:k][kept].T
        vectors = x.filter("block >= 0").select("block", F.col("before").alias("x"))
        out = {near: materialize(factors(vectors, v, index, near), "svd-factors"),
               far: materialize(part_factors(parts, vectors, v / sigma), "svd-factors")}
    signs = F.array(*map(F.lit, _sign_convention(out["c"], len(sigma)).tolist()))
    u, v = (out[side].withColumn("vec", F.zip_with("vec", signs, lambda x, s: x * s)) for side in "rc")
    return SVDResult(sigma, u.withColumnRenamed("key", row), v.withColumnRenamed("key", col), passes)


def _sign_convention(v: DataFrame, r: int) -> np.ndarray:
    """+1/-1 per concept so that its entry of largest magnitude is positive (ties: smaller key)."""
    cells = v.select("key", F.posexplode("vec").alias("c", "x"))
    best = cells.groupBy("c").agg(F.max(F.struct(F.abs("x").alias("a"), (-F.col("key")).alias("nk"),
                                                 F.col("x").alias("x"))).alias("b"))
    signs = np.ones(r)
    for row in best.select("c", "b.x").collect():
        signs[row["c"]] = -1.0 if row["x"] < 0 else 1.0
    return signs

"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order.  It is posted in the
inverted files of the first few; a query reads the files of its own first few
pivots, ranks what it finds there by the footrule distance between the two
orders, and measures the best of them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_columns

# Pivots are picked from so many rows at most; all rows are indexed.
PIVOT_SAMPLE_ROWS = 8_192
MAX_PIVOTS = 160
ROWS_PER_PIVOT = 64
POSTED = 16         # files that hold a vector
READ = 10           # files that a query reads
ORDER_LENGTH = 64   # pivots in the compared orders
MEASURED = 0.15     # of each file, the share that is measured exactly for a query
LEAST_MEASURED = 1_000
FILE_ROWS = 8_192   # longer files are split, as are longer query lists of a file
QUERY_ROWS = 1_024


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vec) of the rows that take part: no null, zero or non-finite vectors."""
    fine = F.expr(f"size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
                  f" and exists(`{vector}`, x -> x != 0)")
    return vectors.filter(F.col(key).isNotNull() & F.col(vector).isNotNull() & fine).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vec"))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def pick_pivots(rows: DataFrame, n: int) -> np.ndarray:
    """Up to ``n`` different vectors from a bounded sample drawn by a hash of the id."""
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE_ROWS).toPandas()["vec"]
    different = dict.fromkeys(tuple(v) for v in sample)
    return np.array(list(different)[:n])


def with_orders(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``order``: the nearest pivots' numbers, nearest first."""
    length = min(ORDER_LENGTH, len(pivots))
    shared = rows.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        for whole in batches:
            for first in range(0, whole.num_rows, 2000):
                batch = whole.slice(first, 2000)
                d = (p * p).sum(1) - 2 * matrix(batch.column(1)) @ p.T
                order = np.argsort(d, axis=1, kind="stable")[:, :length].astype(np.int32)
                order = pa.ListArray.from_arrays(np.arange(len(order) + 1, dtype=np.int32) * length, order.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, order], ["id", "vec", "asks", "order"])

    return rows.select("id", "vec", "asks").mapInArrow(run, "id long, vec array<double>, asks boolean, order array<int>")


def footrule(query: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """Footrule distance of one order to many; a pivot missing from an order stands right behind its end."""
    length = len(query)
    place = np.full(pivots, length, np.int64)
    place[query] = np.arange(length)
    cost = np.abs(place - np.arange(length)[:, None]) - (length - place)
    return cost[np.arange(length), orders].sum(1) + length * (length + 1) // 2


def search(rows: DataFrame, k: int, pivots: np.ndarray, measured: float = MEASURED) -> DataFrame:
    """(query_id, rank, vec_id, score) for the rows that ask; ``measured`` 1 measures whole files."""
    posted = with_orders(rows, pivots).select("*", F.posexplode(F.slice("order", 1, POSTED)).alias("place", "file"))
    posted = posted.withColumn("asks", F.col("asks") & (F.col("place") < READ))
    # One row per pivot, of which there are MAX_PIVOTS at most.
    sizes = F.broadcast(posted.groupBy("file").agg(
        F.ceil(F.count("*") / FILE_ROWS).cast("int").alias("parts"),
        F.ceil(F.count(F.when(F.col("asks"), 1)) / QUERY_ROWS).cast("int").alias("lists")))
    posted = posted.join(sizes, "file")
    part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    asked = F.pmod(F.xxhash64("id"), F.col("lists")).cast("int")
    columns = ["file", "part", "list", "id", "vec", "order"]
    held = posted.filter("lists > 0").withColumn("part", part).withColumn("list", F.explode(F.expr("sequence(0, lists - 1)"))).select(columns)
    asking = posted.filter("asks").withColumn("list", asked).withColumn("part", F.explode(F.expr("sequence(0, parts - 1)"))).select(
        [F.col(c).alias(c) for c in columns])
    n_pivots = len(pivots)

    def rank(queries: pa.Table, there: pa.Table) -> pa.Table:
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if queries.num_rows and there.num_rows:
            there = there.sort_by("id").combine_chunks()
            queries = queries.combine_chunks()
            most = max(LEAST_MEASURED, int(measured * there.num_rows))
            ids, vecs, orders = there["id"].to_numpy(), matrix(there["vec"].combine_chunks()), matrix(there["order"].combine_chunks())
            for q, v, o in zip(queries["id"].to_numpy(), matrix(queries["vec"].combine_chunks()),
                               matrix(queries["order"].combine_chunks()), strict=True):
                best = np.arange(len(ids))
                if len(ids) > most:
                    best = np.argsort(footrule(o, orders, n_pivots), kind="stable")[:most]
                best = best[ids[best] != q]
                d = np.sqrt(((vecs[best] - v) ** 2).sum(1))
                near = np.lexsort((ids[best], d))[:k]
                out.append((np.full(len(near), q), ids[best[near]], d[near]))
        return pa.table({n: np.concatenate(c) for n, c in zip(("query_id", "vec_id", "score"), zip(*out, strict=True), strict=True)})

    keys = ["file", "part", "list"]
    found = (asking.groupBy(keys).cogroup(held.groupBy(keys))
             .applyInArrow(rank, "query_id long, vec_id long, score double").dropDuplicates(["query_id", "vec_id"]))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest(vectors: DataFrame, is_query, k: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for every query, nearest first.

    ``is_query`` maps the key column to a condition.  Distances are Euclidean,
    in double precision, ties go to the smaller id; a query is not its own
    neighbour.  Vectors that are null, zero or hold null or non-finite numbers
    take no part.  All vectors need one length.  Rows of an equal id count as one vector
    (any of them).  A query for which the index finds fewer than ``k``, though
    there are more, is answered by measuring every vector.
    """
    rows = usable(vectors, key, vector).dropDuplicates(["id"]).withColumn("asks", is_query(F.col("id")))
    n = rows.count()
    pivots = pick_pivots(rows, max(1, min(MAX_PIVOTS, n // ROWS_PER_PIVOT)))
    if n < 2:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = search(rows, k, pivots).persist()
    complete = found.filter(F.col("rank") == min(k, n - 1)).select(F.col("query_id").alias("id"))
    short = rows.filter("asks").select("id").join(complete, "id", "left_anti").persist()
    if short.isEmpty():
        return found
    marked = rows.drop("asks").join(short.withColumn("asks", F.lit(True)), "id", "left").fillna(False, ["asks"])
    whole = search(marked, k, pivots[:1], measured=1)
    return found.join(short.withColumnRenamed("id", "query_id"), "query_id", "left_anti").unionByName(whole)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding."""
    return nearest(read_columns(spark, folder, "embeddings", "vec_id", "embedding"), lambda key: key % 100 == 0)

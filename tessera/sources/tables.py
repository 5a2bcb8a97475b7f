"""Readers for the corpus tables.

Tables are Parquet files named ``<folder>/<name>.parquet``.  Readers select
only the columns a job needs so that Catalyst prunes the scan
(``ReadSchema`` in the plan) and push filters to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fixed word lists: small, never growing with the corpus.  Above this many
# rows a broadcast of them is refused and a shuffle join is used instead.
WORD_LIST_BROADCAST_LIMIT = 100_000

# Source files whose texts one task handles, about.  Spark joins small partitions
# by their compressed size, but the terms of a text take many times that memory.
FILES_A_PARTITION = 2_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows with an equal key are identical copies.

    Spark plans this as a partial aggregate before the shuffle, so even a key
    repeated across a third of the table reaches its reducer as one row per
    map task.  The result is hash-partitioned on ``key``, which later
    per-document grouping reuses without another exchange.
    """
    return df.dropDuplicates([key])


def source_files(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct file versions (one row per file_id), hash-partitioned on it.

    Texts are dealt to as many partitions as the table needs for tasks of bounded size.
    """
    cols = columns or ["file_id", "repo_id", "repo", "path", "text", "n_bytes", "committed_at", "ingested_at"]
    if "file_id" not in cols:
        cols = ["file_id", *cols]
    rows = read_table(spark, folder, "source_files", cols)
    files = distinct_by_key(rows, "file_id")
    if "text" not in cols:
        return files
    n = rows.count()
    partitions = max(n // FILES_A_PARTITION, min(n // 100, spark.sparkContext.defaultParallelism))
    return files.repartition(partitions, "file_id") if partitions > 1 else files


def small_word_table(df: DataFrame) -> DataFrame:
    """Broadcast a fixed word list after checking that it really is small."""
    n = df.count()
    if n <= WORD_LIST_BROADCAST_LIMIT:
        return F.broadcast(df)
    return df


def reserved_words(spark: SparkSession, folder: str, lists: list[str] | None = None) -> DataFrame:
    """Case-sensitive reserved words as a one-column table ``word``.

    ``lists`` selects the lists to use ('language', 'extra'); all by default.
    """
    df = read_table(spark, folder, "reserved_words", ["word", "list"])
    if lists:
        df = df.filter(F.col("list").isin(lists))
    return small_word_table(df.select("word").distinct())


def stop_words(spark: SparkSession, folder: str) -> DataFrame:
    return small_word_table(read_table(spark, folder, "stop_words", ["word"]).distinct())


def lemmas(spark: SparkSession, folder: str) -> DataFrame:
    return small_word_table(read_table(spark, folder, "lemmas", ["form", "lemma"]).dropDuplicates(["form"]))

"""Tokenizing and term statistics over documents, as long DataFrames.

A document is a row ``(doc, text)``.  Terms are produced in long form, one
row per occurrence ``(doc, term)``, and every statistic (term frequency,
document totals, document frequency) is an aggregate over that form.  No
per-document list or vocabulary map is ever built on the driver.

When the documents arrive hash-partitioned on ``doc`` (as
``sources.tables.distinct_by_key`` leaves them), the explode and the
broadcast anti-joins keep that partitioning, so grouping by ``(doc, term)``
needs no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.operators.ordering import dense_positions

from tessera.functions import text as T


def tokens(docs: DataFrame, doc: str, pieces: Column) -> DataFrame:
    """(doc, token): the non-empty strings of the array ``pieces``."""
    return (docs.select(doc, F.explode(pieces).alias("token"))
            .filter(F.col("token") != ""))


def drop_words(df: DataFrame, col: str, words: DataFrame) -> DataFrame:
    """Anti-join: drop rows whose ``col`` equals (case-sensitively) a ``word``."""
    return df.join(words.withColumnRenamed("word", col), on=col, how="left_anti")


def code_terms(docs: DataFrame, reserved: DataFrame, doc: str = "file_id", text: str = "text") -> DataFrame:
    """(doc, term) occurrences of a source file's identifier words.

    Comments are removed (strings honoured), non-letters become spaces, the
    pieces between white space that equal a reserved word are dropped, and
    each remaining piece is split at camel-case boundaries and lower-cased.
    Reserved words go before the split, so 'forEach' still yields 'for'.
    """
    toks = drop_words(tokens(docs, doc, T.code_words(text)), "token", reserved)
    return toks.select(doc, F.explode(F.split(T.camel_split(F.col("token")), " ")).alias("term")) \
        .select(doc, F.lower("term").alias("term"))


def term_freq(terms: DataFrame, doc: str = "file_id") -> DataFrame:
    """(doc, term, tf) with tf >= 1."""
    return terms.groupBy(doc, "term").agg(F.count(F.lit(1)).alias("tf"))


def doc_totals(docs: DataFrame, tf: DataFrame, doc: str = "file_id") -> DataFrame:
    """(doc, n_terms) for every document, those without terms included (0)."""
    totals = tf.groupBy(doc).agg(F.sum("tf").alias("n_terms"))
    return (docs.select(doc).join(totals, doc, "left")
            .select(doc, F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms")))


def doc_freq(tf: DataFrame) -> DataFrame:
    """(term, df): documents containing each term.

    ``tf`` has one row per (doc, term), so df is a plain count; the
    aggregate runs partial on the map side before its shuffle by term.
    """
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def df_band(df: DataFrame, lo: int = 10, hi: int = 50) -> DataFrame:
    """Terms with lo <= df <= hi, with 1-based pos in order of (df, term)."""
    band = df.filter(F.col("df").between(lo, hi)).select("term", "df")
    # The band grows with the corpus, so it is numbered in range buckets, not one task.
    return dense_positions(band, ["df", "term"], "pos").select("pos", "term", "df")


def df_top_n(df: DataFrame, n: int = 50000) -> DataFrame:
    """The n terms of highest df (ties: term ascending) with their 1-based rank."""
    top = df.orderBy(F.col("df").desc(), F.col("term")).limit(n)
    w = Window.orderBy(F.col("df").desc(), F.col("term"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "term", "df")


def df_bottom_n(df: DataFrame, n: int = 1000) -> DataFrame:
    """The n terms of lowest df (ties: term ascending) with their 1-based rank."""
    low = df.orderBy(F.col("df"), F.col("term")).limit(n)
    w = Window.orderBy(F.col("df"), F.col("term"))
    return low.select(F.row_number().over(w).cast("bigint").alias("rank"), "term", "df")


def with_idf(df: DataFrame, n_docs: Column | int, smooth: bool = False) -> DataFrame:
    """Add idf = ln(N/df), or ln((N+1)/(df+1)) when ``smooth``."""
    n = F.lit(n_docs) if isinstance(n_docs, int) else n_docs
    if smooth:
        idf = F.log((n + 1) / (F.col("df") + 1))
    else:
        idf = F.log(n / F.col("df"))
    return df.withColumn("idf", idf)


def document_count(docs: DataFrame) -> int:
    """N: all documents, those without terms included (one scalar to the driver)."""
    return docs.count()

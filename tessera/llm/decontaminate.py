"""Benchmark passages in documents, found with a distributed positional inverted index.

Benchmark texts are cut into windows of consecutive words.  The index stores
the postings of every term that is the rarest of some window: document, place
and the words around it.  A window's search starts from its rarest term's list,
shifted by the term's place in the window; the lists of its other terms are
intersected with it inside the stored surroundings, so they need no shuffle.
Everything is DataFrame and SQL work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_columns
from tessera.session import ScratchTables, materialize

WINDOW = 10
NEAR_SHARE = 0.8    # of a window's words around its rarest term make a proximity match
# Benchmark terms are sent to every executor up to this number, and joined by a shuffle beyond it.
BROADCAST_TERMS = 2_000_000
# The same for windows, which carry their words.
BROADCAST_WINDOWS = 200_000

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Runs of digits, a-z and non-ASCII characters after lower-casing A-Z; null has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), ASCII_UPPER, ASCII_UPPER.lower())
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def split_documents(docs: DataFrame, key: str, text: str, scratch: ScratchTables) -> DataFrame:
    """(doc, k1, k2, words, n_words) of all rows, split once; k1 and k2 name the row's key and text, so equal rows share them."""
    rows = keyed(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), "text").select("doc", "k1", "k2", words_of("text").alias("words"))
    return scratch.write(rows.withColumn("n_words", F.size("words").cast("long")), "document-words")


def keyed(docs: DataFrame, text: str) -> DataFrame:
    """Adds a 128-bit key of the whole row content that counts here: equal rows share it."""
    return docs.withColumn("k1", F.xxhash64("doc", text)).withColumn("k2", F.xxhash64(F.lit(1), "doc", text))


def bounded(table: DataFrame, limit: int = BROADCAST_TERMS) -> DataFrame:
    return F.broadcast(table) if table.count() <= limit else table


def windows_of(benchmark: DataFrame, item: str, text: str, size: int) -> tuple[DataFrame, DataFrame]:
    """(window, words) of all different windows, and (window, item) of the items that hold them."""
    cut = (benchmark.filter(F.col(item).isNotNull()).select(F.col(item).cast("string").alias("item"), words_of(text).alias("all"))
           .filter("size(all) > 0").distinct()
           .withColumn("at", F.explode(F.expr(f"sequence(1, greatest(1, size(all) - {size - 1}))")))
           .select("item", F.slice("all", F.col("at"), F.lit(size)).alias("words")))
    cut = cut.withColumn("window", F.sha2(F.array_join("words", " ").cast("binary"), 256))
    return cut.select("window", "words").dropDuplicates(["window"]), cut.select("window", "item").distinct()


def find_passages(documents: DataFrame, benchmark: DataFrame, scratch: ScratchTables, item: str = "item_id",
                  item_text: str = "text", size: int = WINDOW, shortest: int = 1, near_share: float = NEAR_SHARE) -> DataFrame:
    """Matches of benchmark windows in documents: k1, k2, start, length, window, exact, item.

    ``documents`` comes from :func:`split_documents`.  ``exact`` tells a phrase
    from a proximity match, where most of the window's words stand around its
    rarest term.  Benchmark texts of fewer than ``size`` words are one window,
    if they have ``shortest`` at least.
    """
    windows, holders = windows_of(benchmark, item, item_text, size)
    windows = scratch.write(windows.filter(F.size("words") >= shortest), "benchmark-windows")

    terms = windows.select(F.explode("words").alias("term")).distinct()
    rarity = documents.select(F.explode("words").alias("term")).join(bounded(terms), "term").groupBy("term").count()
    # Terms that no document holds drop out here: their windows can still have near matches.
    rarest = (windows.select("window", F.posexplode("words").alias("place", "term")).join(rarity, "term")
              .groupBy("window").agg(F.min(F.struct("count", "place", "term")).alias("t")))
    searched = scratch.write(rarest.join(windows, "window").select("window", "words", "t.place", "t.term"), "window-terms")

    postings = scratch.write(
        documents.select("k1", "k2", "words", F.posexplode("words").alias("at", "term")).join(bounded(searched.select("term").distinct()), "term")
        .select("term", "k1", "k2", "at", F.least("at", F.lit(size - 1)).alias("before"),
                F.expr(f"slice(words, greatest(1, at - {size - 2}), least(at, {size - 1}) + {size})").alias("around")), "postings")
    exact = F.expr("before >= place and slice(around, greatest(1, before - place + 1), size(words)) = words")
    near = F.expr(f"size(array_intersect(around, words)) >= {near_share} * size(array_distinct(words))")
    return (postings.join(bounded(searched, BROADCAST_WINDOWS), "term").withColumn("exact", exact).filter(F.col("exact") | near)
            .select("k1", "k2", (F.col("at") - F.col("place")).alias("start"), F.size("words").alias("length"), "window", "exact")
            .join(bounded(holders), "window"))


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """Per row: key, n_words, n_hit (words inside exact matches), items (sorted), n_near (items near, not exact).

    One row per input row.  A null text has no words and no hits; a benchmark
    text without words matches nothing.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        documents = split_documents(docs, key, text, scratch)
        found = scratch.write(find_passages(documents, benchmark, scratch, **options), "benchmark-matches")
        exact = found.filter("exact")
        hit = (exact.select("k1", "k2", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word")).distinct()
               .groupBy("k1", "k2").agg(F.count("*").alias("n_hit")))
        items = found.groupBy("k1", "k2", "item").agg(F.max("exact").alias("exact")).groupBy("k1", "k2").agg(
            F.array_sort(F.collect_list(F.when(F.col("exact"), F.col("item")))).alias("items"),
            F.count(F.when(~F.col("exact"), 1)).alias("n_near"))
        rows = documents.select(F.col("doc").alias(key), "k1", "k2", "n_words")
        return materialize(
            rows.join(items.join(hit, ["k1", "k2"], "left"), ["k1", "k2"], "left")
            .select(key, "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.coalesce("n_near", F.lit(0)).alias("n_near")),
            "contamination")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that hold no window of a benchmark text word for word."""
    with ScratchTables(docs.sparkSession) as scratch:
        found = find_passages(split_documents(docs, key, text, scratch), benchmark, scratch, **options).filter("exact").select("k1", "k2").distinct()
        found = materialize(found, "contaminated-rows")
    row = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("doc"), F.col(text).alias("text"))
    return keyed(row, "text").join(found, ["k1", "k2"], "left_anti").select("row.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in benchmark passages, and of which items."""
    found = mark_contaminated(read_columns(spark, folder, "documents", "doc_id", "text"), read_columns(spark, folder, "benchmark", "item_id", "text"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), F.col("n_near").alias("n_near_items"))

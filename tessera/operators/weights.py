"""TF-IDF cells, vocabulary ids and sparse vectors.

The term-document matrix is kept as long cells ``(doc, term, tf, weight)``.
Joins are equi-joins on ``term`` (to the document-frequency table) and on
``doc`` (to per-document totals); both sides of each join grow with the
corpus, so they are left to the planner (sort-merge or shuffled hash, with
AQE splitting skewed partitions) rather than forced to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.ordering import dense_positions


def tfidf_norm(tf: DataFrame, totals: DataFrame, vocab: DataFrame, doc: str = "file_id") -> DataFrame:
    """(doc, term, tf, weight) with weight = tf * idf / n_terms, in-vocabulary terms only.

    ``vocab`` holds (term, idf); ``totals`` holds (doc, n_terms) counted
    before the vocabulary cut.  Documents with no in-vocabulary term vanish.
    """
    cells = tf.join(vocab.select("term", "idf"), "term")
    cells = cells.join(totals.select(doc, "n_terms"), doc)
    return cells.select(doc, "term", "tf", (F.col("tf") * F.col("idf") / F.col("n_terms")).alias("weight"))


def tfidf_raw(tf: DataFrame, idf: DataFrame, doc: str = "file_id") -> DataFrame:
    """(doc, term, tf, df, weight) with weight = tf * idf, no length normalization."""
    return (tf.join(idf.select("term", "df", "idf"), "term")
            .select(doc, "term", "tf", "df", (F.col("tf") * F.col("idf")).alias("weight")))


def vocabulary(band: DataFrame) -> DataFrame:
    """(term_id, term, df, idf): 0-based ids in ascending term order.

    A document-frequency band grows with the corpus (rare identifiers), so
    ids come from range-bucketed positions rather than one ordered task.
    """
    numbered = dense_positions(band, ["term"], "pos")
    return numbered.select((F.col("pos") - 1).cast("bigint").alias("term_id"), "term", "df", "idf")


def sparse_vectors(cells: DataFrame, vocab: DataFrame, doc: str = "file_id") -> DataFrame:
    """One row per document: size, term_ids ascending and weights aligned with them.

    A document's row is built from its own cells, so the collected group is
    the document's own in-vocabulary terms, never more.
    """
    size = vocab.count()
    ided = cells.join(vocab.select("term", "term_id"), "term")
    per_doc = ided.groupBy(doc).agg(
        F.sort_array(F.collect_list(F.struct(F.col("term_id").cast("int").alias("id"),
                                             F.col("weight").alias("w")))).alias("cells"))
    return (per_doc.select(doc, F.lit(size).cast("int").alias("size"), F.col("cells.id").alias("term_ids"), F.col("cells.w").alias("weights")))

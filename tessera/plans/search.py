"""A written index from terms to files, and searches for the files that hold every asked term.

The index has one row per term and file, dealt to folders by a hash of the term
and sorted by term inside them, so a search reads little besides the asked
terms.  A question starts from its rarest term: only the files that hold that
one are looked up under the others.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.commits import CommitLog
from tessera.plans.corpus import CodeCorpus

FOLDERS = 64


@dataclass
class TermIndex:
    postings: DataFrame  # folder, term, doc, tf, n_terms
    terms: DataFrame     # folder, term, df
    n_docs: int


def folder_of(term: str | Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(FOLDERS)).cast("int")


def publish_index(corpus: CodeCorpus, root: str) -> TermIndex:
    """Write the index of a corpus as a new version under ``root`` and commit it."""
    spark = corpus.docs.sparkSession
    log = CommitLog(spark, root)
    number, _ = log.last()
    version = f"v-{uuid.uuid4().hex[:12]}"
    corpus = corpus.counted_once()
    totals = corpus.tf.groupBy(corpus.doc).agg(F.sum("tf").alias("n_terms"))
    postings = corpus.tf.join(totals, corpus.doc).select(folder_of("term").alias("folder"), "term", F.col(corpus.doc).alias("doc"), "tf", "n_terms")
    (postings.repartitionByRange("folder", "term", "doc").sortWithinPartitions("folder", "term", "doc")
     .write.partitionBy("folder").parquet(f"{root}/{version}/postings"))
    corpus.df.select(folder_of("term").alias("folder"), "term", "df").write.parquet(f"{root}/{version}/terms")
    log.add(number, {"version": version, "n_docs": corpus.n_docs})
    return open_index(spark, root)


def open_index(spark: SparkSession, root: str) -> TermIndex:
    """The index that was committed last under ``root``."""
    _, info = CommitLog(spark, root).last()
    if not info:
        raise FileNotFoundError(f"no index was published under {root}")
    place = f"{root}/{info['version']}"
    return TermIndex(spark.read.parquet(f"{place}/postings"), spark.read.parquet(f"{place}/terms"), info["n_docs"])


def search(index: TermIndex, questions: DataFrame, n: int = 10) -> DataFrame:
    """(qid, rank, doc, score): the ``n`` best documents that hold every term of a question ``(qid, terms)``.

    Terms are separated by commas, taken as they are, repeats once.  The score
    is the sum of tf x ln(N/df) over them, divided by the number of all terms
    of the document; ties go to the smaller document.  Null and empty questions,
    and those with a term that no document holds, match nothing.
    """
    asked = questions.filter("terms != ''").select("qid", F.explode(F.array_distinct(F.split("terms", ",", -1))).alias("term"))
    known = asked.withColumn("folder", folder_of("term")).join(index.terms, ["folder", "term"], "left")
    whole = known.groupBy("qid").agg(F.count("*").alias("wanted"), F.count("df").alias("held"), F.min(F.struct("df", "folder", "term")).alias("rarest"))
    whole = whole.filter("wanted = held").select("qid", "wanted", "rarest.folder", "rarest.term")
    candidates = whole.join(index.postings.select("folder", "term", "doc"), ["folder", "term"]).select("qid", "wanted", "doc")
    found = candidates.join(known, "qid").join(index.postings, ["folder", "term", "doc"])
    scored = found.groupBy("qid", "doc", "wanted").agg(
        F.count("*").alias("held"), F.sum(F.col("tf") * F.log(F.lit(float(index.n_docs)) / F.col("df")) / F.col("n_terms")).alias("score"))
    best = Window.partitionBy("qid").orderBy(F.desc("score"), "doc")
    return (scored.filter("held = wanted").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
            .select("qid", "rank", "doc", "score"))

"""Latent semantic analysis of the source files: factorization, concepts and similarity rankings.

All jobs share one model per session and table version (see
``tessera.plans.lsa.code_model``): rank-100 SVD of the length-normalised
TF-IDF matrix over the in-band vocabulary (document frequency 10 to 50).
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions.times import utc_month
from tessera.operators import neighbours as NB
from tessera.operators import similarity as SIM
from tessera.plans import lsa as LSA
from tessera.plans.corpus import code_corpus
from tessera.plans.questions import fold_in, rank_docs, term_set_vectors
from tessera.session import materialize
from tessera.sources import tables

log = logging.getLogger(__name__)

N_TOP = 10


def model(spark: SparkSession, folder: str) -> LSA.LsaModel:
    return LSA.code_model(spark, folder, code_corpus(spark, folder), "source-files")


def lsa_svd(spark: SparkSession, folder: str) -> DataFrame:
    """Singular values of the TF-IDF matrix, largest first (factors are written beside them)."""
    return model(spark, folder).singular_values


def _concept_top(df: DataFrame, id_col: str, n: int) -> DataFrame:
    cells = df.select(id_col, F.posexplode("vec").alias("c", "weight"))
    w = Window.partitionBy("c").orderBy(F.col("weight").desc(), F.col(id_col))
    top = cells.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return top.select((F.col("c") + 1).cast("int").alias("concept"), F.col("rank").cast("int"), id_col, "weight")


def concept_terms(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """Per concept, the n terms of largest signed weight in V."""
    return _concept_top(model(spark, folder).term_factors, "term", n)


def concept_docs(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """Per concept, the n files of largest signed weight in U."""
    return _concept_top(model(spark, folder).doc_factors, "file_id", n)


def concept_report(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """One readable line per concept: its top terms and top files, comma separated in rank order."""
    def joined(df: DataFrame, col: Column) -> DataFrame:
        lists = df.groupBy("concept").agg(F.sort_array(F.collect_list(F.struct("rank", col.alias("v")))).alias("l"))
        return lists.select("concept", F.concat_ws(", ", F.col("l.v")).alias("s"))

    t = joined(concept_terms(spark, folder, n), F.col("term")).withColumnRenamed("s", "terms")
    d = joined(concept_docs(spark, folder, n), F.col("file_id").cast("string")).withColumnRenamed("s", "files")
    return t.join(d, "concept", "full").select("concept", "terms", "files")


def doc_factor_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length rows of U S per file (zero rows left out)."""
    return SIM.unit_rows(LSA.scaled_doc_vectors(model(spark, folder)))


def concept_count_choice(spark: SparkSession, folder: str, counts: tuple[int, ...] = (10, 25, 50, 100), n: int = N_TOP) -> DataFrame:
    """For each number of concepts: the share of the matrix it keeps, and how often a file's nearest files are of its own repository."""
    m = model(spark, folder)
    whole = m.cells.agg(F.sum(F.col("weight") * F.col("weight"))).first()[0]
    counts = [k for k in counts if k <= m.k]
    kept = spark.createDataFrame([(k, float((m.sigma[:k] ** 2).sum() / whole)) for k in counts], "k int, kept double")
    if not counts:
        return kept.withColumn("same_repo", F.lit(None).cast("double"))
    near = SIM.top_k_by_length(LSA.scaled_doc_vectors(m).withColumnRenamed("file_id", "id"), counts, n)
    repos = tables.source_files(spark, folder, ["file_id", "repo_id"])
    pairs = (near.join(repos.toDF("qid", "own"), "qid").join(repos.toDF("cid", "other"), "cid")
             .groupBy("length", "qid").agg(F.avg((F.col("own") == F.col("other")).cast("double")).alias("share")))
    return kept.join(pairs.groupBy(F.col("length").alias("k")).agg(F.avg("share").alias("same_repo")), "k", "left")


def monthly_concept_trend(spark: SparkSession, folder: str, concepts: int = 10) -> DataFrame:
    """For each month of commits (UTC), the share of its files' TF-IDF mass that lies in each leading concept."""
    m = model(spark, folder)
    months = tables.source_files(spark, folder, ["file_id", "committed_at"]).select("file_id", utc_month("committed_at").alias("month"))
    mass = m.cells.filter("weight != 0").groupBy("file_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("mass"))
    whole = months.join(mass, "file_id").groupBy("month").agg(F.count("*").alias("docs"), F.sum("mass").alias("mass"))
    entries = LSA.scaled_doc_vectors(m).select("file_id", F.posexplode(F.slice("vec", 1, concepts)).alias("c", "x"))
    held = entries.join(months, "file_id").groupBy("month", (F.col("c") + 1).alias("concept")).agg(F.sum(F.col("x") * F.col("x")).alias("held"))
    return held.join(whole, "month").select("month", "concept", "docs", (F.col("held") / F.col("mass")).alias("share"))


def doc_doc_topk(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """For every file, the n files of highest cosine in concept space (itself included)."""
    docs = doc_factor_rows(spark, folder)
    return SIM.top_k(docs.withColumnRenamed("file_id", "qid"), docs.withColumnRenamed("file_id", "cid"), n) \
        .select(F.col("qid").alias("file_id"), "rank", F.col("cid").alias("other_id"), "score")


def approx_doc_doc_topk(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """For every file, about n files of highest cosine in concept space, in linear work.

    Candidates come from sorted random-hyperplane signatures (see
    ``tessera.operators.neighbours``); every reported score is the exact
    cosine of its pair.
    """
    m = model(spark, folder)
    docs = doc_factor_rows(spark, folder)
    ranked = NB.approx_top_k(docs, n, m.k, id_col="file_id")
    return ranked.select(F.col("qid").alias("file_id"), "rank", F.col("cid").alias("other_id"), "score")


def term_term_topk(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """For every vocabulary term, the n terms of highest cosine of their V S rows."""
    m = model(spark, folder)
    tv = SIM.unit_rows(LSA.scaled_term_vectors(m))
    ranked = SIM.top_k(tv.select(F.col("term_id").alias("qid"), "vec"),
                       tv.select(F.col("term_id").alias("cid"), "vec"), n)
    names = m.vocabulary.select("term_id", "term")
    return (ranked.join(names.withColumnRenamed("term_id", "qid"), "qid")
            .join(names.select(F.col("term_id").alias("cid"), F.col("term").alias("other_term")), "cid")
            .select("term", "rank", "other_term", "score"))


def term_doc_topk(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """For every vocabulary term t, the files ranked by unit(U S)[d] . V[t]."""
    m = model(spark, folder)
    ranked = rank_docs(m, m.term_factors.select("term_id", "vec"), "term_id", n)
    return ranked.join(m.vocabulary.select("term_id", "term"), "term_id").select("term", "rank", "file_id", "score")


def _question_terms(spark: SparkSession, folder: str) -> DataFrame:
    q = tables.read_table(spark, folder, "term_queries", ["query_id", "terms"])
    pieces = q.filter(F.col("terms").isNotNull() & (F.col("terms") != ""))
    return pieces.select("query_id", F.explode(F.array_distinct(F.split("terms", ",", -1))).alias("term"))


def unknown_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """(query_id, unknown_terms): questions that get no ranking, with the terms not in the vocabulary."""
    m = model(spark, folder)
    asked = _question_terms(spark, folder)
    unknown = asked.join(m.vocabulary.select("term"), "term", "left_anti")
    q = tables.read_table(spark, folder, "term_queries", ["query_id", "terms"])
    empty = q.filter(F.col("terms").isNull() | (F.col("terms") == "")).select(
        "query_id", F.array().cast("array<string>").alias("unknown_terms"))
    listed = unknown.groupBy("query_id").agg(F.sort_array(F.collect_set("term")).alias("unknown_terms"))
    return listed.unionByName(empty)


def terms_doc_topk(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """Files most relevant to each term-set question: q = sum of idf_t x V[t] over its terms.

    Questions that get no ranking are written to the shared folder with their unknown terms.
    """
    m = model(spark, folder)
    materialize(unknown_query_terms(spark, folder), "unknown-query-terms")
    qv = term_set_vectors(m, _question_terms(spark, folder), "query_id")
    return rank_docs(m, qv, "query_id", n)


def arrivals_first(spark: SparkSession, folder: str) -> DataFrame:
    return tables.distinct_by_key(tables.read_table(spark, folder, "arrivals", ["doc_id", "text"]), "doc_id")


def new_doc_topk(spark: SparkSession, folder: str, n: int = N_TOP) -> DataFrame:
    """Unseen arriving documents folded into the model, with the files most similar to each."""
    m = model(spark, folder)
    qv = fold_in(m, arrivals_first(spark, folder), tables.reserved_words(spark, folder))
    return rank_docs(m, qv, "doc_id", n)

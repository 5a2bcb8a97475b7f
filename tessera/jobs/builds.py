"""End-to-end build jobs: from raw tables to published models and maintained tables.

Every job writes its products into a fresh folder under the shared
checkpoint location (``spark.checkpoint.dir``) unless an output folder is
given, and returns the DataFrame its caller asks for.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.functions import text as T
from tessera.jobs.sql_blocks import CLEAN_CTE, TERMS_CTE, with_ctes
from tessera.jobs.wiki import read_docfreqs_tsv, write_docfreqs_tsv
from tessera.operators import lemmas as LM
from tessera.operators import terms as TM
from tessera.operators import weights as W
from tessera.plans import lsa as LSA
from tessera.plans.corpus import CodeCorpus, code_corpus
from tessera.plans.docfreq import DocFreqTable, run_daily
from tessera.plans.upsert import CurrentFilesTable, current_versions
from tessera.session import materialize, scratch_path
from tessera.sources import archives, tables
from tessera.streaming.files import append_new, stream_table

log = logging.getLogger(__name__)


def repo_archive_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repository texts from the zipped repositories, added to a table once per archive.

    Run again with the same ``out``, it reads the archives that are new; a run
    that was stopped goes on where it was.
    """
    found = stream_table(spark, folder, "repo_archives.parquet", "path string, content binary", files_per_step=100)
    return append_new(archives.repository_texts(found), out or scratch_path(spark, "repo-texts"))


def repo_lsa_build(spark: SparkSession, folder: str, out: str | None = None, k: int = LSA.DEFAULT_K) -> DataFrame:
    """Zipped repositories to a latent-semantic model keyed by archive path; returns its singular values.

    Beside the model it writes the repository texts, the in-band terms with
    their document frequencies, the factors of each archive with the name of its
    repository, and the counts of documents and terms.
    """
    root = out or scratch_path(spark, "repo-lsa")
    texts = repo_archive_ingest(spark, folder, f"{root}/texts")
    corpus = CodeCorpus(texts.select("path", "text"), tables.reserved_words(spark, folder), doc="path").counted_once()
    model = LSA.build_model(corpus.cells, corpus.vocab, f"{root}/model", "path", k)
    corpus.band.select("term", "df").orderBy("df", "term").write.mode("error").parquet(f"{root}/df_band")
    model.doc_factors.join(texts.select("path", "repo"), "path").write.mode("error").parquet(f"{root}/repo_factors")
    stats = spark.createDataFrame(
        [("documents", corpus.n_docs),
         ("documents_with_vector", corpus.cells.select("path").distinct().count()),
         ("vocabulary", corpus.band.count())], "metric string, value bigint")
    stats.write.mode("error").parquet(f"{root}/counts")
    return model.singular_values


def _text_corpus(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    files = tables.source_files(spark, folder, ["file_id", "text"])
    pieces = T.runs_of(T.strip_comments_plain(T.text_or_empty("text"), ""), "a-zA-Z")
    terms = LM.content_terms(files, "file_id", pieces, tables.lemmas(spark, folder), tables.stop_words(spark, folder))
    return lemma_cells(TM.term_freq(terms), "file_id")


def lemma_cells(tf: DataFrame, doc: str, n_terms: int = 50_000) -> tuple[DataFrame, DataFrame]:
    """Vocabulary of the ``n_terms`` most widespread terms, and TF-IDF cells of the documents with more than one term."""
    tf = materialize(tf, "term-frequencies")
    totals = materialize(tf.groupBy(doc).agg(F.sum("tf").alias("n_terms")).filter("n_terms > 1"), "document-lengths")
    tf = tf.join(totals.select(doc), doc, "left_semi")
    top = TM.df_top_n(TM.doc_freq(tf), n_terms).select("term", "df")
    vocab = materialize(W.vocabulary(TM.with_idf(top, totals.count())), "vocabulary")
    return vocab, W.tfidf_norm(tf, totals, vocab, doc)


def text_lsa_build(spark: SparkSession, folder: str, out: str | None = None, k: int = LSA.DEFAULT_K) -> DataFrame:
    """Lemmatized source texts to a latent-semantic model; writes the term<TAB>df file and a concept report."""
    root = out or scratch_path(spark, "text-lsa")
    vocab, cells = _text_corpus(spark, folder)
    write_docfreqs_tsv(vocab.select("term", "df"), f"{root}/docfreqs")
    model = LSA.build_model(cells, vocab, f"{root}/model", "file_id", k)
    concept_report(model).write.mode("error").parquet(f"{root}/concept_report")
    return model.singular_values


def concept_report(model: LSA.LsaModel, n: int = 10) -> DataFrame:
    def top(df: DataFrame, id_col: str) -> DataFrame:
        cells = df.select(id_col, F.posexplode("vec").alias("c", "w"))
        w = Window.partitionBy("c").orderBy(F.col("w").desc(), F.col(id_col))
        ranked = cells.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
        lists = ranked.groupBy("c").agg(F.sort_array(F.collect_list(
            F.struct("rank", F.col(id_col).cast("string").alias("v")))).alias("l"))
        return lists.select((F.col("c") + 1).alias("concept"), F.concat_ws(", ", F.col("l.v")).alias("s"))

    t = top(model.term_factors, "term").withColumnRenamed("s", "terms")
    d = top(model.doc_factors, model.doc).withColumnRenamed("s", "files")
    return t.join(d, "concept", "full")


def source_file_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge all delivered file versions into the current-files table; returns the table."""
    table = CurrentFilesTable(spark, out or scratch_path(spark, "current-files"))
    rows = tables.read_table(spark, folder, "source_files")
    table.merge(rows, "source_files")
    return table.read().select("repo_id", "path", "file_id", "committed_at", "text")


SOURCE_FILE_UPSERT_SQL = """
SELECT repo_id, path, file_id, committed_at, text FROM (SELECT DISTINCT * FROM source_files WHERE text IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY committed_at DESC, ingested_at DESC, file_id DESC) = 1"""


def current_corpus(spark: SparkSession, folder: str) -> CodeCorpus:
    cur = current_versions(tables.read_table(spark, folder, "source_files"))
    return CodeCorpus(cur.select("file_id", "text"), tables.reserved_words(spark, folder))


def source_lsa_refresh(spark: SparkSession, folder: str, root: str | None = None, k: int = LSA.DEFAULT_K) -> DataFrame:
    """Rebuild the model over current file versions and publish it atomically; returns its singular values."""
    corpus = current_corpus(spark, folder).counted_once()
    model = LSA.publish(spark, corpus.cells, corpus.vocab, root or scratch_path(spark, "published-lsa"), "file_id", k)
    return model.singular_values


def incremental_doc_freq(spark: SparkSession, folder: str, root: str | None = None,
                         period: str = "year") -> DataFrame:
    """Document frequencies over current versions, merged delivery day by delivery day."""
    table = DocFreqTable(spark, root or scratch_path(spark, "doc-freq"), tables.reserved_words(spark, folder))
    run_daily(table, tables.read_table(spark, folder, "source_files"), period)
    return table.doc_freq()


def repo_term_profile(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Per repository, the n terms of largest summed TF-IDF weight over its current files."""
    cur = current_versions(tables.read_table(spark, folder, "source_files"))
    corpus = CodeCorpus(cur.select("file_id", "text"), tables.reserved_words(spark, folder)).counted_once()
    scored = (corpus.cells.join(cur.select("file_id", "repo_id"), "file_id")
              .groupBy("repo_id", "term").agg(F.sum("weight").alias("score")))
    w = Window.partitionBy("repo_id").orderBy(F.col("score").desc(), F.col("term"))
    return (scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("repo_id", F.col("rank").cast("int"), "term", "score"))


def repo_similarity_links(spark: SparkSession, folder: str) -> DataFrame:
    """Cosine of the summed TF-IDF profiles of the two repositories of every dependency link.

    The dot product is computed term by term: profiles are long
    (repo_id, term, weight) rows, each edge meets its two profiles through
    equi-joins on repo and term, and only edges sharing a term produce rows.
    """
    corpus = code_corpus(spark, folder).counted_once()
    files = tables.source_files(spark, folder, ["file_id", "repo_id"])
    prof = (corpus.cells.join(files, "file_id").groupBy("repo_id", "term")
            .agg(F.sum("weight").alias("w")))
    norms = prof.groupBy("repo_id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    links = tables.read_table(spark, folder, "code_links", ["src_repo_id", "dst_repo_id"])
    e = links.filter(F.col("src_repo_id") != F.col("dst_repo_id")).distinct()
    dots = (e.join(prof.select(F.col("repo_id").alias("src_repo_id"), "term", F.col("w").alias("ws")), "src_repo_id")
            .join(prof.select(F.col("repo_id").alias("dst_repo_id"), "term", F.col("w").alias("wd")),
                  ["dst_repo_id", "term"])
            .groupBy("src_repo_id", "dst_repo_id").agg(F.sum(F.col("ws") * F.col("wd")).alias("dot")))
    out = (e.join(dots, ["src_repo_id", "dst_repo_id"], "left")
           .join(norms.select(F.col("repo_id").alias("src_repo_id"), F.col("norm").alias("ns")), "src_repo_id", "left")
           .join(norms.select(F.col("repo_id").alias("dst_repo_id"), F.col("norm").alias("nd")), "dst_repo_id", "left"))
    cosine = F.when((F.col("ns") > 0) & (F.col("nd") > 0),
                    F.coalesce("dot", F.lit(0.0)) / (F.col("ns") * F.col("nd")))
    return out.select("src_repo_id", "dst_repo_id", cosine.alias("cosine"))


def docfreq_tsv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Document frequencies of all source terms written as term<TAB>df lines and read back."""
    path = out or scratch_path(spark, "docfreqs-tsv")
    write_docfreqs_tsv(code_corpus(spark, folder).df, path)
    return read_docfreqs_tsv(spark, path)


# Document frequency over the current version of every file, in DuckDB terms.
INCREMENTAL_DOC_FREQ_SQL = with_ctes(
    r"""
files AS (
  SELECT file_id, repo_id, path, text, n_bytes, committed_at, ingested_at FROM (
    SELECT DISTINCT * FROM source_files WHERE text IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY repo_id, path
                             ORDER BY committed_at DESC, ingested_at DESC, file_id DESC) = 1
)""",
    CLEAN_CTE,
    TERMS_CTE,
    body="SELECT term, df FROM doc_freq")

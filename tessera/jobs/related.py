"""Which repositories and wiki articles are alike, by latent-semantic models of their own, and what the code imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.jobs.builds import concept_report, lemma_cells
from tessera.jobs.wiki import article_terms, write_docfreqs_tsv
from tessera.operators import similarity as SIM
from tessera.operators import terms as TM
from tessera.plans import lsa as LSA
from tessera.plans.corpus import CodeCorpus
from tessera.plans.upsert import current_versions
from tessera.session import scratch_path
from tessera.sources import tables


def nearest(model: LSA.LsaModel, n: int = 10) -> DataFrame:
    """(doc, rank, other_id, score): for every document of a model the n of highest cosine, itself included."""
    rows = SIM.unit_rows(LSA.scaled_doc_vectors(model))
    ranked = SIM.top_k(rows.withColumnRenamed(model.doc, "qid"), rows.withColumnRenamed(model.doc, "cid"), n)
    return ranked.select(F.col("qid").alias(model.doc), "rank", F.col("cid").alias("other_id"), "score")


def similar_repositories(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """For every repository the ten most like it; each counts as one document, made of its current files.

    The model is published under ``root``.
    """
    current = current_versions(tables.read_table(spark, folder, "source_files"))
    reserved = tables.reserved_words(spark, folder)
    per_file = CodeCorpus(current.select("file_id", "text"), reserved).tf
    tf = per_file.join(current.select("file_id", "repo_id"), "file_id").groupBy("repo_id", "term").agg(F.sum("tf").alias("tf"))
    corpus = CodeCorpus(current.select("repo_id").distinct(), reserved, doc="repo_id", counted=tf).counted_once()
    return nearest(LSA.publish(spark, corpus.cells, corpus.vocab, root or scratch_path(spark, "repository-model"), "repo_id"))


def wiki_related_articles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """For every wiki article the ten most related ones, with their titles.

    Under ``out`` it writes the document frequencies of the vocabulary as
    term<TAB>df lines, the model, and a report of its ten strongest concepts.
    """
    root = out or scratch_path(spark, "wiki-lsa")
    articles, terms = article_terms(spark, folder)
    vocab, cells = lemma_cells(TM.term_freq(terms, doc="page_id"), "page_id")
    write_docfreqs_tsv(vocab.select("term", "df"), f"{root}/docfreqs")
    model = LSA.build_model(cells, vocab, f"{root}/model", "page_id")
    concept_report(model).filter("concept <= 10").write.mode("error").parquet(f"{root}/concept_report")
    titles = articles.select(F.col("page_id").alias("other_id"), F.col("title").alias("other_title"))
    return nearest(model).join(titles, "other_id").select("page_id", "rank", "other_id", "other_title", "score")


def imported_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Java packages that the current files import, with the numbers of files and repositories that do."""
    java = current_versions(tables.read_table(spark, folder, "source_files")).filter(F.col("path").endswith("java"))
    lines = java.select("file_id", "repo_id", F.explode(F.split(T.strip_comments(F.col("text")), "\n")).alias("line"))
    pattern = r"^\s*import\s+(static\s+)?([^\s;]+)\s*;\s*$"
    names = lines.filter(F.col("line").rlike(pattern)).select(
        "file_id", "repo_id", F.split(F.regexp_extract("line", pattern, 2), r"\.").alias("parts"),
        F.when(F.regexp_extract("line", pattern, 1) != "", 2).otherwise(1).alias("inner"))
    package = F.array_join(F.slice("parts", F.lit(1), F.size("parts") - F.col("inner")), ".")
    used = names.filter(F.size("parts") > F.col("inner")).select(package.alias("package"), "repo_id", "file_id").distinct()
    # Files are counted per repository first, so a package that all files import is many groups.
    per_repo = used.groupBy("package", "repo_id").agg(F.count("*").alias("files"))
    return per_repo.groupBy("package").agg(F.sum("files").alias("files"), F.count("*").alias("repos"))

"""Keyword questions to the current source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.jobs.builds import current_corpus
from tessera.jobs.sql_blocks import CLEAN_CTE, TERMS_CTE, with_ctes
from tessera.plans.search import publish_index, search
from tessera.session import scratch_path
from tessera.sources import tables


def keyword_search(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """The ten best current files for every term question, from an index written under ``root``."""
    index = publish_index(current_corpus(spark, folder), root or scratch_path(spark, "term-index"))
    questions = tables.read_table(spark, folder, "term_queries", ["query_id", "terms"]).withColumnRenamed("query_id", "qid")
    return search(index, questions).toDF("query_id", "rank", "file_id", "score")


KEYWORD_SEARCH_SQL = with_ctes(
    """
files AS (
  SELECT file_id, repo_id, path, text, n_bytes, committed_at, ingested_at FROM (
    SELECT DISTINCT * FROM source_files WHERE text IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY repo_id, path
                             ORDER BY committed_at DESC, ingested_at DESC, file_id DESC) = 1
)""",
    CLEAN_CTE,
    TERMS_CTE,
    """
asked AS (SELECT DISTINCT query_id, unnest(string_split(terms, ',')) AS term FROM term_queries WHERE terms <> ''),
sizes AS (SELECT file_id, sum(tf) AS n_terms FROM tf GROUP BY file_id),
wanted AS (SELECT query_id, count(*) AS n FROM asked GROUP BY query_id),
found AS (
  SELECT query_id, file_id, sum(tf * ln((SELECT count(*) FROM files) / df) / n_terms) AS score, count(*) AS held
  FROM asked JOIN tf USING (term) JOIN doc_freq USING (term) JOIN sizes USING (file_id) GROUP BY query_id, file_id)""",
    body="""
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, file_id) AS INTEGER) AS rank, file_id, score
FROM found JOIN wanted USING (query_id) WHERE held = n
QUALIFY rank <= 10""")

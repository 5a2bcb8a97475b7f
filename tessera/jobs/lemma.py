"""Lemmatizing jobs over the source files' raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import lemmas as LM
from tessera.operators import terms as TM
from tessera.sources import tables

_WORDS_CTE = r"""
WITH files AS (SELECT file_id, coalesce(text, '') AS text FROM source_files
               QUALIFY row_number() OVER (PARTITION BY file_id) = 1),
w AS (SELECT file_id, lower(word) AS word FROM
        (SELECT file_id, unnest(regexp_split_to_array(text, '[^\p{L}]+')) AS word FROM files) WHERE word <> ''),
l AS (SELECT w.file_id, w.word, coalesce(m.lemma, w.word) AS term, m.lemma IS NOT NULL AS mapped
      FROM w LEFT JOIN lemmas m ON m.form = w.word),
t AS (SELECT file_id, term FROM l WHERE length(term) > 2 AND term NOT IN (SELECT word FROM stop_words))
"""


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return tables.source_files(spark, folder, ["file_id", "text"])


def conflate_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct lower-cased word of the corpus with its lemma (or itself)."""
    words = LM.words(_files(spark, folder), "file_id", T.unicode_words(T.text_or_empty("text"))).select("word").distinct()
    mapped = LM.conflate(words, tables.lemmas(spark, folder), "word", "lemma")
    return mapped.select("word", "lemma", "mapped")


CONFLATE_TERMS_SQL = _WORDS_CTE + "SELECT DISTINCT word, term AS lemma, mapped FROM l"


def lemma_terms(spark: SparkSession, folder: str) -> DataFrame:
    return LM.content_terms(_files(spark, folder), "file_id", T.unicode_words(T.text_or_empty("text")),
                            tables.lemmas(spark, folder), tables.stop_words(spark, folder))


def term_filter_lemma(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, its lemmatized content terms with occurrence counts."""
    return TM.term_freq(lemma_terms(spark, folder)).withColumnRenamed("tf", "n")


TERM_FILTER_LEMMA_SQL = _WORDS_CTE + "SELECT file_id, term, count(*) AS n FROM t GROUP BY ALL"


def drop_short_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Files holding more than one lemmatized content term, with their term count."""
    counts = lemma_terms(spark, folder).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_terms"))
    return counts.filter(F.col("n_terms") > 1)


DROP_SHORT_DOCS_SQL = _WORDS_CTE + "SELECT file_id, count(*) AS n_terms FROM t GROUP BY ALL HAVING count(*) > 1"

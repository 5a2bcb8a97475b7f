"""Unnormalized TF-IDF with smoothed inverse document frequency.

Cleaning replaces each comment (no regard to strings) by one space and
keeps only ASCII letters, line feeds and '#'; tokens are the white-space
separated pieces that are not reserved words of the 'language' list, with
case kept.  weight = tf x ln((N + 1) / (df + 1)) over the whole vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators import terms as TM
from tessera.operators import weights as W
from tessera.session import materialize
from tessera.sources import tables


def smoothed_tokens(files: DataFrame, reserved: DataFrame) -> DataFrame:
    pieces = T.runs_of(T.strip_comments_plain(T.text_or_empty("text"), " "), "a-zA-Z#")
    toks = TM.tokens(files, "file_id", pieces)
    return TM.drop_words(toks, "token", reserved).withColumnRenamed("token", "term")


def smoothed_tf(spark: SparkSession, folder: str) -> DataFrame:
    files = tables.source_files(spark, folder, ["file_id", "text"])
    reserved = tables.reserved_words(spark, folder, ["language"])
    return TM.term_freq(smoothed_tokens(files, reserved))


def smoothed_tfidf_build(spark: SparkSession, folder: str) -> DataFrame:
    """(file_id, term, tf, df, weight) over all files and the whole vocabulary."""
    files = tables.source_files(spark, folder, ["file_id", "text"])
    reserved = tables.reserved_words(spark, folder, ["language"])
    # The texts are cut into terms once; both the weights and the document frequencies read these.
    tf = materialize(TM.term_freq(smoothed_tokens(files, reserved)), "term-frequencies")
    idf = TM.with_idf(TM.doc_freq(tf), TM.document_count(files), smooth=True)
    return W.tfidf_raw(tf, idf)


SMOOTHED_TFIDF_BUILD_SQL = r"""
WITH files AS (
  SELECT file_id, coalesce(text, '') AS text FROM source_files
  QUALIFY row_number() OVER (PARTITION BY file_id) = 1
),
clean AS (
  SELECT file_id, regexp_replace(regexp_replace(text, '/\*[\s\S]*?\*/|//[^\n\r]*', ' ', 'g'),
                                 '[^a-zA-Z\n#]', ' ', 'g') AS text FROM files
),
toks AS (SELECT file_id, unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS term FROM clean),
kept AS (SELECT file_id, term FROM toks WHERE term <> ''
         AND term NOT IN (SELECT word FROM reserved_words WHERE list = 'language')),
tf AS (SELECT file_id, term, count(*) AS tf FROM kept GROUP BY ALL),
df AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT file_id, term, tf, df, tf * ln(((SELECT count(*) FROM files) + 1) / (df + 1)) AS weight
FROM tf JOIN df USING (term)"""

CORPUS_WORD_COUNTS_SQL = SMOOTHED_TFIDF_BUILD_SQL.replace(
    "SELECT file_id, term, tf, df, tf * ln(((SELECT count(*) FROM files) + 1) / (df + 1)) AS weight\n"
    "FROM tf JOIN df USING (term)",
    "SELECT row_number() OVER (ORDER BY term, file_id) AS pos, file_id, term, tf FROM tf")

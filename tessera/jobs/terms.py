"""Cleaning, tokenizing and term-statistics jobs over the source-file table.

Each job takes a SparkSession and the folder holding the tables and returns
a lazily defined DataFrame.  The ``*_SQL`` constants state the same result
in DuckDB SQL over the tables (views named after them); tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.jobs.sql_blocks import CLEAN_CTE, FILES_CTE, code_terms_sql, with_ctes
from tessera.functions.times import utc_month
from tessera.operators import terms as TM
from tessera.operators import weights as W
from tessera.operators.ordering import dense_positions
from tessera.plans.corpus import code_corpus
from tessera.session import materialize
from tessera.sources import tables

# ---------------------------------------------------------------- cleaning


def strip_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Source files with Java comments removed (string literals honoured)."""
    files = tables.source_files(spark, folder, ["file_id", "text"])
    return files.select("file_id", T.strip_comments(T.text_or_empty("text")).alias("text"))


STRIP_COMMENTS_SQL = with_ctes(FILES_CTE, body=r"""
SELECT file_id, regexp_replace(text,
  '("[^"\\]*(?:\\[\s\S][^"\\]*)*(?:"|\\?\z)|/[^*/])|/\*[\s\S]*?(?:\*/|\z)|//[^\n]*|/\z', '\1', 'g') AS text
FROM files""")


def strip_comments_plain(spark: SparkSession, folder: str, repl: str = "") -> DataFrame:
    """Comments replaced by ``repl`` with no regard to strings."""
    files = tables.source_files(spark, folder, ["file_id", "text"])
    return files.select("file_id", T.strip_comments_plain(T.text_or_empty("text"), repl).alias("text"))


STRIP_COMMENTS_PLAIN_SQL = with_ctes(FILES_CTE, body=r"""
SELECT file_id, regexp_replace(text, '/\*[\s\S]*?\*/|//[^\n\r]*', '', 'g') AS text FROM files""")


def letters_only(spark: SparkSession, folder: str) -> DataFrame:
    """Comment-free code with every non-letter, non-white-space character as a space."""
    files = tables.source_files(spark, folder, ["file_id", "text"])
    return files.select("file_id", T.code_text("text").alias("text"))


LETTERS_ONLY_SQL = with_ctes(FILES_CTE, CLEAN_CTE, body="SELECT file_id, text FROM clean")


def camel_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct token of the letters-only code with its camel-case parts."""
    files = tables.source_files(spark, folder, ["file_id", "text"])
    toks = TM.tokens(files, "file_id", T.code_words("text")).select("token").distinct()
    return toks.select("token", T.camel_split(F.col("token")).alias("parts"))


CAMEL_SPLIT_SQL = with_ctes(FILES_CTE, CLEAN_CTE, body=r"""
SELECT token, regexp_replace(regexp_replace(token, '([A-Z])([A-Z][a-z])', '\1 \2', 'g'),
                             '([a-z])([A-Z])', '\1 \2', 'g') AS parts
FROM (SELECT DISTINCT unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS token FROM clean)
WHERE token <> ''""")


def doc_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Words per file when split at every single space (empty pieces count)."""
    files = tables.source_files(spark, folder, ["file_id", "text"])
    return files.select("file_id", F.size(F.split(T.text_or_empty("text"), " ", -1)).alias("words"))


DOC_WORD_COUNT_SQL = with_ctes(FILES_CTE, body="""
SELECT file_id, CAST(len(string_split(text, ' ')) AS INTEGER) AS words FROM files""")

# ------------------------------------------------------------- term lists


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Per file, its identifier words sorted by code point (repeats kept, empty when none)."""
    corpus = code_corpus(spark, folder)
    bags = corpus.terms.groupBy("file_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    return (corpus.docs.select("file_id").join(bags, "file_id", "left")
            .select("file_id", F.coalesce("terms", F.array().cast("array<string>")).alias("terms")))


BAG_OF_WORDS_SQL = code_terms_sql("""
SELECT f.file_id, coalesce(list_sort(list(t.term) FILTER (WHERE t.term IS NOT NULL)), []::VARCHAR[]) AS terms
FROM files f LEFT JOIN terms t USING (file_id) GROUP BY f.file_id""")


def term_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each term in each file."""
    return code_corpus(spark, folder).tf


TERM_FREQ_SQL = code_terms_sql("SELECT file_id, term, tf FROM tf")


def stopword_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file term counts after removing English stop words."""
    tf = code_corpus(spark, folder).tf
    kept = TM.drop_words(tf, "term", tables.stop_words(spark, folder))
    return kept.select("file_id", "term", F.col("tf").alias("n"))


STOPWORD_FILTER_SQL = code_terms_sql("""
SELECT file_id, term, tf AS n FROM tf WHERE term NOT IN (SELECT word FROM stop_words)""")


def doc_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Terms per file (repeats counted), files without terms included."""
    return code_corpus(spark, folder).totals


DOC_TOTALS_SQL = code_terms_sql("SELECT file_id, CAST(n_terms AS BIGINT) AS n_terms FROM totals")


def doc_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Files containing each term."""
    return code_corpus(spark, folder).df


DOC_FREQ_SQL = code_terms_sql("SELECT term, df FROM doc_freq")


def df_band(spark: SparkSession, folder: str, lo: int = 10, hi: int = 50) -> DataFrame:
    """Terms with lo <= df <= hi, positioned by ascending df then term."""
    return TM.df_band(code_corpus(spark, folder).df, lo, hi)


DF_BAND_SQL = code_terms_sql("""
SELECT row_number() OVER (ORDER BY df, term) AS pos, term, df FROM doc_freq WHERE df BETWEEN 10 AND 50""")


def df_top_n(spark: SparkSession, folder: str, n: int = 50000) -> DataFrame:
    """The n terms of highest document frequency."""
    return TM.df_top_n(code_corpus(spark, folder).df, n)


DF_TOP_N_SQL = code_terms_sql("""
SELECT * FROM (SELECT row_number() OVER (ORDER BY df DESC, term) AS rank, term, df FROM doc_freq)
WHERE rank <= 50000""")


def df_bottom_n(spark: SparkSession, folder: str, n: int = 1000) -> DataFrame:
    """The n terms of lowest document frequency."""
    return TM.df_bottom_n(code_corpus(spark, folder).df, n)


DF_BOTTOM_N_SQL = code_terms_sql("""
SELECT * FROM (SELECT row_number() OVER (ORDER BY df, term) AS rank, term, df FROM doc_freq)
WHERE rank <= 1000""")


def idf_log(spark: SparkSession, folder: str) -> DataFrame:
    """ln(N/df) for every term, N counting all files."""
    return code_corpus(spark, folder).idf


IDF_LOG_SQL = code_terms_sql("SELECT term, df, idf FROM idf")


def idf_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """ln((N+1)/(df+1)) for every term."""
    corpus = code_corpus(spark, folder)
    return TM.with_idf(corpus.df, corpus.n_docs, smooth=True)


IDF_SMOOTH_SQL = code_terms_sql("""
SELECT term, df, ln(((SELECT n FROM n_docs) + 1) / (df + 1)) AS idf FROM doc_freq""")


def tfidf_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Length-normalised TF-IDF cells over the in-band vocabulary."""
    return code_corpus(spark, folder).counted_once().cells


TFIDF_NORM_SQL = code_terms_sql("SELECT file_id, term, tf, weight FROM cells")


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Dense 0-based ids of the in-band vocabulary, in term order."""
    return code_corpus(spark, folder).vocab


VOCABULARY_SQL = code_terms_sql("SELECT term_id, term, df, idf FROM vocab")


def corpus_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes at each stage of building the term-document matrix."""
    corpus = code_corpus(spark, folder).counted_once()
    cells = corpus.cells
    parts = [
        corpus.docs.agg(F.count(F.lit(1)).alias("value")).select(F.lit("documents").alias("metric"), "value"),
        corpus.df.agg(F.count(F.lit(1)).alias("value")).select(F.lit("terms").alias("metric"), "value"),
        corpus.band.agg(F.count(F.lit(1)).alias("value")).select(F.lit("vocabulary").alias("metric"), "value"),
        cells.agg(F.countDistinct("file_id").alias("value"))
        .select(F.lit("documents_with_vector").alias("metric"), "value"),
        cells.agg(F.count(F.lit(1)).alias("value")).select(F.lit("cells").alias("metric"), "value"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("metric", F.col("value").cast("bigint"))


CORPUS_STATS_SQL = code_terms_sql("""
SELECT 'documents' AS metric, (SELECT count(*) FROM files) AS value
UNION ALL SELECT 'terms', (SELECT count(*) FROM doc_freq)
UNION ALL SELECT 'vocabulary', (SELECT count(*) FROM band)
UNION ALL SELECT 'documents_with_vector', (SELECT count(DISTINCT file_id) FROM cells)
UNION ALL SELECT 'cells', (SELECT count(*) FROM cells)""")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """One sparse TF-IDF vector per file over the in-band vocabulary."""
    corpus = code_corpus(spark, folder).counted_once()
    return W.sparse_vectors(corpus.cells, corpus.vocab)


TFIDF_VECTORS_SQL = code_terms_sql("""
SELECT file_id, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       list(CAST(v.term_id AS INTEGER) ORDER BY v.term_id) AS term_ids,
       list(c.weight ORDER BY v.term_id) AS weights
FROM cells c JOIN vocab v USING (term) GROUP BY file_id""")

# --------------------------------------------------- per-repository / time


def _corpus_with(spark: SparkSession, folder: str, extra: list[str]):
    docs = tables.source_files(spark, folder, ["file_id", "text", *extra])
    from tessera.plans.corpus import CodeCorpus
    return CodeCorpus(docs, tables.reserved_words(spark, folder))


def repo_term_freq(spark: SparkSession, folder: str) -> DataFrame:
    """Per (repo_id, term): occurrences over the repository's files and files containing it.

    Grouping on (repo_id, term) spreads even the largest repository over
    as many reducers as it has terms, and the partial aggregate combines
    each file's rows on the map side first.
    """
    corpus = _corpus_with(spark, folder, ["repo_id"])
    tf = corpus.tf.join(corpus.docs.select("file_id", "repo_id"), "file_id")
    return tf.groupBy("repo_id", "term").agg(F.sum("tf").alias("n"), F.count(F.lit(1)).alias("files"))


REPO_TERM_FREQ_SQL = code_terms_sql("""
SELECT f.repo_id, tf.term, CAST(sum(tf.tf) AS BIGINT) AS n, count(*) AS files
FROM tf JOIN files f USING (file_id) GROUP BY f.repo_id, tf.term""")


def monthly_term_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Document frequency of each term per calendar month (UTC) of commit."""
    corpus = _corpus_with(spark, folder, ["committed_at"])
    months = corpus.docs.select("file_id", utc_month("committed_at").alias("month"))
    return (corpus.tf.join(months, "file_id").groupBy("month", "term")
            .agg(F.count(F.lit(1)).alias("df")))


MONTHLY_TERM_TREND_SQL = code_terms_sql("""
SELECT CAST(date_trunc('month', timezone('UTC', f.committed_at)) AS DATE) AS month, tf.term, count(*) AS df
FROM tf JOIN files f USING (file_id) GROUP BY 1, 2""")


def approx_distinct_terms(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per repository (HyperLogLog++, mergeable partial sketches)."""
    corpus = _corpus_with(spark, folder, ["repo_id"])
    per_file = corpus.tf.select("file_id", "term").join(corpus.docs.select("file_id", "repo_id"), "file_id")
    est = per_file.groupBy("repo_id").agg(F.approx_count_distinct("term", rsd).alias("terms_est"))
    repos = corpus.docs.select("repo_id").distinct()
    return (repos.join(est, "repo_id", "left")
            .select("repo_id", F.coalesce("terms_est", F.lit(0)).cast("bigint").alias("terms_est")))


APPROX_DISTINCT_TERMS_SQL = code_terms_sql("""
SELECT f.repo_id, count(DISTINCT tf.term) AS terms_est
FROM files f LEFT JOIN tf USING (file_id) GROUP BY f.repo_id""")


def approx_frequent_terms(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Terms making up at least ``share`` of all occurrences, with their counts.

    Counts are exact: a grouped count per term is combined on the map side
    and shuffles one row per term and task, which is cheaper than a sketch
    of the required accuracy.
    """
    tf = code_corpus(spark, folder).counted_once().tf
    counts = tf.groupBy("term").agg(F.sum("tf").alias("n_est"))
    total = tf.agg(F.sum("tf")).first()[0] or 0
    return (counts.filter(F.col("n_est") >= F.lit(share * total))
            .select("term", F.col("n_est").cast("bigint")))


APPROX_FREQUENT_TERMS_SQL = code_terms_sql("""
SELECT term, CAST(n AS BIGINT) AS n_est FROM (SELECT term, sum(tf) AS n FROM tf GROUP BY term)
WHERE n >= 0.001 * (SELECT sum(tf) FROM tf)""")


def file_length_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of terms per file, per repository."""
    corpus = _corpus_with(spark, folder, ["repo_id"])
    lengths = corpus.totals.join(corpus.docs.select("file_id", "repo_id"), "file_id")
    q = F.percentile_approx("n_terms", [0.5, 0.9, 0.99], accuracy)
    return (lengths.groupBy("repo_id").agg(q.alias("q"))
            .select("repo_id", F.col("q")[0].cast("bigint").alias("q50"),
                    F.col("q")[1].cast("bigint").alias("q90"), F.col("q")[2].cast("bigint").alias("q99")))


def corpus_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file token counts of the smoothed build, positioned by (term, file_id)."""
    from tessera.plans.smoothed import smoothed_tf
    tf = smoothed_tf(spark, folder)
    return dense_positions(tf, ["term", "file_id"], "pos").select("pos", "file_id", "term", "tf")


def hashing_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Hashed term counts of every file (MurmurHash3 buckets, 2^18 of them)."""
    from tessera.operators.hashing import hashed_counts
    return hashed_counts(code_corpus(spark, folder).counted_once().tf)


def idf_model(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed inverse document frequencies fitted on hashed counts, applied to every file."""
    from tessera.operators.hashing import hashed_counts, hashed_idf
    corpus = code_corpus(spark, folder).counted_once()
    return hashed_idf(materialize(hashed_counts(corpus.tf), "hashed-counts"), corpus.n_docs)

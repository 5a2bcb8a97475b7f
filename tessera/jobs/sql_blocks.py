"""DuckDB SQL building blocks that state what the term jobs compute.

The jobs' tests run these statements in DuckDB over the same Parquet tables
(registered as views under their table names) and compare the rows with the
Spark result.  The regular expressions are the RE2 forms of those in
``tessera.functions.text`` (RE2 has no possessive quantifiers or
look-around, so the camel split is written as two replacements that give
the same result on letters-only tokens).
"""

# One row per distinct file_id, null text as empty text.
FILES_CTE = r"""
files AS (
  SELECT file_id, repo_id, path, coalesce(text, '') AS text, n_bytes, committed_at, ingested_at
  FROM source_files
  QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY ingested_at) = 1
)"""

# Comment-free (strings honoured), letters-only text of each file.
CLEAN_CTE = r"""
clean AS (
  SELECT file_id, regexp_replace(
           regexp_replace(text,
             '("[^"\\]*(?:\\[\s\S][^"\\]*)*(?:"|\\?\z)|/[^*/])|/\*[\s\S]*?(?:\*/|\z)|//[^\n]*|/\z',
             '\1', 'g'),
           '[^a-zA-Z \t\n\r\f\x0B]', ' ', 'g') AS text
  FROM files
)"""

# Non-empty white-space-separated tokens that are not reserved words, then
# their lower-cased camel-case parts.
TERMS_CTE = r"""
toks AS (
  SELECT file_id, unnest(regexp_split_to_array(text, '[ \t\n\r\f\x0B]+')) AS token FROM clean
),
kept AS (
  SELECT file_id, token FROM toks
  WHERE token <> '' AND token NOT IN (SELECT word FROM reserved_words)
),
terms AS (
  SELECT file_id, lower(part) AS term FROM (
    SELECT file_id, unnest(string_split(
      regexp_replace(regexp_replace(token, '([A-Z])([A-Z][a-z])', '\1 \2', 'g'),
                     '([a-z])([A-Z])', '\1 \2', 'g'), ' ')) AS part
    FROM kept)
),
tf AS (SELECT file_id, term, count(*) AS tf FROM terms GROUP BY file_id, term),
doc_freq AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
n_docs AS (SELECT count(*) AS n FROM files),
idf AS (SELECT term, df, ln((SELECT n FROM n_docs) / df) AS idf FROM doc_freq),
totals AS (SELECT f.file_id, coalesce(sum(tf.tf), 0) AS n_terms
           FROM files f LEFT JOIN tf USING (file_id) GROUP BY f.file_id),
band AS (SELECT * FROM idf WHERE df BETWEEN 10 AND 50),
vocab AS (SELECT row_number() OVER (ORDER BY term) - 1 AS term_id, term, df, idf FROM band),
cells AS (SELECT tf.file_id, tf.term, tf.tf, tf.tf * b.idf / t.n_terms AS weight
          FROM tf JOIN band b USING (term) JOIN totals t USING (file_id))"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


def code_terms_sql(body: str) -> str:
    """A statement over the full code-term chain (files, clean, terms, tf, df, idf, cells)."""
    return with_ctes(FILES_CTE, CLEAN_CTE, TERMS_CTE, body=body)

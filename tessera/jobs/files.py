"""Jobs over the delivered file versions that need no tokenizing.

Each job takes a SparkSession and the folder holding the tables.  Jobs that
only need a few columns read just those, and de-duplicate copies (rows equal
in file_id) after projecting, so the large ``text`` column is shuffled only
by jobs that return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.window import Window

from tessera.functions import text as T
from tessera.operators.dominance import dominance_counts
from tessera.operators.ordering import dense_positions
from tessera.sources import tables


def _versions(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return tables.distinct_by_key(tables.read_table(spark, folder, "source_files", ["file_id", *columns]),
                                  "file_id")


def file_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per (repo_id, path): versions delivered, first and last commit, versions with null text."""
    src = tables.read_table(spark, folder, "source_files", ["file_id", "repo_id", "path", "committed_at", "text"])
    slim = src.select("file_id", "repo_id", "path", "committed_at", F.col("text").isNull().alias("null_text"))
    versions = tables.distinct_by_key(slim, "file_id")
    return versions.groupBy("repo_id", "path").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("committed_at").alias("first_commit"),
        F.max("committed_at").alias("last_commit"),
        F.count(F.when(F.col("null_text"), 1)).alias("null_texts"))


FILE_VERSION_HISTORY_SQL = """
WITH v AS (SELECT * FROM source_files QUALIFY row_number() OVER (PARTITION BY file_id) = 1)
SELECT repo_id, path, count(*) AS versions, min(committed_at) AS first_commit,
       max(committed_at) AS last_commit, count(*) FILTER (WHERE text IS NULL) AS null_texts
FROM v GROUP BY repo_id, path"""


def late_delivery_report(spark: SparkSession, folder: str, buckets: int | None = None) -> DataFrame:
    """Versions delivered after a newer version of the same file, with the number of such newer versions.

    A version is late when another version of its file was ingested
    earlier but committed later.  The count of such versions is a
    two-dimensional dominance count per (repo_id, path), taken with range
    buckets over ingestion and commit times so that a file with a huge
    number of versions is spread over many tasks and no versions are paired.
    """
    versions = _versions(spark, folder, ["repo_id", "path", "committed_at", "ingested_at"])
    counted = dominance_counts(versions, "file_id", ["repo_id", "path"], "ingested_at", "committed_at",
                               "newer", buckets)
    return counted.filter(F.col("newer") > 0).select(
        "file_id", "repo_id", "path", "committed_at", "ingested_at", "newer")


LATE_DELIVERY_REPORT_SQL = """
WITH v AS (SELECT * FROM source_files QUALIFY row_number() OVER (PARTITION BY file_id) = 1)
SELECT a.file_id, a.repo_id, a.path, a.committed_at, a.ingested_at, count(*) AS newer
FROM v a JOIN v b ON a.repo_id = b.repo_id AND a.path = b.path
 AND b.committed_at > a.committed_at AND b.ingested_at < a.ingested_at
GROUP BY ALL"""


def sample_files(spark: SparkSession, folder: str, fraction: float = 0.1, seed: int = 11) -> DataFrame:
    """Each distinct file kept independently with probability ``fraction``.

    The draw is a hash of (file_id, seed) mapped to [0, 1), so the sample
    depends only on the seed and the data, not on how rows are partitioned
    or re-executed.
    """
    files = _versions(spark, folder, ["path"])
    u = (F.xxhash64(F.col("file_id"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double")
         / float(1 << 53))
    return files.filter(u < fraction).select("file_id", "path")


def size_band_sql(spark: SparkSession, folder: str, lo: int = 1300, hi: int = 1900) -> DataFrame:
    """Files whose reported size lies in [lo, hi], selected through a SQL statement on a view."""
    view = "source_files_sizes"
    _versions(spark, folder, ["path", "n_bytes"]).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT file_id, path, n_bytes FROM {view} WHERE n_bytes >= {int(lo)} AND n_bytes <= {int(hi)}")


SIZE_BAND_SQL = """
SELECT DISTINCT file_id, path, n_bytes FROM source_files WHERE n_bytes BETWEEN 1300 AND 1900"""


def file_size_sort(spark: SparkSession, folder: str) -> DataFrame:
    """Reported sizes of all files in ascending order with their 1-based positions."""
    sizes = _versions(spark, folder, ["n_bytes"]).filter(F.col("n_bytes").isNotNull())
    return dense_positions(sizes, ["n_bytes"], "pos").select("pos", "n_bytes")


FILE_SIZE_SORT_SQL = """
WITH v AS (SELECT * FROM source_files QUALIFY row_number() OVER (PARTITION BY file_id) = 1)
SELECT row_number() OVER (ORDER BY n_bytes) AS pos, n_bytes FROM v WHERE n_bytes IS NOT NULL"""

PROJECTED_SCHEMA = StructType([
    StructField("file_id", LongType()),
    StructField("path", StringType()),
    StructField("license", StringType()),
])


def projected_file_read(spark: SparkSession, folder: str, schema: StructType = PROJECTED_SCHEMA) -> DataFrame:
    """The file table read through a smaller reader schema; absent fields come back null."""
    return spark.read.schema(schema).parquet(tables.table_path(folder, "source_files"))


PROJECTED_FILE_READ_SQL = "SELECT file_id, path, CAST(NULL AS VARCHAR) AS license FROM source_files"


def file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every file split into numbered lines (CR before LF removed, no trailing empty line)."""
    files = _versions(spark, folder, ["text"]).select("file_id", T.text_or_empty("text").alias("text"))
    pieces = files.select(
        "file_id", F.split("text", "\n", -1).alias("p"),
        (F.length("text") == 0).alias("empty"), F.col("text").endswith("\n").alias("ends_lf"))
    n_lines = F.when(F.col("empty"), 0).when(F.col("ends_lf"), F.size("p") - 1).otherwise(F.size("p"))
    exploded = pieces.select("file_id", n_lines.alias("n"), F.size("p").alias("np"), F.posexplode("p").alias("i", "line"))
    kept = exploded.filter(F.col("i") < F.col("n"))
    line = F.when(F.col("i") < F.col("np") - 1, F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line"))
    return kept.select("file_id", (F.col("i") + 1).cast("int").alias("line_no"), line.alias("line"))


FILE_LINES_SQL = r"""
WITH v AS (SELECT file_id, coalesce(text, '') AS text FROM source_files
           QUALIFY row_number() OVER (PARTITION BY file_id) = 1),
p AS (SELECT file_id, text, string_split(text, chr(10)) AS parts FROM v),
e AS (SELECT file_id, text, len(parts) AS np, unnest(parts) AS line,
             generate_subscripts(parts, 1) AS i FROM p)
SELECT file_id, CAST(i AS INTEGER) AS line_no,
       CASE WHEN i < np AND ends_with(line, chr(13)) THEN line[1:-2] ELSE line END AS line
FROM e
WHERE text <> '' AND NOT (i = np AND ends_with(text, chr(10)))"""


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose code is equal once comments and white space are set aside.

    Files are grouped on a SHA-256 digest of the normal form together with
    its length, so only fixed-size keys are shuffled; group statistics are
    pre-aggregated on the map side, which keeps a very large group cheap.
    """
    files = _versions(spark, folder, ["text"]).filter(F.col("text").isNotNull())
    norm = F.trim(F.regexp_replace(T.strip_comments(F.col("text")), f"[{T.WS_CLASS}]+", " "))
    keyed = files.select("file_id", F.sha2(norm, 256).alias("digest"), F.length(norm).alias("len"))
    groups = (keyed.groupBy("digest", "len")
              .agg(F.min("file_id").alias("group_id"), F.count(F.lit(1)).alias("size"))
              .filter(F.col("size") >= 2))
    return keyed.join(groups, ["digest", "len"]).select("file_id", "group_id", "size")


EXACT_DUPLICATE_TEXTS_SQL = r"""
WITH v AS (SELECT file_id, text FROM source_files WHERE text IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY file_id) = 1),
n AS (SELECT file_id, trim(regexp_replace(regexp_replace(text,
  '("[^"\\]*(?:\\[\s\S][^"\\]*)*(?:"|\\?\z)|/[^*/])|/\*[\s\S]*?(?:\*/|\z)|//[^\n]*|/\z', '\1', 'g'),
  '[ \t\n\r\f\x0B]+', ' ', 'g')) AS norm FROM v),
g AS (SELECT norm, min(file_id) AS group_id, count(*) AS size FROM n GROUP BY norm HAVING count(*) >= 2)
SELECT n.file_id, g.group_id, g.size FROM n JOIN g USING (norm)"""


def whole_text_read(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving documents as whole texts, one row per distinct doc_id."""
    arrivals = tables.read_table(spark, folder, "arrivals", ["doc_id", "name", "text"])
    return tables.distinct_by_key(arrivals, "doc_id")


WHOLE_TEXT_READ_SQL = """
SELECT doc_id, name, text FROM arrivals QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at) = 1"""

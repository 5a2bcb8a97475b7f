"""Document frequencies over current file versions, maintained incrementally.

Each merge takes the deliveries of one or more whole days (ingested_at,
UTC, in order), recomputes the current version of only the files those
rows touch, and turns the changes into a per-term delta: +1 for each term
of a version that became current, -1 for each term of a version it
replaced.  The delta is added to the document-frequency table with a full
outer join on term.  A late older version never becomes current and so
changes nothing.  Both tables are written as a new version, then a commit
records it with the last merged day; a restart resumes at the first day after
that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.times import utc_date
from tessera.operators import terms as TM
from tessera.plans.commits import CommitLog
from tessera.plans.upsert import STATE_COLUMNS, current_versions


def _term_sets(versions: DataFrame, reserved: DataFrame) -> DataFrame:
    return TM.code_terms(versions.select("file_id", "text"), reserved).distinct()


class DocFreqTable:
    def __init__(self, spark: SparkSession, root: str, reserved: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self.reserved = reserved
        self.log = CommitLog(spark, self.root)

    def _info(self) -> dict:
        return self.log.last()[1] or {"version": None, "last_day": None}

    def last_day(self) -> str | None:
        return self._info()["last_day"]

    def _read(self, name: str, schema: str) -> DataFrame:
        info = self._info()
        if info["version"] is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(f"{self.root}/{info['version']}/{name}")

    def doc_freq(self) -> DataFrame:
        return self._read("doc_freq", "term string, df bigint")

    def state(self) -> DataFrame:
        return self._read("current", "repo_id bigint, path string, file_id bigint, committed_at timestamp, "
                                     "ingested_at timestamp, text string")

    def merge(self, deliveries: DataFrame, last_day: str) -> None:
        """Merge deliveries of days up to ``last_day`` (ISO date) that follow the last merged day."""
        number, old = self.log.last()[0], self.state()
        rows = deliveries.select(*STATE_COLUMNS)
        touched = rows.select("repo_id", "path").distinct()
        old_touched = old.join(touched, ["repo_id", "path"], "left_semi")
        new_touched = current_versions(old_touched.unionByName(rows))
        added = new_touched.join(old_touched.select("file_id"), "file_id", "left_anti")
        removed = old_touched.join(new_touched.select("file_id"), "file_id", "left_anti")
        delta = (_term_sets(added, self.reserved).select("term", F.lit(1).alias("d"))
                 .unionByName(_term_sets(removed, self.reserved).select("term", F.lit(-1).alias("d")))
                 .groupBy("term").agg(F.sum("d").alias("d")))
        df = (self.doc_freq().join(delta, "term", "full")
              .select("term", (F.coalesce("df", F.lit(0)) + F.coalesce("d", F.lit(0))).cast("bigint").alias("df"))
              .filter(F.col("df") > 0))
        state = old.join(touched, ["repo_id", "path"], "left_anti").unionByName(new_touched)
        version = f"v-{uuid.uuid4().hex[:12]}"
        df.write.mode("error").parquet(f"{self.root}/{version}/doc_freq")
        state.write.mode("error").parquet(f"{self.root}/{version}/current")
        self.log.add(number, {"version": version, "last_day": last_day})


def run_daily(table: DocFreqTable, deliveries: DataFrame, period: str = "year") -> DocFreqTable:
    """Merge all pending delivery days in order, one merge per ``period`` of days.

    ``period`` is 'day', 'month' or 'year': each merge applies every
    delivery day of that period, which yields the same table as merging the
    days one at a time.
    """
    day = utc_date("ingested_at")
    dated = deliveries.withColumn("_day", day)
    done = table.last_day()
    if done is not None:
        dated = dated.filter(F.col("_day") > F.lit(done).cast("date"))
    unit = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}[period]
    groups = [r["g"] for r in dated.select(F.date_format("_day", unit).alias("g")).distinct().orderBy("g").collect()]
    for g in groups:
        part = dated.filter(F.date_format("_day", unit) == g)
        last = part.agg(F.max("_day")).first()[0]
        table.merge(part.drop("_day"), last.isoformat())
    return table

"""Near-duplicate files by Jaccard similarity of their term sets, and JSON property pairs.

``near_duplicate_files`` is an exact set-similarity join by prefix
filtering: terms are ordered globally from rarest to most common, and two
sets with Jaccard >= t must share a term among the first
|s| - ceil(t |s|) + 1 terms of each.  Candidate pairs therefore meet only
through rare prefix terms.  Each file brings its set's size and a parity sketch
along: every term flips one bit, so two sketches differ in no more bits than
their sets do in terms.  That drops nearly all dissimilar pairs where they meet;
the others are verified exactly on their full term sets.

``approx_near_duplicates`` uses MinHash with banding: each file gets
``bands x rows`` minimum hashes of its terms; files sharing all hashes of
any band become candidates, which are then verified exactly.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.plans.corpus import code_corpus
from tessera.session import materialize, ship_by_value
from tessera.sources import tables

ship_by_value(__name__)

SKETCH_WORDS = 8  # 64-bit words


def _term_sets(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    corpus = code_corpus(spark, folder).counted_once()
    pairs = corpus.tf.select("file_id", "term")
    return pairs, corpus.df


def _sketches(pairs: DataFrame) -> DataFrame:
    """(file_id, n, sketch): size of each file's term set and its parity sketch of SKETCH_WORDS words."""
    h = F.xxhash64("term")
    bit = F.expr("shiftleft(1L, cast(h & 63 as int))")
    words = [F.bit_xor(F.when(F.expr(f"shiftrightunsigned(h, 6) % {SKETCH_WORDS} = {w}"), bit).otherwise(F.lit(0))).alias(f"w{w}") for w in range(SKETCH_WORDS)]
    return (pairs.select("file_id", h.alias("h")).groupBy("file_id").agg(F.count(F.lit(1)).alias("n"), *words)
            .select("file_id", "n", F.struct(*[f"w{w}" for w in range(SKETCH_WORDS)]).alias("sketch")))


def _meet(rows: DataFrame, on: list[str], percent: int) -> DataFrame:
    """(file_a, file_b): pairs of the rows (file_id, n, sketch) equal in ``on`` that may be similar enough."""
    a = rows.select(F.col("file_id").alias("file_a"), *on, F.col("n").alias("na"), F.col("sketch").alias("sa"))
    b = rows.select(F.col("file_id").alias("file_b"), *on, F.col("n").alias("nb"), F.col("sketch").alias("sb"))
    differ = sum((F.bit_count(F.col(f"sa.w{w}").bitwiseXOR(F.col(f"sb.w{w}"))) for w in range(SKETCH_WORDS)), F.lit(0))
    return (a.join(b, on).filter(F.col("file_a") < F.col("file_b"))
            .filter((F.col("na") * percent <= F.col("nb") * 100) & (F.col("nb") * percent <= F.col("na") * 100))
            .filter((100 + percent) * differ <= (100 - percent) * (F.col("na") + F.col("nb")))
            .select("file_a", "file_b").distinct())


def _verify(cands: DataFrame, pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    inter = (cands.join(pairs.withColumnRenamed("file_id", "file_a"), "file_a")
             .join(pairs.withColumnRenamed("file_id", "file_b"), ["file_b", "term"])
             .groupBy("file_a", "file_b").agg(F.count(F.lit(1)).alias("inter")))
    j = (inter.join(sizes.select(F.col("file_id").alias("file_a"), F.col("n").alias("na")), "file_a")
         .join(sizes.select(F.col("file_id").alias("file_b"), F.col("n").alias("nb")), "file_b")
         .withColumn("jaccard", F.col("inter") / (F.col("na") + F.col("nb") - F.col("inter"))))
    return j.filter(100 * F.col("inter") >= percent * (F.col("na") + F.col("nb") - F.col("inter"))).select("file_a", "file_b", "jaccard")


def near_duplicate_files(spark: SparkSession, folder: str, percent: int = 90) -> DataFrame:
    """All pairs of files (a < b) whose term sets have a Jaccard similarity of ``percent`` / 100 or more."""
    pairs, df = _term_sets(spark, folder)
    sizes = materialize(_sketches(pairs), "term-set-sketches")
    ordered = pairs.join(df, "term").join(sizes.select("file_id", "n"), "file_id")
    w = Window.partitionBy("file_id").orderBy("df", "term")
    # Prefix length |s| - ceil(t |s|) + 1, in whole numbers throughout.
    need = F.expr(f"(n * {percent} + 99) div 100")
    prefix = (ordered.withColumn("pos", F.row_number().over(w))
              .filter(F.col("pos") <= F.col("n") - need + 1).select("file_id", "term"))
    return _verify(_meet(prefix.join(sizes, "file_id"), ["term"], percent), pairs, sizes, percent)


def approx_near_duplicates(spark: SparkSession, folder: str, bands: int = 20, rows: int = 3,
                           report_percent: int = 80) -> DataFrame:
    """Pairs of files with nearly equal term sets found by MinHash banding, verified exactly.

    With 20 bands of 3 hashes, a pair of Jaccard 0.9 is missed with
    probability (1 - 0.9^3)^20 < 1e-11.
    """
    pairs, _ = _term_sets(spark, folder)
    sizes = materialize(_sketches(pairs), "term-set-sketches")
    mins = pairs.groupBy("file_id").agg(*[F.min(F.xxhash64(F.col("term"), F.lit(i))).alias(f"h{i}") for i in range(bands * rows)])
    keys = F.array(*[F.xxhash64(*[f"h{i}" for i in range(band * rows, (band + 1) * rows)]) for band in range(bands)])
    sig = mins.select("file_id", F.posexplode(keys).alias("band", "key"))
    return _verify(_meet(sig.join(sizes, "file_id"), ["band", "key"], report_percent), pairs, sizes, report_percent)


class Number(str):
    """A JSON number as it was written."""


def compact_json(value) -> str:
    if isinstance(value, Number):
        return value
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{compact_json(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(compact_json, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def object_pairs(texts: pd.Series) -> pd.Series:
    """For each text the keys and compact values of its JSON object; none if it is no object."""

    def refuse(name: str):
        raise ValueError(name)  # NaN and the infinities are no JSON

    def pairs(text):
        try:
            found = json.loads(text, parse_int=Number, parse_float=Number, parse_constant=refuse) if text else None
        except (ValueError, RecursionError):
            found = None
        return [{"key": k, "value": compact_json(v)} for k, v in found.items()] if isinstance(found, dict) else []

    return texts.map(pairs)


def event_props_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per top-level key of each event's JSON object props: (event_id, key, compact JSON value).

    Numbers stay as they were written.  Of a key that comes twice in one object
    the last value counts.
    """
    ev = tables.read_table(spark, folder, "events", ["event_id", "props"])
    pairs = F.pandas_udf(object_pairs, "array<struct<key: string, value: string>>")
    return ev.select("event_id", F.inline(pairs("props")))

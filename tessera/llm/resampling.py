"""Documents drawn by how much their word n-grams look like a target text collection.

Every n-gram falls into one of a fixed number of buckets.  A bucket's gain is
the log ratio of its smoothed shares in the target and in the documents; a
document's weight is its mean gain.  Gumbel noise from a hash of the document's
id turns taking the highest scores into sampling without replacement.

Texts are cut into words by Arrow kernels, a dictionary gives every word of a
batch a number, and n-grams are pairs of an (n-1)-gram's number and a word's,
so each different n-gram is hashed once per batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_columns
from tessera.llm.textbuf import sums, text_pieces
from tessera.operators.ordering import dense_positions

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` words, hashed into ``buckets``."""

    longest: int = 1
    buckets: int = 10_000


def bucket_runs(texts: pa.Array, features: Features) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the buckets of all n-grams in text order, and where each row's begin.

    The first pair belongs to single words, so its row lengths are word counts.
    """
    rows = len(texts)
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), BETWEEN_WORDS)
    words, row = pc.list_flatten(lists), pc.list_parent_indices(lists)
    solid = pc.greater(pc.binary_length(words), 0)  # a text may begin or end between words
    coded = pc.dictionary_encode(words.filter(solid))
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    row = row.filter(solid).to_numpy(zero_copy_only=False)
    word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    spelled = coded.dictionary.cast(pa.large_binary()).to_pylist()
    spaced = [b" " + w for w in spelled]

    crc = np.fromiter(map(zlib.crc32, spelled), np.int64, len(spelled))
    gram, place = word, np.arange(len(word))
    for n in range(1, features.longest + 1):
        if n > 1:
            # An n-gram is the (n-1)-gram at its start and the word after that, both in one row.
            goes_on = place + n - 1 < len(word)
            goes_on[goes_on] = row[place[goes_on] + n - 1] == row[place[goes_on]]
            gram, place = gram[goes_on], place[goes_on]
            pairs, gram = np.unique(gram * len(spelled) + word[place + n - 1], return_inverse=True)
            before, last = np.divmod(pairs, max(1, len(spelled)))
            # A CRC goes on from that of the text before.
            crc = np.fromiter(map(zlib.crc32, (spaced[w] for w in last.tolist()), crc[before].tolist()), np.int64, len(pairs))
        yield (crc % features.buckets)[gram], np.searchsorted(row[place], np.arange(rows + 1))


def bucket_counts(texts: DataFrame, features: Features, text: str = "text") -> np.ndarray:
    """Occurrences per bucket over all rows; each task sends one partial sum per bucket at most."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for first, end, _, _ in text_pieces(batch.column(0)):
                for buckets, _ in bucket_runs(batch.column(0).slice(first, end - first), features):
                    total += np.bincount(buckets, minlength=features.buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = (texts.select(F.col(text).alias("text")).mapInArrow(tally, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(features.buckets, np.int64)
    counts[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down."""
    s, t, n = documents.astype(float), target.astype(float), float(len(target))
    return np.floor(1000 * np.log((t + 1) * (s.sum() + n) / ((s + 1) * (t.sum() + n)))).astype(np.int64)


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel value that depends on the row's key and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, shortest: int = 20,
             features: Features = Features(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_features, weight, score, and rank (from 1) for the rows drawn, null for the others.

    Of the rows with ``shortest`` words or more, ``percent`` in a hundred are
    drawn: those of highest score, ties to the smaller key.  One row per input
    row.  A null text has no words, weight 0 and is never drawn; a null key
    counts as an empty one in the noise and comes last among ties.  An empty
    target or document table gives gains by the smoothing alone.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(docs, features, text), bucket_counts(target, features, text)))
    kind = docs.schema[key].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, _, _ in text_pieces(batch.column(1)):
                total, held, words = 0, 0, None
                for buckets, starts in bucket_runs(batch.column(1).slice(first, end - first), features):
                    words = np.diff(starts) if words is None else words
                    total = total + sums(gains.value[buckets], starts)
                    held = held + np.diff(starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(words), pa.array(held), pa.array(total // np.maximum(held, 1))],
                    ["key", "n_words", "n_features", "weight"])

    scored = (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
              .mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + gumbel_noise("key", seed))
              .withColumn("short", F.col("n_words") < shortest).drop("n_words"))
    placed = dense_positions(scored, ["short", F.desc("score"), F.asc_nulls_last("key")], "place")
    drawn = placed.filter("not short").count() * percent // 100
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents of 20 words or more, drawn towards the word use of the benchmark texts."""
    return resample(read_columns(spark, folder, "documents", "doc_id", "text"), read_columns(spark, folder, "benchmark", "text"))

"""Passages that stand in more than one document, found with suffix trees.

Every place in a document starts a suffix, here a window of consecutive words.
A subtree of the suffix tree holds the suffixes between two prefixes.  The
prefixes are as long as it takes to split the suffixes into even groups, and
neighbouring suffixes of a sorted group that have a whole window in common
belong to one deep node.  The smallest document under a node keeps its passage.

Most suffixes share no window with any other.  They are left out before:
equal windows have the same smallest run of eight words, and those runs are a
small part of all words.  Only windows whose smallest run stands in several
texts enter the trees.  What a batch of texts can settle alone is never sent,
so a passage found everywhere reaches a tree once per batch, not once per text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_columns
from tessera.llm.textbuf import hash_spans, mix, ranges, spaced_words, text_pieces, word_spans
from tessera.session import ScratchTables, materialize

WINDOW = 13
RUN = 8                     # words of the runs that stand for windows at first
SUBTREE_SUFFIXES = 500_000  # suffixes of one group
SENT_AT_ONCE = 50_000       # suffixes per Arrow batch
PIECE_BYTES = 2_500_000     # text handled at once

NO_KEY = 2**63 - 1          # rows without a key come after all others


class Words:
    """The words of a batch of texts: their hashes, and their bytes with one space after each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        starts, ends, self.rows = word_spans(data, offsets)
        self.hashes = hash_spans(data, starts, ends)
        self.bytes, self.at = spaced_words(data, starts, ends)

    def runs(self, size: int) -> np.ndarray:
        """A 64-bit hash of every ``size`` consecutive words, row ends not regarded."""
        n = max(0, len(self.hashes) - size + 1)
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + self.hashes[i:i + n]
        return mix(total)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words and rows of all windows that lie in one row."""
        many = np.maximum(np.diff(self.rows) - size + 1, 0)
        return ranges(self.rows[:-1], many), np.repeat(np.arange(len(many)), many)

    def smallest_runs(self, first: np.ndarray, size: int) -> np.ndarray:
        """The smallest hash among the runs inside each window."""
        run = self.runs(min(RUN, size))
        least = run[first]
        for i in range(1, size - min(RUN, size) + 1):
            np.minimum(least, run[first + i], out=least)
        return least


def list_column(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """One list per row of the values, whose rows ascend."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)), pa.array(values.view(np.int64)))


def describe_texts(docs: DataFrame, window: int) -> DataFrame:
    """Per row of (key, k1, k2, text): n_words, sha256 of its words, and the runs that stand for its windows.

    ``asked`` holds runs that other batches may have too, ``known`` those that
    another text of the same batch has.
    """
    kind = docs.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_pieces(batch.column("text"), PIECE_BYTES):
                words, n = Words(data, offsets), end - begin
                first, row = words.windows(window)
                runs = words.smallest_runs(first, window)
                # Of equal texts in the batch, one speaks for all.
                text_of = batch.column("k1").slice(begin, n).to_numpy()
                speaks = np.zeros(n, bool)
                speaks[np.unique(text_of, return_index=True)[1]] = True
                new = speaks[row]
                new[1:] &= (runs[1:] != runs[:-1]) | (row[1:] != row[:-1])
                runs, row = runs[new], row[new]
                order = np.argsort(runs, kind="stable")
                runs, row = runs[order], row[order]
                starts = np.ones(len(runs), bool)
                starts[1:] = runs[1:] != runs[:-1]
                pair = starts.copy()
                pair[1:] |= row[1:] != row[:-1]
                runs, row, starts = runs[pair], row[pair], starts[pair]
                group = np.cumsum(starts) - 1
                shared = (np.bincount(group) > 1)[group] if len(group) else starts
                lists = []
                for chosen in (starts, shared):
                    back = np.argsort(row[chosen], kind="stable")
                    lists.append(list_column(runs[chosen][back], row[chosen][back], n))
                spelled, at = words.bytes.tobytes(), words.at[words.rows].tolist()
                digests = [hashlib.sha256(spelled[a:max(a, b - 1)]).digest() for a, b in zip(at, at[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(begin, n) for c in ("key", "k1", "k2")), pa.array(np.diff(words.rows)), pa.array(digests, pa.binary()), *lists],
                    ["key", "k1", "k2", "n_words", "digest", "asked", "known"])

    return docs.mapInArrow(run, f"key {kind}, k1 long, k2 long, n_words long, digest binary, asked array<long>, known array<long>")


def shared_runs(facts: DataFrame) -> DataFrame:
    """(k1, runs) of the texts that have runs in common with other texts."""
    texts = Window.partitionBy("run")
    asked = (facts.select("k1", F.explode("asked").alias("run"))
             .withColumn("several", F.min("k1").over(texts) != F.max("k1").over(texts)).filter("several").select("k1", "run"))
    return (asked.union(facts.select("k1", F.explode("known").alias("run")))
            .groupBy("k1").agg(F.collect_set("run").alias("runs")))


def open_suffixes(texts: DataFrame, window: int) -> DataFrame:
    """(suffix, first, k1, at) of windows that may stand in other texts, from texts with their shared runs.

    A null suffix says that a text of the same batch and a smaller key has the window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_pieces(batch.column("text"), PIECE_BYTES):
                words, n = Words(data, offsets), end - begin
                first, row = words.windows(window)
                lists = batch.column("runs").slice(begin, n)
                held = pc.list_flatten(lists).to_numpy(zero_copy_only=False).view(np.uint64)
                holder = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
                held = held ^ holder[pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)]
                open_ = np.isin(words.smallest_runs(first, window) ^ holder[row], held)
                first, row = first[open_], row[open_]
                if not len(first):
                    continue
                key = batch.column("first").slice(begin, n).to_numpy()
                same = words.runs(window)[first]
                order = np.lexsort((first, key[row], same))
                first, row, same = first[order], row[order], same[order]
                starts = np.ones(len(first), bool)
                starts[1:] = same[1:] != same[:-1]
                once = starts.copy()  # a text asks once for a window that it repeats
                once[1:] |= row[1:] != row[:-1]
                least = key[row][np.flatnonzero(starts)][np.cumsum(starts) - 1]
                settled = key[row] > least
                k1 = batch.column("k1").slice(begin, n).to_numpy()
                spelled = words.bytes.tobytes()
                chosen = np.flatnonzero(once)
                chosen = chosen[np.argsort(first[chosen])]  # overlapping suffixes side by side are stored in little space
                for i in range(0, len(chosen), SENT_AT_ONCE):
                    c = chosen[i:i + SENT_AT_ONCE]
                    a, b = words.at[first[c]].tolist(), (words.at[first[c] + window] - 1).tolist()
                    suffix = [None if s else spelled[x:y] for s, x, y in zip(settled[c].tolist(), a, b)]
                    r = row[c]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(suffix, pa.binary()), pa.array(key[r]), pa.array(k1[r]), pa.array((first[c] - words.rows[r]).astype(np.int32))],
                        ["suffix", "first", "k1", "at"])

    return texts.mapInArrow(run, "suffix binary, first long, k1 long, at int")


def repeated_suffixes(suffixes: DataFrame, groups: int) -> DataFrame:
    """(first, k1, at) of suffixes whose deep node also holds a smaller key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, least = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            suffix, first = batch.column("suffix"), batch.column("first").to_numpy()
            starts = np.ones(len(first), bool)
            starts[1:] = pc.not_equal(suffix.slice(1), suffix.slice(0, len(first) - 1)).to_numpy(zero_copy_only=False)
            starts[0] = suffix[0].as_py() != last
            # A node's rows ascend by key; the node at the start may go on from the batch before.
            heads = np.concatenate([[least], first[starts]])
            lows = heads[np.cumsum(starts)]
            last, least = suffix[-1].as_py(), int(lows[-1])
            yield batch.filter(pa.array(first > lows)).select(["first", "k1", "at"])

    sorted_ = suffixes.repartitionByRange(groups, "suffix").sortWithinPartitions("suffix", "first")
    return sorted_.mapInArrow(run, "first long, k1 long, at int")


def cut_passages(texts: DataFrame, window: int) -> DataFrame:
    """(k1, k2, kept, spans) of texts whose windows at the given places, and equal ones in the same text, go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_pieces(batch.column("text"), PIECE_BYTES):
                words, n = Words(data, offsets), end - begin
                lists = batch.column("places").slice(begin, n)
                places = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
                owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
                holder = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
                first, row = words.windows(window)
                same = words.runs(window)
                gone = first[np.isin(same[first] ^ holder[row], same[places + words.rows[owner]] ^ holder[owner])]
                change = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(change, gone, 1)
                np.add.at(change, gone + window, -1)
                covered = np.cumsum(change)[:-1] > 0
                kept, spans = [], []
                for a, b in zip(words.rows.tolist(), words.rows[1:].tolist()):
                    stays = np.flatnonzero(~covered[a:b]) + a
                    kept.append(words.bytes[ranges(words.at[stays], words.at[stays + 1] - words.at[stays])][:-1].tobytes())
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], covered[a:b], [False]]).astype(np.int8)))
                    spans.append([{"start": s, "stop": e} for s, e in edges.reshape(-1, 2).tolist()])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("k1").slice(begin, n), batch.column("k2").slice(begin, n), pa.array(kept, pa.binary()).cast(pa.string()),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))], ["k1", "k2", "kept", "spans"])

    return texts.mapInArrow(run, "k1 long, k2 long, kept string, spans array<struct<start: long, stop: long>>")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_words, n_removed, kept_sha256, and for changed texts kept (their words) and spans.

    A word goes if it lies in a window of consecutive words that also starts in
    a document of smaller key; windows are compared as they stand in the input.
    ``spans`` holds the removed word ranges, ``kept`` the other words, joined by
    one space.  Both are null where nothing was removed, and where an equal
    text of smaller key exists, so that everything was.  One row per input row.
    Null and short texts have no window and lose nothing.  Rows of equal key
    take nothing from each other; a null key counts as larger than all others.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).select(
        "key", F.xxhash64("text").alias("k1"), F.xxhash64(F.lit(1), "text").alias("k2"), "text")
    place = F.coalesce("key", F.lit(NO_KEY))
    with ScratchTables(spark) as scratch:
        with ScratchTables(spark) as large:
            described = large.write(describe_texts(rows, window), "passage-runs")
            facts = scratch.write(described.drop("asked", "known"), "passage-facts")
            classes = scratch.write(facts.groupBy("k1", "k2").agg(F.min(place).alias("first")), "passage-classes")
            shared = large.write(shared_runs(described).join(classes, "k1"), "passage-shared-runs")
            texts = scratch.write(
                rows.withColumn("first", place).join(shared, ["k1", "k2", "first"]).dropDuplicates(["k1", "k2", "first"]), "passage-texts")
        with ScratchTables(spark) as large:
            suffixes = large.write(open_suffixes(texts, window), "passage-suffixes")
            asked = suffixes.filter("suffix is not null")
            groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), asked.count() // SUBTREE_SUFFIXES + 1)
            gone = scratch.write(repeated_suffixes(asked, groups).union(suffixes.filter("suffix is null").select("first", "k1", "at")), "passage-places")
        gone = gone.groupBy("first", "k1").agg(F.collect_list("at").alias("places"))
        cut = scratch.write(cut_passages(texts.drop("runs").join(gone, ["first", "k1"]), window), "passage-cuts")
        found = facts.join(classes.join(cut, ["k1", "k2"], "left"), ["k1", "k2"])
        whole = (place > F.col("first")) & (F.col("n_words") >= window)
        removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
        return materialize(found.select(
            F.col("key").alias(key), "n_words",
            F.when(whole, F.col("n_words")).otherwise(F.coalesce(removed, F.lit(0))).alias("n_removed"),
            F.when(whole, F.sha2(F.lit("").cast("binary"), 256)).when(F.col("kept").isNotNull(), F.sha2(F.col("kept").cast("binary"), 256))
            .otherwise(F.lower(F.hex("digest"))).alias("kept_sha256"),
            F.when(~whole, F.col("kept")).alias("kept"), F.when(~whole, F.col("spans")).alias("spans")), "passages")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages that an earlier document has, and what is left."""
    return drop_repeated_passages(read_columns(spark, folder, "documents", "doc_id", "text")).select("doc_id", "n_words", "n_removed", "kept_sha256")

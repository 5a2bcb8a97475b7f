"""Phrases whose words stand together more often than their parts do apart, by dynamic itemset counting.

The texts are dealt to shards, which are scanned in a cycle.  Single words are
counted from the first scan on.  A longer phrase is counted from the scan after
both of its subphrases (without its last and without its first word) have come
up often enough so far, and until it has seen every shard once.  So phrases of
all lengths are counted side by side, and no phrase that is frequent in the
whole corpus is missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read_columns
from tessera.llm.textbuf import LOWER, hash_spans, mix, spaced_words, text_pieces, word_spans
from tessera.session import ScratchTables, materialize

SHARDS = 2

# Where frequent phrases are marked by hash, one byte each.  Phrases that share
# a slot can start a count too early, which costs work and changes no result.
SLOTS = 1 << 24

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
BETWEEN = BREAKS.copy()
BETWEEN[[0x20, 0x09]] = True


class Piece:
    """The words of some texts, ready to be taken together as phrases."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, groups: pa.Array):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, offsets, BETWEEN)
        marks = BREAKS[data].astype(np.int32)
        marks[offsets[:-1][offsets[:-1] < len(data)]] += 1
        self.stretch = np.cumsum(marks, dtype=np.int32)[starts]
        self.groups = groups.dictionary_encode()
        self.group = np.repeat(self.groups.indices.to_numpy(), np.diff(rows))
        self.group_hashes = mix(np.array([zlib.crc32(g.encode()) for g in self.groups.dictionary.to_pylist()], np.uint64))
        self.words = hash_spans(data, starts, ends) ^ self.group_hashes[self.group]
        self.keys = self.words
        self.text = data, starts, ends

    def phrases(self, size: int, part: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """First words and keys of the phrases of ``size`` words; ``part`` is above 0 at those one word shorter that may grow.

        To be called for 1, 2, 3 ... words in turn: a key is made from that of the phrase without its last word.
        """
        if part is None:
            return np.arange(len(self.words)), self.words
        place = np.flatnonzero((part[:-1] > 0) & (part[1:] > 0))
        place = place[place + size <= len(self.words)]
        place = place[self.stretch[place] == self.stretch[place + size - 1]]
        keys = mix(self.keys[place] * np.uint64(0x9E3779B97F4A7C15) + self.words[place + size - 1])
        self.keys = np.zeros(len(self.words), np.uint64)
        self.keys[place] = keys
        return place, keys


def scan(shard: DataFrame, since, step: int, shards: int, longest: int) -> DataFrame:
    """(key, cycle, n) of the phrases that are due at this step; the key is a hash of phrase and group.

    ``cycle`` is 16 times the step at which the phrase began, plus its words.
    ``since`` is the broadcast table of slots: the step from which phrases
    above a frequent one may be counted, 0 where there is none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_pieces(batch.column("text")):
                piece, part = Piece(data, offsets, batch.column("grp").slice(begin, end - begin)), None
                for size in range(1, longest + 1):
                    place, keys = piece.phrases(size, part)
                    start = np.maximum(part[place], part[place + 1]) if size > 1 else np.zeros(len(place), np.uint8)
                    part = np.zeros(len(piece.stretch) + 1, np.uint8)
                    # A slot may have been marked for another phrase before this one's own count began.
                    marked = since.value[keys & np.uint64(len(since.value) - 1)]
                    part[place] = np.where(marked > 0, np.maximum(marked, start), 0)
                    due = (start <= step) & (step < start.astype(int) + shards)
                    found, one, n = np.unique(keys[due], return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.view(np.int64)), pa.array(start[due][one].astype(np.int32) * 16 + size), pa.array(n)],
                        ["key", "cycle", "n"])

    return shard.select("grp", "text").mapInArrow(run, "key long, cycle int, n long")


def spell(docs: DataFrame, marked, longest: int) -> DataFrame:
    """(grp, phrase, size, n) of the phrases in marked slots, and for each group a phrase of no words that counts its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in text_pieces(batch.column("text")):
                piece, part = Piece(data, offsets, batch.column("grp").slice(begin, end - begin)), None
                spelled, at = spaced_words(*piece.text)
                text, names = spelled.tobytes(), piece.groups.dictionary
                words = np.bincount(piece.group, minlength=len(names))
                yield pa.RecordBatch.from_arrays([names, pa.array([""] * len(names)), pa.array(np.zeros(len(names), np.int32)), pa.array(words)],
                                                 ["grp", "phrase", "size", "n"])
                for size in range(1, longest + 1):
                    place, keys = piece.phrases(size, part)
                    part = np.zeros(len(piece.stretch) + 1, np.uint8)
                    part[place] = marked.value[keys & np.uint64(len(marked.value) - 1)]
                    often = part[place] > 0
                    _, one, n = np.unique(keys[often], return_index=True, return_counts=True)
                    i = place[often][one]
                    phrases = [text[a:b] for a, b in zip(at[i].tolist(), (at[i + size] - 1).tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [names.take(pa.array(piece.group[i])), pa.array(phrases, pa.binary()).cast(pa.string()), pa.array(np.full(len(i), size, np.int32)),
                         pa.array(n)], ["grp", "phrase", "size", "n"])

    return docs.select("grp", "text").mapInArrow(run, "grp string, phrase string, size int, n long").groupBy("grp", "phrase", "size").agg(F.sum("n").alias("n"))


def slots_of(phrases: DataFrame, slots: int) -> np.ndarray:
    """Slots of the given phrases; at most one bit per slot reaches the driver."""
    slot = F.col("key").bitwiseAND(F.lit(slots - 1))
    words = (phrases.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas())
    bits = np.unpackbits(words["bits"].to_numpy(np.int64).view(np.uint8), bitorder="little").reshape(-1, 64)
    word, bit = np.nonzero(bits)
    return words["word"].to_numpy(np.int64)[word] * 64 + bit


def frequent_phrases(docs: DataFrame, scratch: ScratchTables, least: int, longest: int, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """(grp, phrase, size, n) of all phrases with ``least`` occurrences or more in their group, and each group's words as size 0.

    The scans count hashes.  What they find frequent is spelled out at last and
    counted by its words, so two phrases of one hash are told apart.
    """
    context = docs.sparkSession.sparkContext
    dealt = scratch.write(docs.withColumn("shard", F.monotonically_increasing_id() % shards), "phrase-shards", by=["shard"])
    since, marked, counts = np.zeros(slots, np.uint8), np.zeros(slots, np.uint8), None
    step, last = 0, shards - 1
    while step <= last:
        shared = context.broadcast(since)
        seen = scan(dealt.filter(F.col("shard") == step % shards), shared, step, shards, longest)
        going_on = seen if counts is None else seen.union(counts.filter(F.shiftright("cycle", 4) + shards > step))
        counts = scratch.replace(going_on.groupBy("key", "cycle").agg(F.sum("n").alias("n")), "phrase-counts")
        shared.destroy()
        often = counts.filter(F.col("n") >= least)
        marked[slots_of(often, slots)] = 1
        found = slots_of(often.filter(F.col("cycle") % 16 < longest), slots)
        new = found[since[found] == 0]
        since[new] = step + 1
        if len(new):
            last = max(last, step + shards)
        step += 1
    return scratch.write(spell(dealt, context.broadcast(marked), longest).filter((F.col("n") >= least) | (F.col("size") == 0)), "phrases")


def exact(value: str | Column) -> Column:
    """Whole numbers whose products may pass 64 bits."""
    return F.col(value).cast("decimal(19,0)") if isinstance(value, str) else value.cast("decimal(19,0)")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2_000, covered_percent: int = 80,
                 text: str = "text", group: str = "lang", shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """The ``top`` phrases of each group: group, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` its two parts at the cut that
    scores lowest, ``n`` all words of the group; the score is 2,000,000 a /
    (l + r), rounded down.  Phrases stay inside pieces between punctuation and
    line ends.  A phrase inside a longer one that has ``covered_percent`` of its
    occurrences is left out.  A null group counts as "und", a null text as an
    empty one; repeated rows count as often as they come.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        rows = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("grp"), F.col(text).alias("text"))
        found = frequent_phrases(rows, scratch, least, longest, shards, slots)
        words = found.filter("size = 0").select("grp", F.col("n").alias("words"))
        phrases = found.filter("size > 1").select("grp", "phrase", "size", F.col("n").alias("a"))

        cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
        cuts = cuts.withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
        for part, name in (("first", "l"), ("rest", "r")):
            cuts = cuts.join(found.select("grp", F.col("phrase").alias(part), F.col("n").alias(name)), ["grp", part])
        cuts = cuts.withColumn("twice", exact("a") * F.lit(2_000_000)).withColumn("parts", exact("l") + exact("r"))
        scored = cuts.groupBy("grp", "phrase", "a").agg(F.min(F.struct(F.expr("twice div parts").alias("score"), "k", "l", "r")).alias("cut"))

        inside = (phrases.filter("size > 2").withColumn("w", F.split("phrase", " "))
                  .withColumn("m", F.explode(F.expr("sequence(2, size - 1)"))).withColumn("i", F.explode(F.expr("sequence(1, size - m + 1)")))
                  .groupBy("grp", F.array_join(F.slice("w", F.col("i"), F.col("m")), " ").alias("phrase")).agg(F.max("a").alias("longer")))
        covered = exact("longer") * F.lit(100) >= exact("a") * F.lit(covered_percent)
        kept = scored.join(inside, ["grp", "phrase"], "left").filter(~F.coalesce(covered, F.lit(False)))
        best = Window.partitionBy("grp").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        return materialize(
            kept.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top).join(words, "grp")
            .select(F.col("grp").alias(group), "rank", "phrase", "a", "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"), "collocations")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of two to four words in each language of the documents."""
    return collocations(read_columns(spark, folder, "documents", "lang", "text"))

"""Set-similarity join of word shingles with parity sketches.

A text is the set of its shingles of ``words`` consecutive words.  Every
shingle flips one bit of a bit sketch, so the number of bits in which two
sketches differ is at most the number of shingles in which the sets differ.
Texts meet only within bands of similar set size.  There the sketch has more
parts than a linked pair can differ in, so such a pair agrees in a whole part:
texts are joined on equal parts and then compared exactly.  A part has 2**64
bits, so few are set; it is kept as their number and the XOR of their positions.

Texts with equal sets are one class.  A part shared by many classes is not
expanded into all pairs: its members are first compared with one of them, and
only members that are still in different components are paired.  A pair whose
sketches differ in more bits than its sets may is dropped before the exact
comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.llm.tables import read_columns
from tessera.llm.textbuf import LOWER, hash_spans, mix, text_pieces, word_spans
from tessera.session import ScratchTables, materialize

SHINGLES_A_PART = 2.5  # at least so many on average, as far as the threshold allows: empty parts are equal in all texts
SKETCH_WORDS = 16  # 64-bit words of the sketch that pairs are compared by first
# Classes whose sets are needed are sent to the executors up to this number, and joined by a shuffle beyond it.
BROADCAST_CLASSES = 4_000_000


class Similarity(NamedTuple):
    """Sets are linked when their Jaccard similarity is at least ``percent`` / 100."""

    words: int = 5
    percent: int = 80


def band_starts(percent: int, largest: int) -> np.ndarray:
    """First sizes of the bands; a linked pair's sizes lie in one band or in two adjacent ones."""
    growth = percent / max(100 - percent, 1) / (1.25 * SHINGLES_A_PART)
    starts = [1]
    while (last := starts[-1]) <= largest:
        starts.append(max(last + 1, -(-last * 100 // percent), min(int(last * growth), -(-last * 10_000 // percent**2))))
    return np.array(starts)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's different shingles, sorted, and where each row's begin.

    A row of fewer words has one shingle made of all of them; a row without words has none.
    """
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    h = hash_spans(data, starts, ends)
    count = np.diff(rows)
    left = np.repeat(rows[1:], count) - np.arange(len(h))  # words from here to the end of the row
    grams = mix(h + np.uint64(1))
    for j in range(1, words):
        on = np.flatnonzero(left > j)
        grams[on] = mix(grams[on] * np.uint64(0x9E3779B97F4A7C15) + h[on + j])
    found = [np.unique(grams[a:b - words + 1] if b - a >= words else grams[a:a + 1] if b > a else grams[:0])
             for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.concatenate([np.zeros(0, np.uint64), *found]), np.concatenate([[0], np.cumsum(sizes)])


def set_classes(grams: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """A 64-bit name of each row's set: equal sets share it."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0xA5A5A5A5A5A5A5A5)))])
    return mix((total[rows[1:]] - total[rows[:-1]]) ^ np.diff(rows).astype(np.uint64)).view(np.int64)


def sketch_keys(grams: np.ndarray, rows: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of all rows, one per sketch part and band, and the row of each."""
    size = np.diff(rows)
    if not len(grams):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = band_starts(percent, int(size.max()))
    own = np.searchsorted(starts, size, side="right") - 1
    keys, owners = [], []
    for lower in (0, 1):
        # The band below holds texts small enough to be linked with the smallest of this one.
        take = np.flatnonzero((size > 0) & (own >= lower) & ((lower == 0) | (percent * size <= 100 * (starts[own] - 1))))
        band = own[take] - lower
        # A linked pair differs in ``most`` shingles and parts at most.  Each text leaves
        # out its ``spare`` thinnest parts, which many texts share by chance; with twice
        # as many parts added, one equal part is still left on both sides.
        most = (100 - percent) * (starts[band + 1] - 1) // percent
        spare = most // 8 + 1
        parts = most + 1 + 2 * spare
        first = np.cumsum(parts) - parts
        n = size[take]
        at = np.repeat(rows[take] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        g = grams[at]
        part = np.repeat(first, n) + ((g >> np.uint64(32)) % np.repeat(parts, n).astype(np.uint64)).astype(np.int64)
        positions = np.zeros(int(parts.sum()), np.uint64)
        np.bitwise_xor.at(positions, part, mix(g))
        owner = np.repeat(np.arange(len(take)), parts)
        number = np.arange(len(owner)) - first[owner]
        weight = np.bincount(part, minlength=len(owner))
        thin = np.argsort(owner * 1024 + np.minimum(weight, 1023))
        keep = np.zeros(len(owner), bool)
        keep[thin[number >= spare[owner]]] = True
        key = mix((band[owner].astype(np.uint64) << np.uint64(40)) + number.astype(np.uint64))
        key = mix(mix(key + weight.astype(np.uint64)) ^ positions)
        keys.append(key[keep].view(np.int64))
        owners.append(take[owner[keep]])
    return np.concatenate(keys), np.concatenate(owners)


def whole_sketches(grams: np.ndarray, rows: np.ndarray) -> pa.StructArray:
    """One sketch of SKETCH_WORDS words per row, made like those of the parts."""
    bits = np.zeros((len(rows) - 1) * SKETCH_WORDS, np.uint64)
    bit = mix(grams ^ np.uint64(0x5A5A5A5A5A5A5A5A))
    at = np.repeat(np.arange(len(rows) - 1) * SKETCH_WORDS, np.diff(rows)) + ((bit >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64)
    np.bitwise_xor.at(bits, at, np.uint64(1) << (bit & np.uint64(63)))
    bits = bits.reshape(-1, SKETCH_WORDS).view(np.int64)
    return pa.StructArray.from_arrays([pa.array(bits[:, w]) for w in range(SKETCH_WORDS)], [f"w{w}" for w in range(SKETCH_WORDS)])


def may_be_linked(percent: int) -> Column:
    """Condition on sizes (n, m) and sketches (s, t) that every linked pair meets."""
    differ = sum((F.bit_count(F.col(f"s.w{w}").bitwiseXOR(F.col(f"t.w{w}"))) for w in range(SKETCH_WORDS)), F.lit(0))
    return (percent * F.greatest("n", "m") <= 100 * F.least("n", "m")) & ((100 + percent) * differ <= (100 - percent) * (F.col("n") + F.col("m")))


def text_classes(docs: DataFrame, how: Similarity) -> DataFrame:
    """(doc, n, class, sketch) of all rows of ``docs`` (doc, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                grams, rows = shingle_sets(data, offsets, how.words)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(np.diff(rows)),
                                                  pa.array(set_classes(grams, rows)), whole_sketches(grams, rows)], ["doc", "n", "class", "sketch"])

    words = ", ".join(f"w{w}: long" for w in range(SKETCH_WORDS))
    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, n long, class long, sketch struct<{words}>")


def class_keys(docs: DataFrame, how: Similarity) -> DataFrame:
    """(key, class): equal keys of two classes mean that they may be linked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(1)):
                grams, rows = shingle_sets(data, offsets, how.words)
                names = set_classes(grams, rows)
                _, once = np.unique(names, return_index=True)
                keys, owner = sketch_keys(grams, rows, how.percent)
                fresh = np.isin(owner, once)
                keys, owner = keys[fresh], owner[fresh]
                for a in range(0, len(keys), 100_000):
                    yield pa.RecordBatch.from_arrays([pa.array(keys[a:a + 100_000]), pa.array(names[owner[a:a + 100_000]])], ["key", "class"])

    return docs.mapInArrow(run, "key long, class long")


def class_sets(docs: DataFrame, wanted: DataFrame, how: Similarity) -> DataFrame:
    """(class, grams) of the wanted classes, the set packed as sorted 64-bit hashes."""
    if wanted.count() <= BROADCAST_CLASSES:
        wanted = F.broadcast(wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(1)):
                grams, rows = shingle_sets(data, offsets, how.words)
                names = set_classes(grams, rows)
                take = [i for i, name in enumerate(names.tolist()) if name not in seen and not seen.add(name)]
                for a in range(0, len(take), 500):
                    part = take[a:a + 500]
                    yield pa.RecordBatch.from_arrays([pa.array(names[part]), pa.array([grams[rows[i]:rows[i + 1]].tobytes() for i in part], pa.binary())],
                                                     ["class", "grams"])

    return docs.mapInArrow(run, "class long, grams binary").join(wanted, "class", "left_semi").dropDuplicates(["class"])


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, compared exactly."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3), strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = np.concatenate([x, y])
                both.sort()
                same = int((both[1:] == both[:-1]).sum())
                keep.append(100 * same >= percent * (len(both) - same))
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(keep, pa.bool_())), batch.column(1).filter(pa.array(keep, pa.bool_()))], ["a", "b"])

    left = sets.select(F.col("class").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("class").alias("b"), F.col("grams").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def class_links(docs: DataFrame, classes: DataFrame, how: Similarity, scratch: ScratchTables) -> DataFrame:
    """(node, root): components of the classes that have links to others."""
    same_key = Window.partitionBy("key")
    # Near copies share hundreds of parts.  Parts with the same members lead to the same
    # pairs, so one of them is kept: a key made from the members takes the part's place.
    members = [F.min("class"), F.max("class"), F.count("*"), F.sum(F.col("class").bitwiseAND(0xFFFFFFFF))]
    shared = (class_keys(docs, how).select("class", *(m.over(same_key).alias(name) for m, name in zip(members, ("first", "last", "n", "sum"), strict=True)))
              .filter("first != last"))
    met = scratch.write(shared.select(F.xxhash64("first", "last", "n", "sum").alias("key"), "class", "first").distinct(), "shared-parts")
    one = classes.select("class", "n", F.col("sketch").alias("s")).dropDuplicates(["class"])
    other = one.select(F.col("class").alias("b"), F.col("n").alias("m"), F.col("s").alias("t"))

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = scratch.write(pairs, "pairs")
        sets = class_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), how)
        return scratch.write(verified(pairs, scratch.write(sets, "shingle-sets"), how.percent), "links")

    tried = met.filter("class != first").select(F.col("first").alias("a"), F.col("class").alias("b")).distinct()
    tried = scratch.write(tried.join(one.withColumnRenamed("class", "a"), "a").join(other, "b").filter(may_be_linked(how.percent)).select("a", "b"), "candidates")
    # One pair for each class settles most of them; the others count only where it leaves them apart.
    links = linked(tried.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"))
    roots = components(links, scratch)
    left = (tried.join(roots.select(F.col("node").alias("a"), F.col("root").alias("x")), "a", "left")
            .join(roots.select(F.col("node").alias("b"), F.col("root").alias("y")), "b", "left")
            .filter(F.coalesce("x", "a") != F.coalesce("y", "b")).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")))

    ends = [f(F.coalesce("root", "class")).over(same_key) for f in (F.min, F.max)]
    apart = (met.select("key", "class").join(roots.withColumnRenamed("node", "class"), "class", "left")
             .select("key", "class", F.coalesce("root", "class").alias("root"), ends[0].alias("low"), ends[1].alias("high"), F.count("*").over(same_key).alias("members"))
             .filter("low != high and members > 2").select("key", "class", "root"))
    open_ = scratch.write(apart.join(one, "class"), "open-parts")
    facing = open_.select("key", F.col("class").alias("b"), F.col("n").alias("m"), F.col("s").alias("t"), F.col("root").alias("other"))
    rest = (open_.withColumnRenamed("class", "a").join(facing, "key").filter((F.col("root") < F.col("other")) & may_be_linked(how.percent))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return components(links.union(linked(rest.union(left).distinct())), scratch)


def near_duplicate_groups(docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_shingles, component_id (the smallest key reachable by links, its own included).

    One row per input row.  Null and empty texts have no shingles and are
    linked with nothing.  Rows with equal sets are linked, also if the whole
    row is repeated.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    with ScratchTables(docs.sparkSession) as scratch:
        classes = scratch.write(text_classes(docs, how), "text-classes")
        roots = class_links(docs, classes, how, scratch).withColumnRenamed("node", "class")
        rows = classes.join(roots, "class", "left").select("doc", "n", F.coalesce("root", "class").alias("root"))
        least = rows.filter("n > 0").groupBy("root").agg(F.min("doc").alias("least"))
        return materialize(rows.join(least, "root", "left").select(
            F.col("doc").alias(key), F.col("n").alias("n_shingles"),
            F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc")).alias("component_id")), "near-duplicates")


def keep_one_of_each(docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: the row of the smallest key of each group stays.

    All texts without words stay.  A key need not name one text: rows are told
    apart by key and text, so different texts under a null or repeated key stay.
    A null key counts as the largest.  Of several equal rows one stays.
    """
    text_hash = F.xxhash64(F.col(text))
    row = F.struct(F.col(key).isNull().alias("missing"), F.col(key).alias("key"), text_hash.alias("text_hash"))
    groups = near_duplicate_groups(docs.select(row.alias("staying"), F.col(text).alias("text")), how, "staying", "text")
    stays = groups.filter(F.col("staying").eqNullSafe(F.col("component_id"))).groupBy("staying").agg(
        F.count("*").alias("staying_rows"), F.max("n_shingles").alias("staying_size"))
    # The row travels as one value, so its columns may have any names.
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("packed"), row.alias("own"))
    rows = packed.join(stays, F.col("own.key").eqNullSafe(F.col("staying.key")) & (F.col("own.text_hash") == F.col("staying.text_hash")))
    repeated = (F.col("staying_rows") > 1) & (F.col("staying_size") > 0)
    return rows.filter(~repeated).union(rows.filter(repeated).dropDuplicates(["staying"])).select("packed.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on shingles of four words."""
    return near_duplicate_groups(read_columns(spark, folder, "documents", "doc_id", "text"), Similarity(words=4, percent=85))

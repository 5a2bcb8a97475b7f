"""Documents packed into token sequences beside lexically similar ones.

A document longer than a sequence fills whole sequences first; its remainder
is packed with others.  Remainders are dealt to shards in the order of their
documents' best terms, the token ids with the highest BM25 weights in the whole
corpus, rarest first: similar texts tend to meet wherever they stand in the table.  Each shard has a BM25 inverted index over its documents' token ids: an unused remainder opens a
window, the index returns its unused neighbours, and they fill the window
greedily; the last one is cut where the window ends and stays in the index with
what is left of it.  Only the last window of a shard may need padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.encoding import worker_encoder
from tessera.llm.tables import read_columns, tokenizer_file
from tessera.llm.textbuf import ranges, return_memory, text_pieces
from tessera.session import ScratchTables, materialize

SEQUENCE = 1024
END_ID = 0
SHARD_DOCS = 2_048   # remainders in one index
QUERY_TERMS = 16     # of a document, those with the highest weights
K1, B = 1.2, 0.75

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


class Corpus(NamedTuple):
    docs: int
    mean_tokens: float
    df: np.ndarray      # documents that hold each token id


def encoded(docs: DataFrame, tokenizer: str, sequence: int, end_id: int) -> DataFrame:
    """(doc, tokens, full, rest, terms, counts): checksums of the full sequences, the remaining ids, the whole text's different ids and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        encoder = worker_encoder(tokenizer)
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                ids, rows = encoder.encode(data, offsets)
                tokens, full, rest, terms, counts = [], [], [], [], []
                for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    cut = len(own) // sequence * sequence
                    tokens.append(len(own))
                    full.append([checksum(own[i:i + sequence]) for i in range(0, cut, sequence)])
                    rest.append(own[cut:].astype("<u4").tobytes())
                    # The end id is in every text and tells nothing about it.
                    found, count = np.unique(ids[a:b], return_counts=True)
                    terms.append(found.astype("<u4").tobytes())
                    counts.append(count.astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(tokens, pa.int64()), pa.array(full, pa.list_(pa.int64())),
                     *(pa.array(x, pa.binary()) for x in (rest, terms, counts))], ["doc", "tokens", "full", "rest", "terms", "counts"])

    return docs.mapInArrow(run, f"doc {docs.schema['doc'].dataType.simpleString()}, tokens long, full array<long>, rest binary, terms binary, counts binary")


def unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids or counts of all rows, one row after the other, and how many each row has."""
    parts = [np.frombuffer(x.as_buffer(), "<u4") for x in column]
    return np.concatenate([np.zeros(0, "<u4"), *parts]).astype(np.int64), np.fromiter(map(len, parts), np.int64, len(parts))


def describe(rows: DataFrame) -> Corpus:
    """Number of documents, mean length and document frequencies of all encoded rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(unpacked(batch.column(0))[0], minlength=len(df))
            more[:len(df)] += df
            df = more
        token = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(token), pa.array(df[token])], ["token", "df"])

    docs, mean = rows.agg(F.count("*"), F.avg("tokens")).first()
    found = rows.select("terms").mapInArrow(count, "token long, df long").groupBy("token").agg(F.sum("df").alias("df")).toPandas()
    df = np.zeros(int(found["token"].max()) + 1 if len(found) else 1, np.int64)
    df[found["token"].to_numpy(np.int64)] = found["df"].to_numpy(np.int64)
    return Corpus(docs, mean or 1.0, df)


def bm25(corpus: Corpus, token: np.ndarray, tf: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Weight of a token that occurs ``tf`` times in a document of ``length`` tokens."""
    df = corpus.df[token]
    return np.log1p((corpus.docs - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / corpus.mean_tokens))


def best_first(at: np.ndarray, weight: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The places ``at`` by document and falling weight; equal ones keep their order.  No more than SHARD_DOCS documents."""
    at = at[np.argsort(-weight[at], kind="stable")]
    return at[np.argsort(doc[at].astype(np.uint16), kind="stable")]  # short numbers are sorted by radix


def with_likeness(rows: DataFrame, corpus: Corpus) -> DataFrame:
    """The rows with a further column ``likeness``: each document's best terms among those that others hold too, rarest first.

    Texts that share most of their best terms tend to share the rarest of them.
    """
    shared = rows.sparkSession.sparkContext.broadcast(corpus)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in (whole.slice(first, SHARD_DOCS) for whole in batches for first in range(0, whole.num_rows, SHARD_DOCS)):
            (token, size), (tf, _) = unpacked(batch["terms"]), unpacked(batch["counts"])
            doc = np.repeat(np.arange(len(size)), size)
            weight = bm25(shared.value, token, tf, batch["tokens"].to_numpy()[doc])
            held = best_first(np.flatnonzero(shared.value.df[token] > 1), weight, doc)
            first = np.searchsorted(doc[held], np.arange(len(size) + 1))
            best = held[np.arange(len(held)) - first[doc[held]] < QUERY_TERMS]
            best = best[np.lexsort((token[best], shared.value.df[token[best]], doc[best]))]
            ends = np.searchsorted(doc[best], np.arange(len(size) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(token[best]))], [*batch.schema.names, "likeness"])

    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in rows.dtypes) + ", likeness array<long>")


class Index:
    """BM25 postings of one shard by token id, and each document's best terms.

    Whole documents are weighed, by the document frequencies and the mean length of the corpus.
    """

    def __init__(self, corpus: Corpus, token: np.ndarray, tf: np.ndarray, size: np.ndarray, length: np.ndarray):
        doc = np.repeat(np.arange(len(size)), size)
        weight = bm25(corpus, token, tf, length[doc])
        token, count = np.unique(token, return_inverse=True, return_counts=True)[1:]
        # A term that no other document of the shard holds finds nothing.
        by_weight = best_first(np.flatnonzero(count[token] > 1), weight, doc)
        rows = np.searchsorted(doc[by_weight], np.arange(len(size) + 1))
        self.terms = [token[by_weight[a:min(b, a + QUERY_TERMS)]] for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True)]
        by_token = np.argsort(token, kind="stable")
        self.docs, self.weights = doc[by_token], weight[by_token]
        self.count = count
        self.first = np.cumsum(count) - count

    def scores(self, seed: int) -> np.ndarray:
        terms = self.terms[seed]
        at = ranges(self.first[terms], self.count[terms])
        return np.bincount(self.docs[at], self.weights[at], len(self.terms)).astype(float)  # whole numbers if nothing is found


def fill_windows(index: Index, sizes: np.ndarray, sequence: int) -> Iterator[list[tuple[int, int, int]]]:
    """Windows as lists of (remainder, start, length); every token of every remainder is in exactly one."""
    left = sizes.copy()
    for seed in np.argsort(-left, kind="stable").tolist():
        if not left[seed]:
            continue
        window, room = [], sequence
        scores = index.scores(seed)
        scores[left == 0] = -1
        scores[seed] = np.inf
        while room:
            # The best few are nearly always enough; used ones have a negative score.
            best = np.argpartition(-scores, min(16, len(scores) - 1))[:16]
            best = best[np.argsort(-scores[best], kind="stable")]
            if scores[best[0]] < 0:
                break
            for i in best.tolist():
                if scores[i] < 0 or not room:
                    break
                n = min(room, int(left[i]))
                window.append((i, int(sizes[i] - left[i]), n))
                left[i] -= n
                room -= n
                scores[i] = -1
        yield window


def windows(rows: DataFrame, corpus: Corpus, sequence: int) -> DataFrame:
    """Pieces of all encoded rows, dealt to shards of similar texts."""
    shards = max(1, -(-corpus.docs // SHARD_DOCS))
    dealt = with_likeness(rows, corpus).repartitionByRange(shards, "likeness", "doc").sortWithinPartitions("likeness", "doc")

    shared = rows.sparkSession.sparkContext.broadcast(corpus)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        number = TaskContext.get().partitionId() << 36
        for whole in batches:
            for first in range(0, whole.num_rows, SHARD_DOCS):
                batch = whole.slice(first, SHARD_DOCS)
                tokens = batch.column(1).to_numpy()
                out: list[tuple[int, ...]] = []
                for i, sums in enumerate(batch.column(2).to_pylist()):
                    for k, crc in enumerate(sums):
                        out.append((i, k * sequence, sequence, crc, number, 0))
                        number += 1
                rests = [np.frombuffer(r.as_buffer(), "<u4") for r in batch.column(3)]
                (token, size), (tf, _) = unpacked(batch["terms"]), unpacked(batch["counts"])
                index = Index(shared.value, token, tf, size, tokens)
                for window in fill_windows(index, np.fromiter(map(len, rests), np.int64, len(rests)), sequence):
                    offset = 0
                    for i, start, n in window:
                        out.append((i, int(tokens[i]) - len(rests[i]) + start, n, checksum(rests[i][start:start + n]), number, offset))
                        offset += n
                    number += 1
                i, start, length, crc, sequence_id, offset = np.array(out, np.int64).reshape(-1, 6).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(i)), *map(pa.array, (start, length, crc, tokens[i], sequence_id, offset))],
                    ["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return dealt.mapInArrow(run, f"doc {rows.schema['doc'].dataType.simpleString()}, {PIECES}")


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", sequence: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """Per piece of a document: key, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document's ids are its tokens and ``end_id``; a null text counts as an
    empty one.  Each id is in exactly one piece.  Rows of an equal key are packed
    one by one.  No sequence is longer than ``sequence`` ids.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    with ScratchTables(docs.sparkSession) as scratch:
        rows = scratch.write(encoded(docs, tokenizer, sequence, end_id), "encoded-texts")
        return materialize(windows(rows, describe(rows), sequence).withColumnRenamed("doc", key), "packed-texts")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(read_columns(spark, folder, "documents", "doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))

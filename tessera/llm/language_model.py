"""Hierarchical Pitman-Yor language model over words, sampled and applied bucket by bucket.

Each context has a restaurant whose customers are the words that follow it;
all of them share one parent restaurant, whose customers are their tables.  A
context is the word before, hashed into ``CONTEXTS`` restaurants, so that what
the model needs of a context is a short table for every task, however large the
corpus.  Everything else is divided by the predicted word: a bucket holds all
counts of its words, so seating, prediction and the documents' partial sums
are worked out bucket by bucket.

Seating is sampled by Gibbs sweeps: all customers of a word are seated again,
given the tables of everyone else.  Predictions use the mean of several samples
after a burn-in.  The parent's share for new words is the probability of one
further outcome, a word that the training texts lack, so the probabilities of
all known words and that outcome add up to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import fold_of, read_columns
from tessera.llm.textbuf import LOWER, hash_spans, mix, return_memory, text_pieces, word_spans
from tessera.session import ScratchTables, materialize

CONTEXTS = 4_096
PIECE_BYTES = 3_000_000
END = np.uint64(0x1D1CE)    # the token after the last word
START = 0                   # the context of the first word
STRENGTH = 1.0              # of the context restaurants and of the parent
BURN_IN, SAMPLES, SWEEPS = 2, 4, 2
ONE_BY_ONE = 32             # customers of a word seated singly; then as many at once as sit already

PACKED = "bucket int, words binary, sizes binary, contexts binary, counts binary"


class Corpus(NamedTuple):
    tokens: int             # N: training tokens, ends included
    words: int              # V: different ones
    discount: float         # of the context restaurants
    parent_discount: float


def text_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hash, context and row of every token; each row ends with the end token."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    n = len(offsets) - 1
    row = np.concatenate([np.repeat(np.arange(n), np.diff(rows)), np.arange(n)])
    order = np.argsort(row, kind="stable")
    words = np.concatenate([hash_spans(data, starts, ends), np.full(n, END)])[order]
    row = row[order]
    context = np.zeros(len(words), np.uint16)
    context[1:] = 1 + (mix(words[:-1]) >> np.uint64(32)) % np.uint64(CONTEXTS - 1)
    context[np.concatenate([[True], row[1:] != row[:-1]])[:len(row)]] = START
    return words, context, row


def row_type(rows: int) -> type:
    """The narrower type that numbers so many rows."""
    return np.uint16 if rows <= 65_536 else np.uint32


def bucket_bounds(words: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket begins in sorted word hashes."""
    edges = np.array([(b << 64) // buckets for b in range(buckets)], np.uint64)
    return np.append(np.searchsorted(words, edges), len(words))


def pack_pairs(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sums up equal pairs: different words, contexts per word, contexts, counts."""
    order = np.lexsort((contexts, words))
    words, contexts, counts = words[order], contexts[order], counts[order]
    new = np.ones(len(words), bool)
    new[1:] = (words[1:] != words[:-1]) | (contexts[1:] != contexts[:-1])
    first = np.flatnonzero(new)
    counts = np.add.reduceat(counts, first) if len(first) else counts
    words, sizes = np.unique(words[first], return_counts=True)
    return words, sizes.astype(np.uint32), contexts[first], counts.astype(np.uint32)


def packed_row(bucket: int, arrays: tuple[np.ndarray, ...]) -> dict:
    return {"bucket": bucket, **{k: a.tobytes() for k, a in zip(("words", "sizes", "contexts", "counts"), arrays, strict=True)}}


SCHEMA = pa.schema([("bucket", pa.int32()), *((k, pa.binary()) for k in ("words", "sizes", "contexts", "counts"))])


def unpack(row: dict) -> tuple[np.ndarray, ...]:
    return (np.frombuffer(row["words"], np.uint64), np.frombuffer(row["sizes"], np.uint32).astype(np.int64),
            np.frombuffer(row["contexts"], np.uint16), np.frombuffer(row["counts"], np.uint32).astype(np.int64))


def count_pairs(texts: DataFrame, buckets: int) -> DataFrame:
    """How often each word follows each context, a packed row per bucket."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0), PIECE_BYTES):
                words, contexts, _ = text_tokens(data, offsets)
                words, sizes, contexts, counts = pack_pairs(words, contexts, np.ones(len(words), np.int64))
                cut, pair = bucket_bounds(words, buckets), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
                yield pa.RecordBatch.from_pylist(
                    [packed_row(b, (words[i:j], sizes[i:j], contexts[pair[i]:pair[j]], counts[pair[i]:pair[j]]))
                     for b, (i, j) in enumerate(zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)) if j > i], SCHEMA)
        return_memory()

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        return_memory()
        parts = [unpack({k: table[k][i].as_buffer() for k in SCHEMA.names[1:]}) for i in range(table.num_rows)]
        merged = pack_pairs(np.concatenate([np.repeat(p[0], p[1]) for p in parts]), np.concatenate([p[2] for p in parts]), np.concatenate([p[3] for p in parts]))
        return pa.Table.from_pylist([packed_row(key[0].as_py(), merged)], SCHEMA)

    return texts.mapInArrow(tally, PACKED).groupBy("bucket").applyInArrow(merge, PACKED)


def discount(once: int, twice: int) -> float:
    return min(0.95, max(0.05, once / (once + 2 * twice))) if once else 0.5


def describe(pairs: DataFrame) -> Corpus:
    """Corpus totals, and discounts from how many pairs and words occur once and twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, sizes, _, counts = unpack(row)
                yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (
                    counts.sum(), len(sizes), (counts == 1).sum(), (counts == 2).sum(), (sizes == 1).sum(), (sizes == 2).sum())], list("abcdef"))

    a, b, c, d, e, f = (int(x or 0) for x in pairs.mapInArrow(count, ", ".join(f"{x} long" for x in "abcdef")).groupBy().sum().first())
    return Corpus(a, b, discount(c, d), discount(e, f))


def seat(counts: np.ndarray, new_weight: np.ndarray, d: float, rng: np.random.Generator) -> np.ndarray:
    """Tables of each word in each restaurant after seating all its customers anew.

    A customer opens a table in proportion to ``new_weight``, else joins one in
    proportion to those who sit there less the discount.
    """
    tables = np.ones(len(counts))
    at, seated = np.flatnonzero(counts > 1), 1
    while at.size:
        n = np.minimum(counts[at] - seated, 1 if seated < ONE_BY_ONE else seated)
        opens = new_weight[at] / (new_weight[at] + seated - d * tables[at])
        tables[at] += rng.binomial(n, np.clip(opens, 0, 1)) if seated >= ONE_BY_ONE else rng.random(len(at)) < opens
        seated += 1 if seated < ONE_BY_ONE else seated
        at = at[counts[at] > seated]
    return tables


def sample(pairs: DataFrame, corpus: Corpus, buckets: int, context_tables: np.ndarray | None, all_tables: float, samples: int) -> DataFrame:
    """Mean tables over ``samples`` seatings: packed rows with a further column ``tables``.

    ``context_tables`` are the restaurants' totals of the round before; without
    them each word has one table in each restaurant.
    """
    shared = pairs.sparkSession.sparkContext.broadcast(context_tables)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                _, sizes, contexts, counts = unpack(row)
                word = np.repeat(np.arange(len(sizes)), sizes)
                tables = mean = np.ones(len(counts))
                if shared.value is not None:
                    rng = np.random.default_rng([row["bucket"], samples, int(all_tables)])
                    opening, mean = STRENGTH + corpus.discount * shared.value[contexts], np.zeros(len(counts))
                    for i in range(SWEEPS + samples - 1):
                        parent = (np.bincount(word, tables, len(sizes)) - corpus.parent_discount) / (STRENGTH + all_tables)
                        tables = seat(counts, opening * parent[word], corpus.discount, rng)
                        mean += tables / samples if i >= SWEEPS - 1 else 0
                yield pa.RecordBatch.from_pylist([{**row, "tables": mean.astype(np.float32).tobytes()}], SCHEMA.append(pa.field("tables", pa.binary())))
                return_memory()

    return pairs.mapInArrow(run, PACKED + ", tables binary")


def restaurants(seated: DataFrame) -> np.ndarray:
    """Customers and tables of every context restaurant, two rows of CONTEXTS."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, CONTEXTS))
        for batch in batches:
            for row in batch.to_pylist():
                _, _, contexts, counts = unpack(row)
                total += [np.bincount(contexts, x, CONTEXTS) for x in (counts, np.frombuffer(row["tables"], np.float32))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CONTEXTS)), pa.array(total[0]), pa.array(total[1])], ["context", "customers", "tables"])

    found = (seated.mapInArrow(add, "context long, customers double, tables double").groupBy("context")
             .agg(F.sum("customers").alias("customers"), F.sum("tables").alias("tables")).toPandas().sort_values("context"))
    return found[["customers", "tables"]].to_numpy().T if len(found) else np.zeros((2, CONTEXTS))


class Model(NamedTuple):
    seated: DataFrame
    contexts: np.ndarray
    corpus: Corpus
    buckets: int


def train(texts: DataFrame, buckets: int, scratch: ScratchTables) -> Model:
    """Fit the model on all rows of ``texts`` (one text column)."""
    pairs = scratch.write(count_pairs(texts, buckets), "word-contexts")
    corpus = describe(pairs)
    contexts = restaurants(sample(pairs, corpus, buckets, None, 0, 1))
    for _ in range(BURN_IN):
        contexts = restaurants(sample(pairs, corpus, buckets, contexts[1], contexts[1].sum(), 1))
    seated = scratch.write(sample(pairs, corpus, buckets, contexts[1], contexts[1].sum(), SAMPLES), "seated-words")
    return Model(seated, restaurants(seated), corpus, buckets)


TOKENS = "bucket int, block long, words binary, sizes binary, contexts binary, rows binary, n int, docs array<{}>"
SUMS = "block long, sums binary, docs array<{}>"


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """(doc, n_tokens, n_known, base_score, score) for every row of ``docs`` (doc, text)."""
    kind, buckets, corpus = docs.schema["doc"].dataType.simpleString(), model.buckets, model.corpus
    customers, tables = model.contexts
    every = tables.sum()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return_memory()
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1), PIECE_BYTES):
                words, contexts, rows = text_tokens(data, offsets)
                order = np.argsort(words, kind="stable")
                contexts, rows = contexts[order], rows[order].astype(row_type(end - first))
                words, sizes = np.unique(words, return_counts=True)
                token = np.concatenate([[0], np.cumsum(sizes)])
                cut = bucket_bounds(words, buckets).tolist()
                names = batch.column(0).slice(first, end - first)
                for b, (i, j) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                    parts = (words[i:j], sizes[i:j].astype(np.uint32), contexts[token[i]:token[j]], rows[token[i]:token[j]])
                    own = pa.ListArray.from_arrays(pa.array([0, len(names) if b == 0 else 0], pa.int32()), names)
                    yield pa.RecordBatch.from_arrays([pa.array([b], pa.int32()), pa.array([block]), *(pa.array([p.tobytes()], pa.binary()) for p in parts),
                                                      pa.array([end - first], pa.int32()), own], ["bucket", "block", "words", "sizes", "contexts", "rows", "n", "docs"])
                block += 1
        return_memory()

    def predict(known: pa.Table, asked: pa.Table) -> pa.Table:
        return_memory()
        words, sizes, contexts, counts = unpack(known.to_pylist()[0]) if known.num_rows else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
        seated = np.frombuffer(known["tables"][0].as_buffer(), np.float32) if known.num_rows else np.zeros(0)
        word = np.repeat(np.arange(len(sizes)), sizes)
        # One place more in each array stands for what the training texts lack.
        total = np.append(np.bincount(word, counts, len(sizes)), 0)
        parent = np.append(np.bincount(word, seated, len(sizes)) - corpus.parent_discount, STRENGTH + corpus.parent_discount * corpus.words) / (STRENGTH + every)
        pair = np.append(word * CONTEXTS + contexts, -1)
        direct = np.append(counts - corpus.discount * seated, 0)
        base = np.log10((total + 0.1) / (corpus.tokens + 0.1 * (corpus.words + 1)))
        out = []
        for i in range(asked.num_rows):
            n = asked["n"][i].as_py()
            w, s, c, r = (np.frombuffer(asked[k][i].as_buffer(), t) for k, t in (("words", np.uint64), ("sizes", np.uint32), ("contexts", np.uint16), ("rows", row_type(n))))
            at = np.searchsorted(words, w)
            at[at < len(words)] = np.where(words[at[at < len(words)]] == w[at < len(words)], at[at < len(words)], len(words))
            at = np.repeat(at, s)
            there = np.searchsorted(pair[:-1], at * CONTEXTS + c)
            there = np.where(pair[there] == at * CONTEXTS + c, there, len(pair) - 1)
            p = (direct[there] + (STRENGTH + corpus.discount * tables[c]) * parent[at]) / (STRENGTH + customers[c])
            counted = [np.bincount(x, minlength=n).astype(np.uint32).tobytes() for x in (r, r[at < len(words)])]
            out.append(b"".join([*counted, np.bincount(r, base[at], n).tobytes(), np.bincount(r, np.log10(p), n).astype(np.float32).tobytes()]))
        return pa.table({"block": asked["block"], "sums": pa.array(out, pa.binary()), "docs": asked["docs"]})

    def collect(table: pa.Table) -> pa.Table:
        names = max(table["docs"].combine_chunks(), key=len).values
        n = len(names)
        counts, logs = np.zeros(2 * n, np.int64), np.zeros(2 * n)
        for sums in table["sums"]:
            counts += np.frombuffer(sums.as_buffer(), np.uint32, 2 * n)
            logs[:n] += np.frombuffer(sums.as_buffer(), np.float64, n, 8 * n)
            logs[n:] += np.frombuffer(sums.as_buffer(), np.float32, n, 16 * n)
        return pa.table({"doc": names, "n_tokens": counts[:n], "n_known": counts[n:], "base_score": logs[:n], "score": logs[n:]})

    dealt = docs.mapInArrow(deal, TOKENS.format(kind))
    return (model.seated.groupBy("bucket").cogroup(dealt.groupBy("bucket")).applyInArrow(predict, SUMS.format(kind))
            .groupBy("block").applyInArrow(collect, f"doc {kind}, n_tokens long, n_known long, base_score double, score double"))


def buckets_for(rows: int) -> int:
    """Grows with the root of the input: so do a bucket's size and the partial sums of a document."""
    return max(8, math.isqrt(rows) // 8)


def score_documents(docs: DataFrame, training, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probabilities of all texts under a model of the rows that ``training`` (a condition) selects.

    Per row: key, n_tokens, n_known (tokens that the training texts hold),
    train_tokens, base_score (single words, 0.1 added to each count) and score.
    One row per input row; a null text counts as an empty one, which is an end
    token only.
    """
    with ScratchTables(docs.sparkSession) as scratch:
        model = train(docs.filter(training).select(F.col(text).alias("text")), buckets_for(docs.count()), scratch)
        scored = score_texts(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")), model)
        return materialize(scored.withColumn("train_tokens", F.lit(model.corpus.tokens).cast("long")).withColumnRenamed("doc", key), "text-scores")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document, one tenth of which is held out from training."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    held_out = fold_of("doc_id", 10) == 0
    return score_documents(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

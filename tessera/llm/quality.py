"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Its features describe the line and its neighbours;
the chain adds what label tends to follow what.  Forward-backward gives each
line's probability of being good, and their mean, weighted by line length, is
the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import fold_of, read_columns
from tessera.llm.textbuf import hash_spans, sums, text_pieces, word_spans

# Labelled documents that the field is fitted on, drawn by a hash of the key.
TRAINING_DOCS = 4_000
ROUNDS, RATE, PENALTY = 200, 0.1, 1e-3
GOOD_FROM = 0.7

_BYTE = np.arange(256)
UPPER = (_BYTE >= 65) & (_BYTE <= 90)
LETTER = UPPER | ((_BYTE >= 97) & (_BYTE <= 122)) | (_BYTE >= 128)
DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
SPACE = np.isin(_BYTE, [32, 9, 10, 11, 12, 13])
STOP = np.isin(_BYTE, [46, 44])  # full stop and comma
OWN = ["log_length", "upper", "digits", "signs", "stops", "repeated_neighbour", "distinct_words", "word_length", "seen_before", "empty"]


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of all lines, their lengths, and where each row's lines begin.

    Lines end at line feeds; every text has one line at least, which may be empty.
    """
    feeds = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], feeds + 1]), kind="stable")
    # A feed at the end of a row opens an empty last line there, before the next row's first.
    row = np.sort(np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, feeds, side="right") - 1]), kind="stable")
    lines = np.searchsorted(row, np.arange(len(offsets)))
    ends = np.append(starts[1:], len(data))
    within = np.flatnonzero(row[1:] == row[:-1])
    ends[within] = starts[within + 1] - 1
    length = ends - starts

    def share(kind: np.ndarray) -> np.ndarray:
        running = np.concatenate([[0], np.cumsum(kind[data])])
        return (running[ends] - running[starts]) / np.maximum(length, 1)

    w_start, w_end, _ = word_spans(data, offsets)
    words = np.searchsorted(w_start, np.append(starts, len(data)))
    hashes = hash_spans(data, w_start, w_end)
    line = np.repeat(np.arange(len(starts)), np.diff(words))
    same = np.zeros(len(hashes))
    same[1:] = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    order = np.lexsort((hashes, line))
    new = np.ones(len(hashes))
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (line[1:] != line[:-1])
    n = np.maximum(np.diff(words), 1)
    text = hash_spans(data, starts, ends)
    order = np.lexsort((np.arange(len(text)), text, row))
    seen = np.zeros(len(text))
    seen[order[1:]] = (text[order[1:]] == text[order[:-1]]) & (row[order[1:]] == row[order[:-1]])
    own = np.stack([np.log1p(length), share(UPPER), share(DIGIT), share(~(LETTER | DIGIT | SPACE | STOP)), share(STOP),
                    sums(same, words) / n, sums(new, words) / n, np.minimum(length / n, 30), seen * (length > 0), length == 0], 1).astype(float)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[within + 1], after[within] = own[within], own[within + 1]
    edge = np.zeros((len(own), 2))
    edge[lines[:-1], 0] = 1
    edge[lines[1:] - 1, 1] = 1
    return np.concatenate([own, before, after, edge, np.ones((len(own), 1))], 1), length, lines


@dataclass
class LineField:
    weights: np.ndarray   # for good against bad, over the scaled features
    change: np.ndarray    # log weight of the label pairs (bad or good, then bad or good)
    mean: np.ndarray
    scale: np.ndarray

    def marginals(self, features: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of good per line, and the expected label pairs summed over all rows."""
        return forward_backward(((features - self.mean) / self.scale) @ self.weights, self.change, lines)

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        features, length, lines = line_features(data, offsets)
        good, _ = self.marginals(features, lines)
        weight = length + 1.0
        return np.clip(sums(good * weight, lines) / sums(weight, lines), 0, 1)


def forward_backward(good: np.ndarray, change: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of all chains at once, line by line; long chains stay as the short ones end."""
    size = np.diff(lines)
    order = np.argsort(-size, kind="stable")
    first, size = lines[:-1][order], size[order]
    local = np.exp(np.stack([-np.logaddexp(0, good), -np.logaddexp(0, -good)], 1))
    step = np.exp(change)
    ahead, back = np.empty_like(local), np.ones_like(local)
    active = np.searchsorted(-size, -np.arange(1, (size[0] if len(size) else 0) + 1), side="right")
    for t, n in enumerate(active):
        at = first[:n] + t
        a = local[at] if t == 0 else local[at] * (ahead[at - 1] @ step)
        ahead[at] = a / a.sum(1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(active) - 1, 0, -1):
        at = first[:active[t]] + t
        b = local[at] * back[at]
        joint = ahead[at - 1][:, :, None] * step * b[:, None, :]
        pairs += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        b = b @ step.T
        back[at - 1] = b / b.sum(1, keepdims=True)
    both = ahead * back
    return both[:, 1] / both.sum(1), pairs


def train(features: np.ndarray, lines: np.ndarray, labels: np.ndarray) -> LineField:
    """Maximum likelihood with every line labelled as its document, by Adam steps."""
    scale = features.std(0)
    scale[scale < 1e-9] = 1
    mean = np.where(np.arange(features.shape[1]) == features.shape[1] - 1, 0, features.mean(0))
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)), mean, scale)
    x = (features - mean) / scale
    truth = np.repeat(labels, np.diff(lines)).astype(float)
    stays = np.diff(lines) - 1
    seen = np.diag([stays[labels == 0].sum(), stays[labels == 1].sum()]).astype(float)
    moments = np.zeros((2, len(field.weights) + 4))
    for t in range(1, ROUNDS + 1):
        good, pairs = forward_backward(x @ field.weights, field.change, lines)
        at = np.concatenate([field.weights, field.change.ravel()])
        slope = np.concatenate([x.T @ (truth - good), (seen - pairs).ravel()]) / len(truth) - PENALTY * at
        moments = np.array([0.9, 0.99])[:, None] * moments + np.array([0.1, 0.01])[:, None] * np.stack([slope, slope**2])
        at = at + RATE * (moments[0] / (1 - 0.9**t)) / (np.sqrt(moments[1] / (1 - 0.99**t)) + 1e-8)
        field.weights, field.change = at[:-4], at[-4:].reshape(2, 2)
    return field


def fit_field(labelled: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", most: int = TRAINING_DOCS) -> LineField:
    """A field fitted on a bounded sample of documents labelled 0 or 1."""
    labelled = labelled.filter(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    n = labelled.count()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                features, _, lines = line_features(data, offsets)
                packed = [features[a:b].astype(np.float32).tobytes() for a, b in zip(lines[:-1], lines[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(packed, pa.binary())], ["label", "features"])

    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < int(1_000_000 * min(1.0, most / max(n, 1)))
    sample = (labelled.filter(drawn).select(F.col(label).cast("int").alias("label"), F.col(text).alias("text"))
              .mapInArrow(describe, "label int, features binary").limit(2 * most).toPandas())
    width = 3 * len(OWN) + 3
    if not len(sample):
        return LineField(np.zeros(width), np.zeros((2, 2)), np.zeros(width), np.ones(width))
    features = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, width).astype(float)
    lines = np.concatenate([[0], np.cumsum([len(f) // (4 * width) for f in sample["features"]])])
    return train(features, lines, sample["label"].to_numpy())


def score_quality(docs: DataFrame, field: LineField, text: str = "text", column: str = "quality_score") -> DataFrame:
    """The rows of ``docs`` with a column holding their quality from 0 to 1.

    One row per input row; a null text counts as an empty one, which is scored
    as one empty line.  Other columns stay as they are; one of the new column's
    name is replaced.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    docs = docs.drop(column)
    at = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(at)):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(data, offsets))], [*part.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, quality) of the documents with one agreed label."""
    agreed = (labels.filter("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg(F.min("quality").alias("quality"), F.max("quality").alias("most")).filter("quality = most").drop("most"))
    return docs.select("doc_id", "text").join(agreed, "doc_id")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from three of four folds of the labels."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    labels = read_columns(spark, folder, "labels", "doc_id", "quality").filter(fold_of("doc_id", 4) != 2)
    scored = score_quality(docs, fit_field(labelled_documents(docs, labels)), column="score")
    return scored.select("doc_id", (fold_of("doc_id", 4) == 2).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))

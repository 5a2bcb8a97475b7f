"""Language identification by the nearest of several centroids per language.

A text becomes a normalised TF-IDF vector of its letter trigrams, taken over
the whole text and hashed into a fixed number of places.  The sample's vectors
of each language are clustered into a few centroids; a text belongs to the
language of the centroid with the largest cosine, and is marked as rejected
when even that one is far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import fold_of, read_columns
from tessera.llm.textbuf import LOWER, text_pieces

PLACES = 4_096
CENTROIDS = 4
# Labelled texts that the centroids are fitted on, shared out evenly among the languages.
TRAINING_TEXTS = 2_400
ROWS_AT_ONCE = 1_000
# A text farther from its centroid than this share of the sample is rejected.
REJECTED_SHARE = 0.001
UNKNOWN = "und"

# Bytes that end a word here: everything in ASCII but the letters becomes one separator.
LETTERS = np.where((np.arange(256) >= 128) | ((np.arange(256) >= 97) & (np.arange(256) <= 122)), np.arange(256), 32).astype(np.uint32)


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte trigrams, a row per text; runs of separators count as one."""
    n = len(offsets) - 1
    if len(data) < 3:
        return np.zeros((n, PLACES))
    letters = LETTERS[LOWER[data]]
    row = np.repeat(np.arange(n), np.diff(offsets))
    keep = np.ones(len(letters), bool)
    keep[1:] = (letters[1:] != 32) | (letters[:-1] != 32) | (row[1:] != row[:-1])
    letters, row = letters[keep], row[keep]
    if len(letters) < 3:
        return np.zeros((n, PLACES))
    code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    place = ((code * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64)
    inside = row[:-2] == row[2:]
    return np.bincount(row[:-2][inside] * PLACES + place[inside], minlength=n * PLACES).reshape(n, PLACES)


def unit_rows(m: np.ndarray) -> np.ndarray:
    return m / np.maximum(np.sqrt((m * m).sum(1, keepdims=True)), 1e-12)


@dataclass
class Centroids:
    languages: list[str]        # of each centroid
    idf: np.ndarray
    vectors: np.ndarray         # a unit row per centroid
    least_cosine: float

    def closest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and the cosine to it, for every row."""
        cosines = unit_rows(np.log1p(counts) * self.idf) @ self.vectors.T
        best = cosines.argmax(1)
        return best, np.clip(cosines[np.arange(len(best)), best], 0, 1)


def cluster(rows: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced rows; clusters that run empty are dropped."""
    centres = rows[np.linspace(0, len(rows) - 1, min(k, len(rows))).astype(int)]
    for _ in range(rounds):
        member = (rows @ centres.T).argmax(1)
        centres = unit_rows(np.array([rows[member == c].mean(0) for c in range(len(centres)) if (member == c).any()]))
    return centres


def fit_centroids(labelled: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id",
                  texts: int = TRAINING_TEXTS, k: int = CENTROIDS) -> Centroids:
    """Centroids from a bounded sample of rows, drawn evenly over the languages by a hash of the key."""
    labelled = labelled.filter(F.col(text).rlike(r"\p{L}") & F.col(language).isNotNull())
    sizes = {r[language]: r["n"] for r in labelled.groupBy(language).agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return Centroids([UNKNOWN], np.ones(PLACES), np.zeros((1, PLACES)), 0.0)
    each = max(1, texts // len(sizes))
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, 1.2 * each / n)])
    drawn = F.pmod(F.xxhash64(F.col(key)), F.lit(1_000_000)) < share[F.col(language)] * 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                for a in range(0, end - first, ROWS_AT_ONCE):
                    o = offsets[a:a + ROWS_AT_ONCE + 1]
                    counts = trigram_counts(data[o[0]:o[-1]], o - o[0]).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first + a, len(counts)),
                                                      pa.array([c.tobytes() for c in counts], pa.binary())], ["language", "counts"])

    sample = (labelled.filter(drawn).select(F.col(language).alias("language"), F.col(text).alias("text"))
              .mapInArrow(count, "language string, counts binary").limit(2 * texts).toPandas())
    counts = np.frombuffer(b"".join(sample["counts"]), np.float32).reshape(-1, PLACES)
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 0.1
    rows = unit_rows(np.log1p(counts) * idf)
    names, vectors = [], []
    for name in sorted(set(sample["language"])):
        found = cluster(rows[(sample["language"] == name).to_numpy()], k)
        names += [name] * len(found)
        vectors.append(found)
    fitted = Centroids(names, idf, np.concatenate(vectors), 0.0)
    fitted.least_cosine = float(np.quantile(fitted.closest(counts)[1], REJECTED_SHARE))
    return fitted


def identify(docs: DataFrame, model: Centroids, text: str = "text", key: str = "doc_id", reject: bool = True) -> DataFrame:
    """Per row: key, lang_pred, score (cosine to the nearest centroid) and rejected.

    One row per input row.  A text that is null or has no letter gets ``und``
    and score 0; so do texts too far from every centroid if ``reject`` is set,
    else they keep the nearest language and are only marked in ``rejected``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        names = np.array([*centroids.languages, UNKNOWN], object)
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                for a in range(0, end - first, ROWS_AT_ONCE):
                    o = offsets[a:a + ROWS_AT_ONCE + 1]
                    part = data[o[0]:o[-1]]
                    best, cosine = centroids.closest(trigram_counts(part, o - o[0]))
                    plain = np.concatenate([[0], np.cumsum((LOWER[part] >= 97) & (LOWER[part] <= 122))])[o - o[0]]
                    none = np.diff(plain) == 0
                    for i in np.flatnonzero(none):
                        none[i] = not any(c.isalpha() for c in part[o[i] - o[0]:o[i + 1] - o[0]].tobytes().decode("utf-8", "replace"))
                    far = cosine < centroids.least_cosine
                    best[none | far & reject] = len(names) - 1
                    cosine[none] = 0
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first + a, len(best)), pa.array(names[best], pa.string()), pa.array(cosine), pa.array(far | none)],
                        ["key", "lang_pred", "score", "rejected"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed("key", key))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from two of three folds of the labelled ones."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text", "lang")
    model = fit_centroids(docs.filter(fold_of("doc_id", 3) != 1))
    found = identify(docs.select("doc_id", "text"), model, reject=False)
    return found.select("doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")

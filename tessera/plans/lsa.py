"""Latent semantic analysis model: build, publish, load, and score with it.

A model is four tables written side by side into one folder:

* ``vocabulary``      (term_id, term, df, idf)
* ``term_factors``    (term_id, term, vec)   rows of V
* ``doc_factors``     (doc key, vec)         rows of U
* ``singular_values`` (concept, sigma)

Building reads the TF-IDF cells of a corpus, factorizes them with the
distributed truncated SVD, and writes the tables.  Publishing a model writes a
new versioned folder and then commits it, so readers see either the old or the
new model, never a mix.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.svd import truncated_svd
from tessera.plans.commits import CommitLog
from tessera.plans.corpus import CodeCorpus
from tessera.session import materialize, scratch_path
from tessera.sources.tables import table_path

DEFAULT_K = 100


@dataclass
class LsaModel:
    path: str
    doc: str
    vocabulary: DataFrame
    term_factors: DataFrame
    doc_factors: DataFrame
    singular_values: DataFrame
    sigma: np.ndarray
    cells: DataFrame | None = None      # (doc key, term_id, weight) it was built from, in the session that built it

    @property
    def k(self) -> int:
        return len(self.sigma)


def build_model(corpus_cells: DataFrame, vocab: DataFrame, path: str, doc: str = "file_id",
                k: int = DEFAULT_K) -> LsaModel:
    """Factorize cells (doc, term, weight) over ``vocab`` and write the model to ``path``."""
    spark = corpus_cells.sparkSession
    vocab.write.mode("error").parquet(f"{path}/vocabulary")
    vocab = spark.read.parquet(f"{path}/vocabulary").select("term", "term_id")
    # The cells are written once with their term ids, so the emptiness check
    # and the factorization read that table instead of tokenizing again.
    ided = materialize(corpus_cells.join(vocab, "term")
                       .select(doc, "term_id", "weight"), "lsa-cells")
    if ided.isEmpty():
        # No document has an in-vocabulary term: an empty model.
        sigma = []
        spark.createDataFrame([], "term_id bigint, term string, vec array<double>") \
            .write.mode("error").parquet(f"{path}/term_factors")
        key_type = dict(corpus_cells.dtypes)[doc]
        spark.createDataFrame([], f"{doc} {key_type}, vec array<double>") \
            .write.mode("error").parquet(f"{path}/doc_factors")
    else:
        res = truncated_svd(ided, k, row=doc, col="term_id", w="weight")
        sigma = res.sigma
        (res.col_factors.join(vocab, "term_id")
         .select("term_id", "term", "vec").write.mode("error").parquet(f"{path}/term_factors"))
        res.row_factors.select(doc, "vec").write.mode("error").parquet(f"{path}/doc_factors")
    sv = spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(sigma)], "concept int, sigma double")
    sv.coalesce(1).write.mode("error").parquet(f"{path}/singular_values")
    return replace(load_model(spark, path, doc), cells=ided)


def load_model(spark: SparkSession, path: str, doc: str = "file_id") -> LsaModel:
    sv = spark.read.parquet(f"{path}/singular_values")
    sigma = np.array([r["sigma"] for r in sv.orderBy("concept").collect()])
    return LsaModel(path, doc, spark.read.parquet(f"{path}/vocabulary"),
                    spark.read.parquet(f"{path}/term_factors"), spark.read.parquet(f"{path}/doc_factors"),
                    sv, sigma)


def publish(spark: SparkSession, cells: DataFrame, vocab: DataFrame, root: str, doc: str = "file_id",
            k: int = DEFAULT_K) -> LsaModel:
    """Build a new model version under ``root`` and then commit it.

    Readers see the old or the new model, never a half-written one.
    """
    log = CommitLog(spark, root)
    number, _ = log.last()
    version = f"v-{uuid.uuid4().hex[:12]}"
    model = build_model(cells, vocab, f"{root}/{version}", doc, k)
    log.add(number, {"version": version, "doc": doc})
    return model


def load_current(spark: SparkSession, root: str) -> LsaModel:
    """The model that was published last under ``root``."""
    _, info = CommitLog(spark, root).last()
    if not info:
        raise FileNotFoundError(f"no model was published under {root}")
    return load_model(spark, f"{root}/{info['version']}", info["doc"])


_MODELS: dict[tuple, LsaModel] = {}


def _table_stamp(spark: SparkSession, folder: str, names: list[str]) -> tuple:
    """Changes when one of the tables does: time and size of its file or folder."""
    stamp = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        stamp.append((name, files.getFileStatus(path).getModificationTime(), files.getContentSummary(path).getLength()))
    return tuple(stamp)


def code_model(spark: SparkSession, folder: str, corpus: CodeCorpus, key: str, k: int = DEFAULT_K) -> LsaModel:
    """The model of a corpus, built once per session and table version, then reused."""
    cache_key = (spark.sparkContext.applicationId, folder, key, k,
                 _table_stamp(spark, folder, ["source_files", "reserved_words"]))
    model = _MODELS.get(cache_key)
    if model is None:
        corpus = corpus.counted_once()
        model = build_model(corpus.cells, corpus.vocab, scratch_path(spark, f"lsa-{key}"), corpus.doc, k)
        _MODELS[cache_key] = model
    return model


def scaled_doc_vectors(model: LsaModel) -> DataFrame:
    """(doc, vec): rows of U S."""
    s = F.array(*[F.lit(float(x)) for x in model.sigma])
    return model.doc_factors.select(model.doc, F.zip_with("vec", s, lambda a, b: a * b).alias("vec"))


def scaled_term_vectors(model: LsaModel) -> DataFrame:
    """(term_id, term, vec): rows of V S."""
    s = F.array(*[F.lit(float(x)) for x in model.sigma])
    return model.term_factors.select("term_id", "term", F.zip_with("vec", s, lambda a, b: a * b).alias("vec"))

"""The code corpus as the weighting and factorization jobs see it.

``CodeCorpus`` bundles the lazily defined DataFrames every term job starts
from: distinct documents, their term occurrences, term frequencies,
document totals, document frequencies, the in-band vocabulary and the
normalized TF-IDF cells.  Nothing is computed until a job asks for it, and
Catalyst shares the common sub-plans inside one query.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import terms as TM
from tessera.operators import weights as W
from tessera.session import materialize
from tessera.sources import tables

DF_LO = 10
DF_HI = 50


@dataclass
class CodeCorpus:
    """Term statistics over documents ``(doc, text)`` with a reserved-word list."""

    docs: DataFrame
    reserved: DataFrame
    doc: str = "file_id"
    lo: int = DF_LO
    hi: int = DF_HI
    counted: DataFrame | None = None

    def counted_once(self) -> CodeCorpus:
        """The same corpus with its term frequencies written to the shared folder.

        For jobs that need them more than once: the texts are then cut into terms once.
        """
        return replace(self, counted=materialize(self.tf, "term-frequencies"))

    @cached_property
    def terms(self) -> DataFrame:
        return TM.code_terms(self.docs, self.reserved, doc=self.doc)

    @cached_property
    def tf(self) -> DataFrame:
        return TM.term_freq(self.terms, doc=self.doc) if self.counted is None else self.counted

    @cached_property
    def totals(self) -> DataFrame:
        return TM.doc_totals(self.docs, self.tf, doc=self.doc)

    @cached_property
    def df(self) -> DataFrame:
        return TM.doc_freq(self.tf)

    @cached_property
    def n_docs(self) -> int:
        return TM.document_count(self.docs)

    @cached_property
    def idf(self) -> DataFrame:
        return TM.with_idf(self.df, self.n_docs)

    @cached_property
    def band(self) -> DataFrame:
        return self.idf.filter(F.col("df").between(self.lo, self.hi))

    @cached_property
    def vocab(self) -> DataFrame:
        return W.vocabulary(self.band)

    @cached_property
    def cells(self) -> DataFrame:
        totals = self.tf.groupBy(self.doc).agg(F.sum("tf").alias("n_terms"))
        return W.tfidf_norm(self.tf, totals, self.band, doc=self.doc)


def code_corpus(spark: SparkSession, folder: str, lo: int = DF_LO, hi: int = DF_HI) -> CodeCorpus:
    """Distinct source files with the full reserved-word list."""
    docs = tables.source_files(spark, folder, ["file_id", "text"])
    return CodeCorpus(docs, tables.reserved_words(spark, folder), lo=lo, hi=hi)

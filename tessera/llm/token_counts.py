"""Token counts of whole texts with a two-tier lookup on the map side.

A compact table with the token counts of frequent chunks (a word with its
leading space, mostly) is broadcast; each task encodes the chunks that the
table lacks once and keeps them.  Nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.encoding import BatchEncoder, chunk_spans
from tessera.llm.textbuf import hash_spans, text_pieces
from tessera.llm.tables import read_columns, tokenizer_file

# The table of frequent chunks is drawn from this many documents and holds at
# most so many chunks (12 bytes each).  It only saves work: counts are the same
# whatever it holds.
TABLE_SAMPLE_DOCS = 4_000
TABLE_CHUNKS = 200_000


def frequent_chunks(docs: DataFrame, tokenizer: str, text: str = "text",
                    sample_docs: int = TABLE_SAMPLE_DOCS, most: int = TABLE_CHUNKS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and token counts of chunks that come up more than once in a bounded sample."""

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer, keep_ids=False)
        for batch in batches:
            for _, _, data, offsets in text_pieces(batch.column(0)):
                encoder.count(data, offsets)
                starts, ends, _ = chunk_spans(data, offsets)
                keys, n = np.unique(hash_spans(data, starts, ends), return_counts=True)
                at = encoder.own.find(keys)[0]
                if len(keys):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys.view(np.int64)), pa.array(encoder.own.lengths[at]), pa.array(n)], ["key", "tokens", "n"])

    found = (docs.select(F.col(text).alias("text")).limit(sample_docs)
             .mapInArrow(tally, "key long, tokens int, n long")
             .groupBy("key").agg(F.max("tokens").alias("tokens"), F.sum("n").alias("n"))
             .filter("n > 1").orderBy(F.desc("n"), "key").limit(most).toPandas())
    return found["key"].to_numpy(np.int64).view(np.uint64), found["tokens"].to_numpy(np.int32)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_bytes (UTF-8), n_tokens, over_limit (more than ``limit`` tokens).

    One row per input row, repeated keys included.  A null text counts as an
    empty one: no bytes, no tokens.  Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent_chunks(docs, tokenizer, text))
    kind = docs.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchEncoder(tokenizer, keep_ids=False, shared=shared.value)
        for batch in batches:
            for first, end, data, offsets in text_pieces(batch.column(1)):
                tokens = encoder.count(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(offsets)), pa.array(tokens),
                     pc.greater(pa.array(tokens), limit)], ["key", "n_bytes", "n_tokens", "over_limit"])

    return (docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
            .mapInArrow(run, f"key {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("key", key))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, marking those above 1024."""
    return count_tokens(read_columns(spark, folder, "documents", "doc_id", "text"),
                        tokenizer_file("byte_bpe_50k.json"), limit=1024)

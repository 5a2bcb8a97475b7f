"""The stages from raw documents to packed sequences, each on what the one before keeps."""

import re

import pytest
from tessera.llm import near_duplicates

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"


def test_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 5, 6, 7), (2, "a b c d e f", 5, 6, 7)], "doc_id long, text string, staying int, staying_rows int, own int")
    assert [tuple(r) for r in near_duplicates.keep_one_of_each(docs).collect()] == [(1, "a b c d e f", 5, 6, 7)]

"""Wiki and archive jobs against Python's XML parser and zip reader."""

import io
import re
import xml.etree.ElementTree as ET
import zipfile

import pytest
from pyspark.sql import functions as F

from oracle import duck
from tessera.jobs import files, terms


@pytest.fixture(scope="module")
def pages(sf001):
    """page_id -> (title, ns, redirect, text) of every page that is well-formed."""
    found = {}
    for key, xml in duck(sf001).execute("SELECT page_id, xml FROM wiki_pages").fetchall():
        try:
            page = ET.fromstring(xml)
        except ET.ParseError:
            continue
        redirect = page.find("redirect")
        found[key] = (page.findtext("title"), int(page.findtext("ns")), None if redirect is None else redirect.get("title"), page.findtext("revision/text") or "")
    return found


@pytest.fixture(scope="module")
def articles(pages):
    return {k: (t, text) for k, (t, ns, redirect, text) in pages.items()
            if ns == 0 and redirect is None and text.strip(" \t\n\r\f\v") and not t.endswith("(disambiguation)")}


def test_samples_and_quantiles(spark, sf001):
    ids = {i for (i,) in duck(sf001).execute("SELECT file_id FROM source_files").fetchall()}
    drawn = [r["file_id"] for r in files.sample_files(spark, sf001).collect()]
    assert len(drawn) == len(set(drawn)) and set(drawn) < ids
    assert drawn == [r["file_id"] for r in files.sample_files(spark, sf001).collect()]
    totals = terms.doc_totals(spark, sf001).join(spark.read.parquet(f"{sf001}/source_files.parquet").select("file_id", "repo_id").distinct(), "file_id")
    sizes = {r["repo_id"]: sorted(r["n"]) for r in totals.groupBy("repo_id").agg(F.collect_list("n_terms").alias("n")).collect()}
    for r in terms.file_length_quantiles(spark, sf001).collect():
        n = sizes[r["repo_id"]]
        for value, share in zip(list(r)[-3:], (0.5, 0.9, 0.99)):
            place = share * len(n)
            assert n[max(0, int(place - 0.02 * len(n)) - 2)] <= value <= n[min(len(n) - 1, int(place + 0.02 * len(n)) + 1)]

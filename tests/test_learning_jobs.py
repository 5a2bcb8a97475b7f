"""Learning and profile jobs: quality on the given tables, and small made-up ones."""

import json

import numpy as np

from oracle import assert_same, duck
from tessera.jobs import builds, dedup
from tessera.jobs.sql_blocks import CLEAN_CTE, FILES_CTE, TERMS_CTE, with_ctes


def test_properties_of_events(spark, tmp_path):
    texts = ['{"a":1,"a":2}', '{ "x" : 1e3, "X": 10.0, "é\\n": "t \\u00e9" }', '{"n": {"b": [1, null, true], "c": {}}}', "[1]", "7", "{bad", None, "", '{"a": NaN}', "{}"]
    spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "event_id long, props string").write.parquet(f"{tmp_path}/events.parquet")
    got = sorted(map(tuple, dedup.event_props_pairs(spark, str(tmp_path)).collect()))
    assert got == [(0, "a", "2"), (0, "a", "2"), (1, "X", "10.0"), (1, "x", "1e3"), (1, "é\n", '"t é"'), (2, "n", '{"b":[1,null,true],"c":{}}')]


def test_all_properties_of_the_table(spark, sf001):
    want = []
    for event, props in duck(sf001).execute("SELECT event_id, props FROM events").fetchall():
        try:
            found = json.loads(props or "null")
        except ValueError:
            continue
        want += [(event, k, v) for k, v in found.items()] if isinstance(found, dict) else []
    got = [(r["event_id"], r["key"], json.loads(r["value"])) for r in dedup.event_props_pairs(spark, sf001).collect()]
    assert sorted(map(str, got)) == sorted(map(str, want))


CURRENT_FILES = """
files AS (
  SELECT * FROM (SELECT DISTINCT * FROM source_files WHERE text IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY committed_at DESC, ingested_at DESC, file_id DESC) = 1
)"""


def test_terms_of_repositories(spark, sf001):
    scores = with_ctes(CURRENT_FILES, CLEAN_CTE, TERMS_CTE, body="""
        SELECT repo_id, score FROM (SELECT repo_id, term, sum(weight) AS score FROM cells JOIN files USING (file_id) GROUP BY repo_id, term)
        QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY score DESC, term) <= 20""")
    assert_same(builds.repo_term_profile(spark, sf001).select("repo_id", "score"), sf001, scores)


PROFILES = """
profile AS (SELECT repo_id, term, sum(weight) AS w FROM cells JOIN files USING (file_id) GROUP BY repo_id, term),
lengths AS (SELECT repo_id, sqrt(sum(w * w)) AS n FROM profile GROUP BY repo_id),
links AS (SELECT DISTINCT src_repo_id AS s, dst_repo_id AS d FROM code_links WHERE src_repo_id <> dst_repo_id),
dots AS (SELECT s, d, sum(x.w * y.w) AS dot FROM links JOIN profile x ON x.repo_id = s JOIN profile y ON y.repo_id = d AND y.term = x.term GROUP BY s, d)"""


def test_likeness_of_linked_repositories(spark, sf001):
    assert_same(builds.repo_similarity_links(spark, sf001), sf001, with_ctes(FILES_CTE, CLEAN_CTE, TERMS_CTE, PROFILES, body="""
        SELECT s, d, CASE WHEN a.n > 0 AND b.n > 0 THEN coalesce(dot, 0) / (a.n * b.n) END
        FROM links LEFT JOIN dots USING (s, d) LEFT JOIN lengths a ON a.repo_id = s LEFT JOIN lengths b ON b.repo_id = d"""))

"""Related repositories and articles against NumPy, imports on made-up files."""

import datetime as dt

import numpy as np

from oracle import duck
from tessera.jobs import related
from tessera.jobs.sql_blocks import CLEAN_CTE, TERMS_CTE, with_ctes


REPOSITORY_CELLS = with_ctes("""
files AS (
  SELECT * FROM (SELECT DISTINCT * FROM source_files WHERE text IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY repo_id, path ORDER BY committed_at DESC, ingested_at DESC, file_id DESC) = 1
)""", CLEAN_CTE, TERMS_CTE, """
counts AS (SELECT repo_id, term, sum(tf) AS n FROM tf JOIN files USING (file_id) GROUP BY repo_id, term),
spread AS (SELECT term, count(*) AS repos FROM counts GROUP BY term HAVING count(*) BETWEEN 10 AND 50),
lengths AS (SELECT repo_id, sum(n) AS total FROM counts GROUP BY repo_id)""", body="""
SELECT repo_id, term, n * ln((SELECT count(DISTINCT repo_id) FROM files) / repos) / total FROM counts JOIN spread USING (term) JOIN lengths USING (repo_id)""")


def test_similar_repositories(spark, sf001):
    cells = duck(sf001).execute(REPOSITORY_CELLS).fetchall()
    repos, terms = sorted({c[0] for c in cells}), sorted({c[1] for c in cells})
    a = np.zeros((len(repos), len(terms)))
    for repo, term, weight in cells:
        a[repos.index(repo), terms.index(term)] = weight
    held = np.linalg.norm(a, axis=1) > 0  # with 100 concepts or fewer, nothing is cut
    assert min(a.shape) <= 100
    names, x = np.array(repos)[held], a[held] / np.linalg.norm(a[held], axis=1)[:, None]
    got = {}
    for r in related.similar_repositories(spark, sf001).collect():
        got.setdefault(r["repo_id"], []).append((r["rank"], r["other_id"], r["score"]))
    assert sorted(got) == names.tolist()
    for repo, rows in got.items():
        scores = x @ x[names.tolist().index(repo)]
        assert np.abs(np.array([s for *_, s in sorted(rows)]) - np.sort(scores)[::-1][:10]).max() < 1e-6
        assert all(abs(scores[names.tolist().index(o)] - s) < 1e-6 for _, o, s in rows)


def test_related_articles(spark, sf001):
    titles = {}
    got = {}
    for r in related.wiki_related_articles(spark, sf001).collect():
        got.setdefault(r["page_id"], []).append((r["rank"], r["other_id"], r["score"]))
        titles[r["other_id"]] = r["other_title"]
    assert got and all(rows and abs(sorted(rows)[0][2] - 1) < 1e-6 for rows in got.values())
    xml = dict(duck(sf001).execute("SELECT page_id, xml FROM wiki_pages").fetchall())
    assert all(f"<title>{t}" in xml[p] for p, t in titles.items() if "&" not in xml[p])


def test_imported_packages(spark, tmp_path):
    old, new = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    code = 'import a.b.C;\r\n  import a.b.*; \nimport static a.b.C.d;\nimport X;\nimport /* no */ é.ü.Z ;\n// import no.No;\nimportant a.b;\nimport a b.C;\nimport static q.R;'
    rows = [(1, 1, "A.java", code, old), (2, 1, "B.java", "import a.b.D;", new), (3, 2, "A.java", "import a.b.D;\nimport é.ü.Y;", old),
            (4, 2, "A.JAVA", "import not.This;", old), (5, 1, "B.java", "import old.Version;", old), (6, 3, "n.java", None, old)]
    spark.createDataFrame([(*r, r[4]) for r in rows], "file_id long, repo_id long, path string, text string, committed_at timestamp, ingested_at timestamp") \
        .write.parquet(f"{tmp_path}/source_files.parquet")
    assert sorted(map(tuple, related.imported_packages(spark, str(tmp_path)).collect())) == [("a.b", 3, 2), ("é.ü", 2, 2)]

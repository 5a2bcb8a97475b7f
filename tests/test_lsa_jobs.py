"""Latent semantic analysis jobs against a dense NumPy decomposition of the same TF-IDF matrix."""

import numpy as np
import pytest

from oracle import duck
from tessera.jobs import lsa, terms
from tessera.jobs.sql_blocks import CLEAN_CTE, TERMS_CTE, with_ctes
from tessera.plans.corpus import CodeCorpus

TOL = 1e-6


@pytest.fixture(scope="module")
def dense(sf001):
    cells = duck(sf001).execute(terms.TFIDF_NORM_SQL).fetchall()
    docs = sorted({c[0] for c in cells})
    vocab = sorted({c[1] for c in cells})
    di = {d: i for i, d in enumerate(docs)}
    ti = {t: j for j, t in enumerate(vocab)}
    a = np.zeros((len(docs), len(vocab)))
    for file_id, term, _, weight in cells:
        a[di[file_id], ti[term]] = weight
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    k = min(100, int((s > 1e-9 * s[0]).sum()))
    u, s, v = u[:, :k], s[:k], vt[:k].T
    # Sign of each concept: its V entry of largest magnitude is positive.
    big = np.abs(v).argmax(axis=0)
    flip = np.sign(v[big, np.arange(k)])
    return np.array(docs), np.array(vocab), u * flip, s, v * flip


def _same_ranking(got, want):
    """Ranked (id, value) lists agree: values within tolerance, ids equal unless tied."""
    assert len(got) == len(want)
    vals = [w[1] for w in want]
    for i, ((gid, gval), (wid, wval)) in enumerate(zip(got, want)):
        assert abs(gval - wval) <= TOL * max(abs(wval), 1.0)
        tied = any(abs(vals[j] - wval) <= TOL * max(abs(wval), 1.0) for j in (i - 1, i + 1) if 0 <= j < len(vals))
        if not tied:
            assert gid == wid


def test_singular_values(spark, sf001, dense):
    s = dense[3]
    got = np.array([r.sigma for r in lsa.lsa_svd(spark, sf001).orderBy("concept").collect()])
    assert len(got) == len(s)
    assert np.max(np.abs(got - s) / s) <= TOL


def test_concept_terms(spark, sf001, dense):
    _, vocab, _, s, v = dense
    got = {}
    for r in lsa.concept_terms(spark, sf001).collect():
        got.setdefault(r.concept, []).append((r.rank, r.term, r.weight))
    unique = [c for c in range(len(s))
              if all(abs(s[c] - s[o]) > TOL * s[c] for o in (c - 1, c + 1) if 0 <= o < len(s))]
    assert unique
    for c in unique:
        order = np.lexsort((vocab, -v[:, c]))[:10]
        want = [(vocab[j], v[j, c]) for j in order]
        rows = sorted(got[c + 1])
        assert [r[0] for r in rows] == list(range(1, len(want) + 1))
        _same_ranking([(t, w) for _, t, w in rows], want)


def test_doc_doc_topk(spark, sf001, dense):
    docs, _, u, s, _ = dense
    x = u * s
    keep = np.linalg.norm(x, axis=1) > 0
    docs, x = docs[keep], x[keep]
    x = x / np.linalg.norm(x, axis=1)[:, None]
    cos = x @ x.T
    got = {}
    for r in lsa.doc_doc_topk(spark, sf001).collect():
        got.setdefault(r.file_id, []).append((r.rank, r.other_id, r.score))
    assert set(got) == set(docs.tolist())
    for i, d in enumerate(docs):
        order = np.lexsort((docs, -cos[i]))[:10]
        rows = sorted(got[d])
        assert [r[0] for r in rows] == list(range(1, len(order) + 1))
        _same_ranking([(o, sc) for _, o, sc in rows], [(docs[j], cos[i, j]) for j in order])


def test_number_of_concepts(spark, sf001, dense):
    docs, _, u, s, _ = dense
    con = duck(sf001)
    repo = dict(con.execute("SELECT DISTINCT file_id, repo_id FROM source_files").fetchall())
    whole = sum(w * w for (w,) in con.execute(f"SELECT weight FROM ({terms.TFIDF_NORM_SQL})").fetchall())
    repos = np.array([repo[d] for d in docs])
    got = {r["k"]: r for r in lsa.concept_count_choice(spark, sf001).collect()}
    assert sorted(got) == [10, 25, 50, 100]
    for k, row in got.items():
        x = (u * s)[:, :k]
        keep = np.linalg.norm(x, axis=1) > 0
        x = x[keep] / np.linalg.norm(x[keep], axis=1)[:, None]
        cos = x @ x.T
        np.fill_diagonal(cos, -2)
        order = np.lexsort((np.broadcast_to(docs[keep], cos.shape), -cos), axis=1)[:, :10]
        assert abs(row["kept"] - (s[:k] ** 2).sum() / whole) < 1e-6
        assert abs(row["same_repo"] - (repos[keep][order] == repos[keep][:, None]).mean()) < 0.01


def ranked(table, query, answer):
    got = {}
    for r in table.collect():
        got.setdefault(r[query], []).append((r["rank"], r[answer], r["score"]))
    return {q: sorted(rows) for q, rows in got.items()}


def assert_best(rows, names, scores, n):
    """The rows are the n highest scores, each with its own name; equal scores may swap."""
    best = np.sort(scores)[::-1][:n]
    place = {name: i for i, name in enumerate(names.tolist())}
    assert [r[0] for r in rows] == list(range(1, len(best) + 1)) and len({r[1] for r in rows}) == len(rows)
    assert np.abs(np.array([r[2] for r in rows]) - best).max() <= TOL * max(1, np.abs(best).max())
    assert np.abs(np.array([scores[place[r[1]]] for r in rows]) - best).max() <= TOL * max(1, np.abs(best).max())


@pytest.fixture(scope="module")
def unit_docs(dense):
    docs, _, u, s, _ = dense
    lengths = np.linalg.norm(u * s, axis=1)
    return docs[lengths > 0], (u * s)[lengths > 0] / lengths[lengths > 0, None]


def test_unit_rows_of_files(spark, sf001, unit_docs):
    docs, x = unit_docs
    got = {r["file_id"]: r["vec"] for r in lsa.doc_factor_rows(spark, sf001).collect()}
    assert sorted(got) == docs.tolist()
    rows = np.array([got[d] for d in docs.tolist()])
    assert np.abs(rows @ rows.T - x @ x.T).max() < 1e-5


def test_terms_near_terms_and_files_near_terms(spark, sf001, dense, unit_docs):
    _, vocab, _, s, v = dense
    vs = v * s / np.linalg.norm(v * s, axis=1)[:, None]
    docs, x = unit_docs
    near, files = ranked(lsa.term_term_topk(spark, sf001), "term", "other_term"), ranked(lsa.term_doc_topk(spark, sf001), "term", "file_id")
    assert sorted(near) == sorted(files) == vocab.tolist()
    for i, term in enumerate(vocab.tolist()):
        assert_best(near[term], vocab, vs @ vs[i], 20)
        assert_best(files[term], docs, x @ v[i], 10)


def arriving_cells(folder):
    """(doc_id, term, weight) of the arriving documents' known terms."""
    files = "files AS (SELECT doc_id AS file_id, coalesce(text, '') AS text FROM arrivals QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY arrived_at) = 1)"
    con = duck(folder)
    idf = {r[1]: r[3] for r in con.execute(terms.VOCABULARY_SQL).fetchall()}
    tf = con.execute(with_ctes(files, CLEAN_CTE, TERMS_CTE, body="SELECT file_id, term, tf, sum(tf) OVER (PARTITION BY file_id) FROM tf")).fetchall()
    return idf, [(d, t, n * idf[t] / float(total)) for d, t, n, total in tf if t in idf], [d for (d,) in con.execute("SELECT DISTINCT doc_id FROM arrivals").fetchall()]


def test_term_sets_and_their_unknown_terms(spark, sf001, dense, unit_docs, tmp_path, monkeypatch):
    _, vocab, _, _, v = dense
    docs, x = unit_docs
    idf = arriving_cells(sf001)[0]
    a, b = vocab[3], vocab[50]
    asked = [(1, f"{a},{b},{a}"), (2, f"{a},nowhere"), (3, None), (4, ""), (5, b)]
    spark.createDataFrame(asked, "query_id long, terms string").write.parquet(f"{tmp_path}/term_queries.parquet")
    built = lsa.model(spark, sf001)
    monkeypatch.setattr(lsa, "model", lambda *_: built)
    got = ranked(lsa.terms_doc_topk(spark, str(tmp_path)), "query_id", "file_id")
    assert sorted(got) == [1, 5]
    assert_best(got[1], docs, x @ (idf[a] * v[3] + idf[b] * v[50]), 10)
    assert_best(got[5], docs, x @ (idf[b] * v[50]), 10)
    unknown = {r["query_id"]: r["unknown_terms"] for r in lsa.unknown_query_terms(spark, str(tmp_path)).collect()}
    assert unknown == {2: ["nowhere"], 3: [], 4: []}


def test_concept_files_and_report(spark, sf001, dense):
    docs, _, u, s, _ = dense
    files, words = {}, {}
    for r in lsa.concept_docs(spark, sf001).collect():
        files.setdefault(r["concept"], []).append((r["rank"], r["file_id"], r["weight"]))
    for r in lsa.concept_terms(spark, sf001).collect():
        words.setdefault(r["concept"], []).append((r["rank"], r["term"]))
    apart = [c for c in range(len(s)) if all(abs(s[c] - s[o]) > 1e-4 * s[c] for o in (c - 1, c + 1) if 0 <= o < len(s))]
    assert apart
    for c in apart:
        assert np.abs(np.array([w for *_, w in sorted(files[c + 1])]) - np.sort(u[:, c])[::-1][:10]).max() < 1e-4
    report = {r["concept"]: (r["terms"], r["files"]) for r in lsa.concept_report(spark, sf001).collect()}
    assert report == {c: (", ".join(t for _, t in sorted(words[c])), ", ".join(str(d) for _, d, _ in sorted(files[c]))) for c in files}


def test_approximate_neighbours_find_most_of_the_exact_ones(spark, sf001, unit_docs):
    docs, x = unit_docs
    place = {d: i for i, d in enumerate(docs.tolist())}
    cosine, found = x @ x.T, 0
    got = ranked(lsa.approx_doc_doc_topk(spark, sf001), "file_id", "other_id")
    for d, rows in got.items():
        real = cosine[place[d]]
        assert all(abs(real[place[o]] - score) < 1e-5 for _, o, score in rows)
        found += sum(score >= np.sort(real)[-10] - 1e-5 for *_, score in rows)
    assert len(got) == len(docs) and found >= 0.9 * 10 * len(docs)


def test_concepts_by_month(spark, sf001, dense):
    docs, _, u, s, _ = dense
    con = duck(sf001)
    month = dict(con.execute("SELECT DISTINCT file_id, CAST(date_trunc('month', committed_at) AS DATE) FROM source_files").fetchall())
    mass = dict(con.execute(f"SELECT file_id, sum(weight * weight) FROM ({terms.TFIDF_NORM_SQL}) GROUP BY file_id").fetchall())
    months = np.array([month[d] for d in docs.tolist()])
    apart = {c + 1 for c in range(10) if all(abs(s[c] - s[o]) > 1e-3 * s[c] for o in (c - 1, c + 1) if 0 <= o < len(s))}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")  # months are those of UTC
    try:
        rows = lsa.monthly_concept_trend(spark, sf001).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(rows) == 10 * len(set(months.tolist()))
    for r in rows:
        here = months == r["month"]
        assert r["docs"] == here.sum()
        if r["concept"] in apart:
            want = ((u * s)[here, r["concept"] - 1] ** 2).sum() / sum(mass[d] for d in docs[here].tolist())
            assert abs(r["share"] - want) < 1e-4 * want + 1e-6


def test_jobs_on_a_built_model_do_not_cut_the_files_into_terms_again(spark, sf001, monkeypatch):
    lsa.model(spark, sf001)

    def again(self):
        raise AssertionError("term frequencies are counted again")

    monkeypatch.setattr(CodeCorpus, "counted_once", again)
    assert lsa.monthly_concept_trend(spark, sf001).count() > 0
    assert lsa.concept_count_choice(spark, sf001).count() > 0

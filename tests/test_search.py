"""Keyword searches against a scan of small made-up files."""

import math
import random
from collections import Counter

from tessera.plans.corpus import CodeCorpus
from tessera.plans.search import open_index, publish_index, search


def test_search_equals_a_scan(spark, tmp_path):
    rng = random.Random(6)
    words = [f"w{chr(97 + i)}" for i in range(12)]
    files = {i: rng.choices(words, weights=[1 / (j + 1) for j in range(12)], k=rng.randint(1, 25)) for i in range(200)}
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in files.items()] + [(500, ""), (501, None)], "file_id long, text string")
    publish_index(CodeCorpus(table.fillna(""), spark.createDataFrame([], "word string")), str(tmp_path))
    asked = ["wa", "wa,wb", "wb,wa,wb", "wl,wa,wc", "wa,no", "wa, wb", "WA", "wa,", "", None] + [",".join(rng.sample(words, 3)) for _ in range(20)]
    got = {}
    for r in search(open_index(spark, str(tmp_path)), spark.createDataFrame(list(enumerate(asked)), "qid long, terms string"), n=7).collect():
        got.setdefault(r["qid"], []).append((r["rank"], r["doc"], round(r["score"], 9)))
    df = Counter(t for w in files.values() for t in set(w))
    for q, terms in enumerate(asked):
        wanted = set((terms or "no").split(","))
        held = [(-sum(w.count(t) * math.log(202 / df[t]) for t in wanted) / len(w), i) for i, w in files.items() if wanted <= set(w)]
        assert sorted(got.get(q, [])) == [(r + 1, i, round(-s, 9)) for r, (s, i) in enumerate(sorted(held)[:7])], terms

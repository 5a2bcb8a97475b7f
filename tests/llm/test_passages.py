"""Removal of repeated passages against a plain Python version on small made-up tables."""

import hashlib
import math
import random
import re

import pytest

from tessera.llm import passages


def plain_removal(docs, window):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in docs]
    keys = [math.inf if k is None else k for k, _ in docs]
    least = {}
    for k, w in zip(keys, words):
        for i in range(len(w) - window + 1):
            at = tuple(w[i:i + window])
            least[at] = min(least.get(at, math.inf), k)
    rows = []
    for (key, _), k, w in zip(docs, keys, words):
        gone = {j for i in range(len(w) - window + 1) if least[tuple(w[i:i + window])] < k for j in range(i, i + window)}
        kept = " ".join(x for j, x in enumerate(w) if j not in gone)
        rows.append((key, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return rows


def made_up_documents(seed):
    rng = random.Random(seed)
    shared = [[rng.choice("abcdefgh") + str(rng.randint(0, 9)) for _ in range(rng.choice([12, 13, 14, 40, 120]))] for _ in range(12)]
    texts = []
    for _ in range(250):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += rng.choice(shared)[rng.choice([0, 0, 3]):] if rng.random() < 0.6 else [f"é{rng.randint(0, 99)}" for _ in range(rng.randint(1, 30))]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
    texts += texts[:40] + [None, "", " \t", "one", "again " * 5_000, "again " * 20, " ".join(map(str, range(100_000)))]
    keys = list(range(len(texts)))
    rng.shuffle(keys)
    return [*zip(keys, texts), (None, texts[1]), (None, texts[1] + " x"), (None, "only here " * 9), (5, texts[2] + " y"), (5, texts[2])]


@pytest.mark.parametrize("window, parts", [(13, 7), (13, 1), (3, 4)])
def test_removal_equals_plain_python(spark, monkeypatch, window, parts):
    monkeypatch.setattr(passages, "SENT_AT_ONCE", 50)
    docs = made_up_documents(window)
    table = spark.createDataFrame([(k, t, 0, "") for k, t in docs], "doc_id long, text string, first int, k1 string").repartition(parts)
    got = passages.drop_repeated_passages(table, window).collect()
    assert sorted(str(tuple(r)[:4]) for r in got) == sorted(str(r) for r in plain_removal(docs, window))
    for r in got:
        if r["spans"] is not None:
            assert sum(s["stop"] - s["start"] for s in r["spans"]) == r["n_removed"]
            assert len(r["kept"].split()) == r["n_words"] - r["n_removed"]


def test_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []

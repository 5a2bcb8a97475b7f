"""Collocations against a plain Python version on small made-up tables."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tessera.llm.collocations import collocations


def plain_collocations(rows, least, longest, top, percent):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f[lang].update(" ".join(w[i:i + m]) for m in range(1, longest + 1) for i in range(len(w) - m + 1))
    out = []
    for lang, c in f.items():
        often = [p.split(" ") for p, a in c.items() if a >= least and " " in p]
        kept = []
        for w in often:
            a = c[" ".join(w)]
            score, _, l, r = min((2_000_000 * a // (c[" ".join(w[:k])] + c[" ".join(w[k:])]), k, c[" ".join(w[:k])], c[" ".join(w[k:])])
                                 for k in range(1, len(w)))
            if not any(len(v) > len(w) and f" {' '.join(w)} " in f" {' '.join(v)} " and 100 * c[" ".join(v)] >= percent * a for v in often):
                kept.append((-score, -a, " ".join(w).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])]
    return sorted(out)


def made_up_rows(seed):
    rng = random.Random(seed)
    words = ["New", "york", "city", "the", "é", "a", "Á", "x"]
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(["new york city hall", *words]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text))
    # Phrases that only some stretches of the table hold begin to count late.
    return rows + [("de", "spät kommt noch was")] * 40 + [("en", None), ("en", ""), ("en", " . "), ("fr", "la la la la " * 3_000)]


@pytest.mark.parametrize("shards, top", [(1, 2_000), (3, 2_000), (5, 7)])
def test_collocations_equal_plain_python(spark, shards, top):
    rows = made_up_rows(shards)
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n int, phrase string").repartition(3)
    got = collocations(docs, least=12, top=top, shards=shards).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 12, 4, top, 80)


def test_phrases_that_share_a_slot_are_counted_in_every_shard(spark):
    rows = made_up_rows(8)
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = collocations(docs, least=12, shards=3, slots=512).collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows, 12, 4, 2_000, 80)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []

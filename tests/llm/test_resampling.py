"""Importance resampling against a plain Python version on small made-up tables."""

import hashlib
import math
import random
import re
import zlib

import pytest

from tessera.llm.resampling import Features, resample


def plain_resample(docs, target, longest, buckets, percent, shortest):
    def grams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return words, [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    def counts(texts):
        c = [0] * buckets
        for t in texts:
            for g in grams(t)[1]:
                c[zlib.crc32(g.encode()) % buckets] += 1
        return c

    s, t = counts(x for _, x in docs), counts(target)
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for key, text in docs:
        words, found = grams(text)
        weight = sum(gain[zlib.crc32(g.encode()) % buckets] for g in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        rows.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, len(words)])
    able = sorted((r for r in rows if r[5] >= shortest), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    for place, r in enumerate(able[:len(able) * percent // 100]):
        r[4] = place + 1
    return [tuple(r[:5]) for r in rows]


def made_up_documents():
    rng = random.Random(3)
    texts = ["".join(rng.choice(["Ab", "ab", "cd", "é", "7", "ÀB", " ", " ", "-", "\n", "\x00"]) for _ in range(rng.choice([0, 3, 40, 200])))
             for _ in range(300)]
    texts += [None, "", " ", "same words here " * 9, "same words here " * 9, "long " * 300_000]
    return [*enumerate(texts), (None, "no key " * 20), (None, "no key " * 20), (3, "key twice " * 20)]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_plain_python(spark, longest):
    docs, target = made_up_documents(), ["ab cd AB", "é é 7", None, "cd"]
    got = resample(spark.createDataFrame([(k, t, 1, 2) for k, t in docs], "doc_id long, text string, rank int, place int").repartition(4),
                   spark.createDataFrame([(t,) for t in target], "text string"),
                   percent=30, shortest=5, features=Features(longest, 50)).collect()
    want = plain_resample(docs, target, longest, 50, 30, 5)
    order = [str(r) for r in want]
    assert sorted(str(tuple(r)) for r in got) == sorted(order)


def test_resampling_of_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert resample(none, one).collect() == []
    assert [tuple(r)[:2] for r in resample(one, none, shortest=1, percent=100).collect()] == [(1, 3)]

"""Joins, searches, scores and packing against brute force on small made-up tables."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from tessera.llm import ann, decontaminate, language_model, near_duplicates, packing
from tessera.llm.encoding import load_tokenizer
from tessera.llm.tables import tokenizer_file


def texts_with_copies(seed=1):
    """Texts of 0 to 200 words, many of them changed copies of others."""
    rng = random.Random(seed)
    texts = [" ".join(f"w{rng.randint(0, 300)}" for _ in range(rng.choice([1, 2, 3, 5, 8, 20, 60, 200]))) for _ in range(60)]
    for _ in range(140):
        words = rng.choice(texts).split()
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = rng.choice(["changed", "W5"])
        texts.append(" ".join(words))
    return [None, "", " \n", *texts]


def brute_components(texts, words, percent):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = root[i], root[j]
                root = [min(x, y) if r in (x, y) else r for r in root]
    return root, [len(s) for s in sets]


def test_near_duplicates_equal_all_pairs(spark):
    texts = texts_with_copies()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for words, percent in ((4, 85), (5, 80)):
        got = {r["doc_id"]: r for r in near_duplicates.near_duplicate_groups(docs, near_duplicates.Similarity(words, percent)).collect()}
        root, sizes = brute_components(texts, words, percent)
        assert [got[i]["component_id"] for i in range(len(texts))] == root
        assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e f", 1), (3, "a b c d e f", 1), (5, "A b c d e f", 2), (7, None, 3), (7, None, 3), (None, "x y z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    kept = sorted(near_duplicates.keep_one_of_each(docs).collect(), key=lambda r: r["n"])
    assert [tuple(r) for r in kept] == [rows[0], rows[3], rows[4], rows[5]]
    assert near_duplicates.keep_one_of_each(docs.limit(0)).count() == 0


def test_different_texts_under_one_key_stay(spark):
    rows = [(None, "a b c d e f", 1), (None, "g h i j k l", 2), (None, "G h i j k l", 3), (4, "m n o p q r", 4), (4, "s t u v w x", 5), (4, "s t u v w x", 5),
            (6, "a b c d e f", 6), (None, "", 7), (None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    kept = sorted(r["n"] for r in near_duplicates.keep_one_of_each(docs).collect())
    assert kept in ([2, 4, 5, 6, 7, 8], [3, 4, 5, 6, 7, 8])


def test_passages_equal_a_scan(spark):
    rng = random.Random(2)
    word = lambda: rng.choice(["The", "of", "a", "é1", "x", "y-z"])
    items = [(1, " ".join(word() for _ in range(14))), (2, "the of"), (3, None), (4, "--"), (5, " ".join(word() for _ in range(10)))]
    docs = [(i, " ".join(word() for _ in range(40)) + (items[i % 5][1] or "").upper()) for i in range(60)] + [(1, None), (2, "of The of"), (2, "of The of")]
    got = decontaminate.mark_contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = []
    for i, t in docs:
        w, hit, held = split(t), set(), set()
        for item, passage in items:
            p = split(passage)
            for k in range(max(1, len(p) - 9) if p else 0):
                window = p[k:k + 10]
                for at in range(len(w) - len(window) + 1):
                    if w[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        held.add(str(item))
        want.append((i, len(w), len(hit), tuple(sorted(held))))
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["items"])) for r in got) == Counter(want)


def test_neighbours_recall_and_order(spark):
    rng = np.random.default_rng(4)
    v = rng.normal(size=(1500, 16))
    v[700:900] = v[3]  # many equal vectors: the smallest ids are nearest
    rows = [(i, [float(x) for x in x_]) for i, x_ in enumerate(v)] + [(5000, None), (5100, [0.0] * 16), (5200, [math.nan] * 16)]
    got = ann.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda key: key % 100 == 0).collect()
    found = total = 0
    for q in range(0, 1500, 100):
        d = np.sqrt(((v - v[q]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), d)) if i != q][:10]
        mine = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [(r["score"], r["vec_id"]) for r in mine] == sorted((float(d[r["vec_id"]]), r["vec_id"]) for r in mine)
        found, total = found + len({r["vec_id"] for r in mine} & set(best)), total + 10
    assert found >= 0.9 * total and {r["query_id"] for r in got} == set(range(0, 1500, 100))
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in ann.nearest(few, lambda key: key == 0).orderBy("rank").collect()] == [2, 1]


def test_scores_are_probabilities(spark):
    rows = [(i, t) for i, t in enumerate(["a b a b a c", "a b", "b a a", None, "", "A zz"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in language_model.score_documents(docs, "doc_id < 5").collect()}
    tokens = [[*(t or "").lower().split(), None] for _, t in rows]
    c = Counter(x for t in tokens[:5] for x in t)
    n = sum(c.values())
    for i, t in enumerate(tokens):
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == (len(t), sum(x in c for x in t), n)
        assert math.isclose(got[i]["base_score"], sum(math.log10((c[x] + 0.1) / (n + 0.1 * (len(c) + 1))) for x in t))
    # After an empty text's start, every known word and the unseen one: the probabilities add up to one.
    asked = spark.createDataFrame([(k, w) for k, w in enumerate(["", "a", "b", "c", "new"])], "doc_id long, text string")
    both = language_model.score_documents(docs.filter("doc_id < 5").unionByName(asked.selectExpr("doc_id + 100 as doc_id", "text")), "doc_id < 5").collect()
    score = {r["doc_id"] - 100: 10 ** r["score"] for r in both}
    assert 0 < score[0] < 1 and all(0 < score[k] < 1 for k in range(5))


def test_packing_round_trip(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    rng = random.Random(6)
    texts = [None, "", *(" ".join(rng.choices(["one", "two", "drei", "é"], k=rng.randint(1, 400))) for _ in range(80))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = [r.asDict() for r in packing.pack(docs, path, sequence=128).collect()]
    plain = load_tokenizer(path)
    for i, t in enumerate(texts):
        ids, at = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for p in sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"]):
            assert (p["start"], p["ids_crc32"], p["doc_tokens"]) == (at, zlib.crc32(ids[at:at + p["length"]].tobytes()), len(ids))
            at += p["length"]
        assert at == len(ids)
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert sum(n < 128 for n in filled.values()) <= 1 and max(filled.values()) == 128
    assert packing.pack(docs.limit(0), path).count() == 0
    alone = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert [(r["start"], r["length"]) for r in packing.pack(alone, path).collect()] == [(0, len(plain.encode("one two", add_special_tokens=False).ids) + 1)]


def beside_their_topic(pieces, topics):
    """Share of the texts that have a window in common with another text of their topic."""
    held = {}
    for p in pieces:
        held.setdefault(p["sequence_id"], set()).add(p["doc_id"])
    found = {i for docs in held.values() for i in docs if any(j != i and topics[j] == topics[i] for j in docs)}
    return len(found) / len(topics)


def made_up_words(rng, n):
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(n)]


def test_similar_texts_with_distant_ids_share_a_window(spark):
    rng, n = random.Random(8), 2500
    words = [made_up_words(rng, 6) for _ in range(n)]
    texts = [" ".join(rng.sample(words[i % n], 5)) for i in range(3 * n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    share = beside_their_topic(packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), sequence=64).collect(), [i % n for i in range(3 * n)])
    assert share > 0.5, share


def test_remainders_meet_by_their_whole_documents(spark):
    rng, n = random.Random(9), 60
    words = [made_up_words(rng, 30) for _ in range(n)]
    texts = [" ".join([*rng.sample(words[i % n], 25), *rng.choices(["one", "two", "three"], k=rng.randint(5, 40))]) for i in range(3 * n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    share = beside_their_topic(packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), sequence=64).collect(), [i % n for i in range(3 * n)])
    assert share > 0.5, share


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontaminate.mark_contaminated(none, items).count() == 0
    assert language_model.score_documents(none, "true").count() == 0

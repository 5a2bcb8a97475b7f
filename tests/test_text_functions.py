"""Column functions on random rows, against scanners that read one character at a time."""

import math
import random
import uuid
from collections import Counter, defaultdict

from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from tessera.functions import text as T
from tessera.operators.hashing import hashed_counts, hashed_idf
from tessera.sources import tables


def applied(spark, function, values):
    rows = spark.createDataFrame(list(enumerate(values)), "i long, s string").repartition(4)
    return [r[1] for r in sorted(rows.select("i", function(F.col("s"))).collect())]


def random_texts(seed, alphabet, longest=30, n=3_000):
    rng = random.Random(seed)
    return ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, longest))) for _ in range(n)]


def split_by_case(word):
    out = ""
    for i, c in enumerate(word):
        if i and c.isupper() and (not word[i - 1].isupper() or word[i + 1:i + 2].islower()):
            out += " "
        out += c
    return out


def without_comments(code):
    out, i = "", 0
    while i < len(code):
        if code[i] == '"':
            start, i = i, i + 1
            while i < len(code) and code[i] != '"':
                i += 2 if code[i] == "\\" else 1
            i += 1
            out += code[start:i]
        elif code.startswith("/*", i):
            end = code.find("*/", i + 2)
            i = len(code) if end < 0 else end + 2
        elif code.startswith("//", i):
            end = code.find("\n", i)
            i = len(code) if end < 0 else end
        elif code[i] == "/":
            out += code[i:i + 2] if i + 1 < len(code) else ""
            i += 2
        else:
            out += code[i]
            i += 1
    return out


def without_plain_comments(code, instead):
    out, i = "", 0
    while i < len(code):
        end = code.find("*/", i + 2) if code.startswith("/*", i) else -1
        if end >= 0:
            out, i = out + instead, end + 2
        elif code.startswith("//", i):
            out += instead
            while i < len(code) and code[i] not in "\r\n":
                i += 1
        else:
            out, i = out + code[i], i + 1
    return out


def test_identifiers_are_split_by_case(spark):
    words = random_texts(1, "abcXYZ", 12)
    assert applied(spark, T.camel_split, words) == [split_by_case(w) for w in words]


def test_comments_go_and_strings_stay(spark):
    code = random_texts(2, '//**""\\ax \r\n')
    assert applied(spark, T.strip_comments, code) == [without_comments(c) for c in code]


def test_comments_are_replaced_whatever_quotes_say(spark):
    code = random_texts(3, '//**"ax \r\n')
    assert applied(spark, lambda c: T.strip_comments_plain(c, "$1\\"), code) == [without_plain_comments(c, "$1\\") for c in code]


def test_other_characters_become_spaces(spark):
    texts = random_texts(4, "aZ9_-é世\t\n\r\f\v  ")
    assert applied(spark, T.letters_only, texts) == ["".join(c if c in "aZ\t\n\r\f\v " else " " for c in t) for t in texts]


def test_runs_are_the_pieces_between_other_characters(spark):
    texts = random_texts(6, "aZb#/*\"\\ \t\n\r\x0b\x0c\x1c0_éß漢😀")
    assert applied(spark, T.code_words, texts) == applied(spark, lambda c: T.split_ws(T.code_text(c)), texts)
    assert applied(spark, lambda c: T.runs_of(c, "a-zA-Z#"), texts) == applied(spark, lambda c: T.split_ws(T.keep_only(c, "a-zA-Z\\n#")), texts)


def test_texts_are_dealt_by_their_number(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "FILES_A_PARTITION", 50)
    folder = f"{scratch_dir}/dealt-{uuid.uuid4().hex}"
    spark.range(1_000).selectExpr("id % 900 AS file_id", "concat('word', id % 900) AS text").write.parquet(f"{folder}/source_files.parquet")
    files = tables.source_files(spark, folder, ["file_id", "text"])
    assert (files.rdd.getNumPartitions(), files.count(), files.select("text").distinct().count()) == (20, 900, 900)


def test_hashed_counts_and_weights(spark):
    rng = random.Random(5)
    files = {i: Counter(rng.choices(["a", "bc", "déf", "ghij", "klmno", "p"], k=rng.randint(1, 9))) for i in range(40)}
    tf = spark.createDataFrame([(i, t, n) for i, c in files.items() for t, n in c.items()], "file_id long, term string, tf long")
    hasher, want = HashingTF(numFeatures=4), defaultdict(float)
    for i, c in files.items():
        for t, n in c.items():
            want[i, hasher.indexOf(t)] += n
    counts = hashed_counts(tf, num_buckets=4)
    assert {(r["file_id"], r["bucket"]): r["n"] for r in counts.collect()} == want
    df = Counter(b for _, b in want)
    for r in hashed_idf(counts, 40).collect():
        assert math.isclose(r["weight"], want[r["file_id"], r["bucket"]] * math.log(41 / (df[r["bucket"]] + 1)), abs_tol=1e-12)

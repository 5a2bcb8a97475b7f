"""Similar source files on small made-up tables."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from tessera.jobs import dedup


def made_up_sets():
    """Term sets by file: groups of near copies, and files that share a few words only."""
    rng = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = ["".join(rng.choices(letters, k=9)) for _ in range(2_000)]
    sets = {}
    for group in range(12):
        base = rng.sample(words, rng.choice([1, 9, 40, 120]))
        for copy in range(5):
            changed = rng.sample(words, len(base) * copy // 25)
            sets[group * 10 + copy] = {*base[len(changed):], *changed}
    return sets | {1_000 + i: {"shared", *rng.sample(words, 60)} for i in range(30)}


def similar(sets, percent):
    found = {}
    for a, b in combinations(sorted(sets), 2):
        same, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if 100 * same >= percent * either:
            found[a, b] = same / either
    return found


def test_similar_files_equal_all_pairs(spark, tmp_path):
    sets = made_up_sets()
    rows = [(i, " ".join(sorted(s))) for i, s in sets.items()]
    spark.createDataFrame(rows, "file_id long, text string").write.parquet(str(tmp_path / "source_files.parquet"))
    spark.createDataFrame([("class", "language")], "word string, list string").write.parquet(str(tmp_path / "reserved_words.parquet"))
    want = similar(sets, 90)
    assert len(want) > 20
    assert {(a, b): j for a, b, j in dedup.near_duplicate_files(spark, str(tmp_path)).collect()} == want
    got = {(a, b): j for a, b, j in dedup.approx_near_duplicates(spark, str(tmp_path)).collect()}
    assert want.keys() <= got.keys() and got.items() <= similar(sets, 80).items()


def test_files_that_share_one_word_are_not_compared(spark):
    sets = made_up_sets()
    pairs = spark.createDataFrame([(i, t) for i, s in sets.items() for t in s], "file_id long, term string")
    shared = pairs.filter("term = 'shared'").join(dedup._sketches(pairs), "file_id")
    assert shared.count() == 30
    assert dedup._meet(shared, ["term"], 90).agg(F.count("*")).first()[0] == 0

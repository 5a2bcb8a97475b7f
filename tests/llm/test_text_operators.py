"""Page text, languages, quality, personal data and token counts on small made-up rows."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tessera.llm import html_text, language, pii, quality, token_counts
from tessera.llm.encoding import BatchEncoder, load_tokenizer, worker_encoder
from tessera.llm.tables import tokenizer_file
from tessera.llm.textbuf import text_pieces

PAGE = ("<html><head><title>Not this</title><script>var a = '</p>';</script></head><body><nav><ul><li><a href=/>Home</a></li></ul></nav>"
        "<div class='cookie-notice'>We use cookies on this page to measure how many people read the long texts here.</div>"
        "<article><header><h1>A  &amp; B</h1></header><p>First\n<b>bo</b>ld &eacute;.<p>Second.</article>"
        "<section id=comments><p>I read all of this text twice and still think that it is wrong about nearly everything.</p></section>"
        "<footer>&copy; someone</footer>")


def test_page_text(spark):
    rows = [(1, PAGE, "x"), (1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "no markup at all, but a text of more than twenty words that runs on and on until it is long enough to be one", "x")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert [r["text"] for r in got] == ["A & B\nFirst bold é.\nSecond."] * 2 + ["", "", rows[4][1]]
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_encoder_equals_the_tokenizer():
    path = tokenizer_file("byte_bpe_50k.json")
    plain, encoder = load_tokenizer(path), BatchEncoder(path, keep_ids=True)
    rng = random.Random(3)
    parts = ["the", "'s", "'", " ", "  ", "\n", "\n\n", "\t", "\r\n", ".", "23", "é", " ", "　", "漢字", "<|endoftext|>", "😀", "\x1c"]
    texts = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)]
    for first, end, data, offsets in text_pieces(pa.array(texts), 20_000):
        ids, rows = encoder.encode(data, offsets)
        for k in range(first, end):
            assert ids[rows[k - first]:rows[k - first + 1]].tolist() == plain.encode(texts[k] or "", add_special_tokens=False).ids


def test_a_worker_meets_each_chunk_once(monkeypatch):
    met, learn = [], BatchEncoder._learn
    monkeypatch.setattr(BatchEncoder, "_learn", lambda self, data, keys, *spans: met.append(len(keys)) or learn(self, data, keys, *spans))
    for text in ["one two three", "three two one two", "one four"]:
        (_, _, data, offsets), = text_pieces(pa.array(["x " + text]))
        worker_encoder(tokenizer_file("byte_bpe_50k.json")).encode(data, offsets)
    assert met == [4, 1]


def test_token_counts(spark):
    docs = spark.createDataFrame([(1, "a b c " * 20), (1, "a b c " * 20), (2, None), (None, "é")], "doc_id long, text string")
    got = token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit=50).collect()
    assert [(r["doc_id"], r["n_bytes"], r["n_tokens"], r["over_limit"]) for r in got] == [(1, 120, 61, True)] * 2 + [(2, 0, 0, False), (None, 2, 1, False)]


PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    checks = [lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
              lambda m: 14 <= len(pii.only_digits(m)) <= 19 and pii.passes_luhn(pii.only_digits(m)), lambda m: 10 <= len(pii.only_digits(m)) <= 15]
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(zip(PATTERNS, checks, strict=True)) for m in re.finditer(p, text) if ok(m[0]))


def test_sure_spans_equal_the_plain_patterns():
    rng = random.Random(5)  # the numbers and addresses below are invented
    parts = ["1", "254", "..", ".", "@", "b-", "-", "+", "+1", "(", ") ", " ", "_", "é", "555-3296", "4111 1111 1111 1111", "%", "x.y", "\n"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 16)))
        assert [(s.start, s.order, s.end) for s in pii.find_spans(text) if s.sure] == plain_spans(text)
    assert pii.find_spans("a" * 500_000 + "1" * 500_000) == []


def test_checksums_context_and_redaction(spark):
    # An invented account number with valid check digits, and an invented social security number.
    text = "IBAN GB82 WEST 1234 5698 7654 32, ssn 123-45-6789, part 123-45-6789x, mail a@b.example"
    docs = spark.createDataFrame([(1, text, 7), (2, None, 7), (3, "123-45-6789", 7)], "doc_id long, text string, pii_spans int")
    got = pii.find_pii(docs, redacted=True).collect()
    assert [s["kind"] for s in got[0]["pii_spans"]] == ["iban", "ssn", "email"]
    assert got[0]["text"] == "IBAN <iban>, ssn <ssn>, part 123-45-6789x, mail <email>"
    assert (got[1]["text"], got[1]["pii_spans"], got[2]["pii_spans"]) == (None, [], [])


def test_forward_backward_against_all_labelings():
    rng = np.random.default_rng(1)
    good, change, lines = rng.normal(size=6), rng.normal(size=(2, 2)), np.array([0, 4, 5, 6])
    got, _ = quality.forward_backward(good, change, lines)
    for a, b in zip(lines[:-1], lines[1:], strict=True):
        total, ones = 0.0, np.zeros(b - a)
        for code in range(2 ** (b - a)):
            y = [code >> i & 1 for i in range(b - a)]
            w = np.exp(sum(good[a + i] * y[i] for i in range(b - a)) + sum(change[y[i], y[i + 1]] for i in range(b - a - 1)))
            total += w
            ones += w * np.array(y)
        assert np.allclose(got[a:b], ones / total)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_held_out_accuracy(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").dropDuplicates(["doc_id"])
    found = language.document_languages(spark, folder).filter("held_out").join(docs.filter("lang is not null"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.95 * found.count()
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").dropDuplicates(["doc_id"]).dropna()
    scored = quality.document_quality(spark, folder).filter("held_out").join(labels, "doc_id")
    assert scored.filter("quality = predicted").count() >= 0.95 * scored.count()


def test_texts_without_letters_or_lines(spark):
    model = language.fit_centroids(spark.createDataFrame([(1, "the and of", "en"), (2, "der und die", "de")], "doc_id long, text string, lang string"))
    got = language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "und die")], "doc_id long, text string"), model, reject=False).collect()
    assert [r["lang_pred"] for r in got] == ["und", "und", "und", "de"]
    features, length, lines = quality.line_features(*next(text_pieces(pa.array([None, "a\n", "", "b\nb"])))[2:])
    assert lines.tolist() == [0, 1, 3, 4, 6] and length.tolist() == [0, 1, 0, 0, 1, 1] and features[:, 8].tolist() == [0, 0, 0, 0, 0, 1]

"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust the score.

Every kind has a pattern and a validator.  A proposal that its validator
confirms is a *sure* span and always reported.  Weaker proposals (a part of a
longer run of digits, a number that is only personal beside a telling word)
start from a lower score, which words within ``CONTEXT_CHARS`` raise or lower,
and are reported from ``threshold`` on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tessera.llm.tables import read_columns

KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]
SURE_KINDS = KINDS[:4]
CONTEXT_CHARS = 40
THRESHOLD = 0.5

LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is read from its first digit on: what fails there fails at its later digits too.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
PHONE_PART = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])")

# Words beside a span that speak for its kind, and words that speak for something else.
SPEAKS_FOR = {
    "card": re.compile(r"(?i)card|visa|master|credit|payment|karte|carte|tarjeta"),
    "phone": re.compile(r"(?i)phone|call|mobile|tel|fax|anruf|appel|llam"),
    "iban": re.compile(r"(?i)iban|bank|account|konto|compte|cuenta"),
    "ssn": re.compile(r"(?i)ssn|social|security|taxpayer"),
}
SPEAKS_AGAINST = re.compile(r"(?i)version|order|invoice|isbn|serial|part no|ticket")
SURE, SECOND_LOOK, NEEDS_WORD, ADJUST = 0.9, 0.6, 0.3, 0.3


class Span(NamedTuple):
    start: int
    order: int
    end: int
    score: float
    sure: bool


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = ord(c) - 48
        if i % 2:
            d = 2 * d - 9 * (d > 4)
        total += d
    return total % 10 == 0


def passes_mod97(iban: str) -> bool:
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of addresses, found from their @ signs so that a text is read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        local = len(before) - len(before.rstrip(LOCAL_CHARS))
        found = DOMAIN.match(text, at + 1) if local else None
        if found:
            yield at - local, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def card_inside(run: str) -> Iterator[tuple[int, int]]:
    """Cards in a run of digits that is none as a whole: whole groups that pass together."""
    groups = [m.span() for m in re.finditer("[0-9]+", run)]
    i = 0
    while i < len(groups):
        n = 0
        for j in range(i, len(groups)):
            n += groups[j][1] - groups[j][0]
            if n > 19:
                break
            if n >= 14 and passes_luhn(only_digits(run[groups[i][0]:groups[j][1]])):
                yield groups[i][0], groups[j][1]
                i = j
                break
        i += 1


def scored(text: str, kind: str, start: int, end: int, score: float) -> float:
    around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
    score += ADJUST * bool(SPEAKS_FOR[kind].search(around)) - ADJUST * bool(SPEAKS_AGAINST.search(around))
    return min(1.0, max(0.0, score))


def find_spans(text: str, threshold: float = THRESHOLD) -> list[Span]:
    """Spans by start, then by kind in the order of ``KINDS``; positions count code points."""
    found: list[Span] = []

    def add(kind: str, start: int, end: int, score: float, sure: bool = False) -> None:
        if kind in SPEAKS_FOR:
            score = scored(text, kind, start, end, score)
        if sure or score >= threshold:
            found.append(Span(start, KINDS.index(kind), end, score, sure))

    for start, end in emails(text):
        add("email", start, end, SURE, True)
    for m in DIGIT_RUN.finditer(text):
        if m.end() - m.start() < 14:
            continue
        digits = only_digits(m[0])
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            add("card", *m.span(), SURE, True)
        elif len(digits) > 14:
            for a, b in card_inside(m[0]):
                add("card", m.start() + a, m.start() + b, SECOND_LOOK)
    if "." in text:
        for m in ADDRESS.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
                add("ip", *m.span(), SURE, True)
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(only_digits(m[0])) <= 15:
                add("phone", *m.span(), SURE, True)
            elif (part := PHONE_PART.match(text, m.start())) and 10 <= len(only_digits(part[0])) <= 15:
                add("phone", *part.span(), SECOND_LOOK)
    for m in IBAN.finditer(text):
        if 15 <= len(iban := m[0].replace(" ", "")) <= 34 and passes_mod97(iban):
            add("iban", *m.span(), SURE)
    if "-" in text:
        for m in SSN.finditer(text):
            add("ssn", *m.span(), NEEDS_WORD)
    found.sort()
    return found


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                            ("score", pa.float64()), ("sure", pa.bool_())]))
SPAN_FIELDS = "kind string, start int, end int, score double, sure boolean"


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for s in spans:
        if s.start >= at:
            out += [text[at:s.start], f"<{KINDS[s.order]}>"]
        at = max(at, s.end)
    return "".join([*out, text[at:]]) if out else text


def find_pii(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD, redacted: bool = False) -> DataFrame:
    """The rows of ``docs`` with a column ``pii_spans`` (kind, start, end, score, sure).

    With ``redacted`` the text column holds the redacted texts.  One row per
    input row; a null text has no spans and stays null.  Positions are code
    points, the end is exclusive.  All other columns stay as they are, whatever
    their names; an input column named ``pii_spans`` is replaced.
    """
    docs = docs.drop("pii_spans")
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                texts = batch.column(at).to_pylist()
                found = [find_spans(t, threshold) if t else [] for t in texts]
                spans = pa.array([[(KINDS[s.order], s.start, s.end, s.score, s.sure) for s in x] for x in found], SPANS)
                columns = [*batch.columns, spans]
                if redacted:
                    columns[at] = pa.array([redact(t, s) if s else t for t, s in zip(texts, found, strict=True)], batch.column(at).type)
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "pii_spans"])

    schema = StructType([*docs.schema.fields, StructField("pii_spans", ArrayType(StructType.fromDDL(SPAN_FIELDS)))])
    return docs.mapInArrow(run, schema)


def document_pii(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data per document.

    ``base_sha256`` digests the sure spans, ``spans`` lists all of them, both as
    kind:start:end joined by commas.
    """
    found = find_pii(read_columns(spark, folder, "documents", "doc_id", "text"))
    listed = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    sure = "filter(pii_spans, s -> s.sure)"
    counts = [F.expr(f"cast(size(filter(pii_spans, s -> s.sure and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in SURE_KINDS]
    return found.select("doc_id", *counts,
                        F.sha2(F.expr(listed.format(sure)).cast("binary"), 256).alias("base_sha256"),
                        F.expr(listed.format("pii_spans")).alias("spans"))

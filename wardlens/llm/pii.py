"""Personal data in free text: patterns propose, checksums confirm, context decides.

Regular expressions propose spans. Spans of a kind with a rule of its own
(octets of an address, the Luhn digit of a card, the mod-97 remainder of an
IBAN) are kept only if the rule holds. Kinds without a strong rule start from
a low score, which words near the span raise or lower.

The four base kinds (``email``, ``ip``, ``card``, ``phone``) are reported
whenever their rule holds. The further kinds (``iban``, ``local_phone``,
``short_card``, ``national_id``) are reported from ``MIN_SCORE`` on and where
no span found before covers them.

Every pattern is linear in the length of the text, so one very long word does
not stall a task. The work is one pass over the documents without a shuffle.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "local_phone", "short_card", "national_id")
KINDS = BASE_KINDS + ADDED_KINDS

#: Spans of the added kinds need at least this score.
MIN_SCORE = 0.5
#: Characters on each side of a span whose words count as its context.
CONTEXT_CHARS = 48

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

#: Words that speak for a kind, and words that speak against personal data.
CONTEXT_WORDS = {
    "iban": {"iban", "account", "bank", "konto", "compte", "cuenta"},
    "local_phone": {"phone", "tel", "call", "mobile", "fax", "telefon", "téléphone", "teléfono"},
    "short_card": {"card", "visa", "amex", "credit", "debit", "karte", "carte", "tarjeta"},
    "national_id": {"ssn", "social", "security", "id", "insurance"},
}
AGAINST_WORDS = {"version", "isbn", "issn", "order", "invoice", "serial", "example"}
_CONTEXT = re.compile(r"[^\W\d_]+")

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without blanks leaves remainder 1 (ISO 13616)."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(s: str) -> str:
    return "".join(c for c in s if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches, found from each @: the local part is the run before it."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def _octets_fit(s: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in s.split("."))


def _context_score(text: str, start: int, end: int, kind: str) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    words = {w.lower() for w in _CONTEXT.findall(near)}
    return 0.3 * bool(words & CONTEXT_WORDS[kind]) - 0.3 * bool(words & AGAINST_WORDS)


def spans_of(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans of one text as (kind, start, end, score), by kind, then start.

    Positions are code points, the end is exclusive. A null or empty text has
    no spans.
    """
    if not text:
        return []
    out = [("email", a, b, 0.95) for a, b in _emails(text)]
    out += [("ip", *m.span(), 0.9) for m in _IP.finditer(text) if _octets_fit(m[0])]
    runs = [(m.span(), _digits(m[0])) for m in _CARD.finditer(text) if m.end() - m.start() >= 13]
    out += [("card", *at, 0.99) for at, d in runs if 16 <= len(d) <= 19 and luhn(d)]
    out += [("phone", *m.span(), 0.8) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]

    proposed = [("iban", *m.span(), 0.7) for m in _IBAN.finditer(text) if mod97(m[0].replace(" ", ""))]
    proposed += [("local_phone", *m.span(), 0.6) for m in _LOCAL_PHONE.finditer(text)]
    proposed += [("short_card", *at, 0.3) for at, d in runs if 13 <= len(d) <= 15 and luhn(d)]
    proposed += [("national_id", *m.span(), 0.5) for m in _NATIONAL_ID.finditer(text)]
    if proposed:
        taken = sorted((a, b) for _, a, b, _ in out)
        starts, ends = [a for a, _ in taken], list(accumulate((b for _, b in taken), max))
        for kind, a, b, score in proposed:
            score = round(min(1.0, score + _context_score(text, a, b, kind)), 3)
            if score >= MIN_SCORE and not _overlaps(starts, ends, a, b):
                out.append((kind, a, b, score))
    return out


def _overlaps(starts: list[int], ends: list[int], start: int, end: int) -> bool:
    """Whether a span meets one of the others, given by sorted starts and the greatest end so far."""
    before = bisect_left(starts, end)
    return before > 0 and ends[before - 1] > start


def mask(text: str | None) -> str | None:
    """The text with each span replaced by its kind, such as ``<EMAIL>``.

    Overlapping spans become one placeholder, named by the one that starts
    first.
    """
    spans = sorted((a, -b, k) for k, a, b, _ in spans_of(text))
    if not spans:
        return text
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, -end)
    return "".join(parts) + text[at:]


def find_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the id and ``spans``, an array ordered by kind, then start.

    Null and empty texts have an empty array. Repeated rows are reported each
    for itself; other columns are not read.
    """
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [[dict(zip(struct.names, s)) for s in spans_of(t.as_py())] for t in b.column(1)]
            yield pa.record_batch([b.column(0), pa.array(found, pa.list_(struct))], names=["id", "spans"])

    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = slim.schema["id"].dataType.simpleString()
    return slim.mapInArrow(run, f"id {id_type}, spans {SPAN_TYPE}").withColumnRenamed("id", id_col)


def mask_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data replaced by placeholders; all columns stay.

    ``n_chars``, if there is one, follows the text.
    """

    @F.udf("string", useArrow=True)
    def masked(text):
        return mask(text)

    out = docs.withColumn(text_col, masked(F.col(text_col)))
    return out.withColumn("n_chars", F.char_length(text_col).cast("long")) if "n_chars" in docs.columns else out


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of the base spans, and all spans.

    Columns: doc_id, n_email, n_ip, n_card, n_phone (long), base_sha256 (hex of
    the joined base spans), spans (all spans, joined likewise).
    """
    found = find_spans(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *[count(k) for k in BASE_KINDS],
        F.sha2(joined_spans(base).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"),
    )

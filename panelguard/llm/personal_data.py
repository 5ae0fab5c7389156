"""Personal data in texts, found by expanding anchors.

One Aho-Corasick pass finds the few places where personal data can be: at-signs,
plus signs before digits, digit pairs, digits round a dot, URL schemes and words that
announce an identifier. A parser for each kind then reads the text round its anchor,
sets the exact bounds and validates what it found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.tables import prepare, read

Span = tuple[int, int]

#: Kinds whose spans follow fixed patterns, then the kinds that cues and schemes add.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account", "secret")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED_NUMBERS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGIT_RUN = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A web or file address that carries a user name, and a mail or telephone link.
CREDENTIAL_ADDRESS = re.compile(r"://[^\s/@:]+(?::[^\s/@]*)?@[^\s/\"'<>]+")
ACCOUNT_VALUE = re.compile(r"(?:\s*+(?:no\.?|number|nr\.?))?+\s*+[:=#]?+\s*+([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,19})\b")
SECRET_VALUE = re.compile(r"\s*[:=]\s*[\"']?([A-Za-z0-9_\-+/.]{8,})")

ACCOUNT_CUES = ("iban", "account", "konto", "cuenta", "compte", "ssn", "passport")
SECRET_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey", "access_key")


@lru_cache(maxsize=1)
def _anchors():
    """The automaton; each anchor gives its parser and the distance back to its first character."""
    import ahocorasick

    anchors = ahocorasick.Automaton()
    anchors.add_word("@", ("email", 0))
    anchors.add_word("://", ("address", 2))
    for a in "0123456789":
        anchors.add_word(f"+{a}", ("phone", 1))
        for b in "0123456789":
            anchors.add_word(f"{a}.{b}", ("ip", 2))
            for gap in ("", " ", "-"):
                anchors.add_word(f"{a}{gap}{b}", ("card", 1 + len(gap)))
    for kind, cues in (("account", ACCOUNT_CUES), ("secret", SECRET_CUES)):
        for cue in cues:
            for written in {cue, cue.upper(), cue.capitalize()}:
                anchors.add_word(written, (kind, len(cue) - 1))
    anchors.make_automaton()
    return anchors


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment card numbers."""
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def valid_iban(value: str) -> bool:
    """The check-digit rule of international bank account numbers."""
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def find_personal_data(text: str) -> dict[str, list[Span]]:
    """Spans of each kind in a text, in order, in code points with the end exclusive."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    # Where the next match of a kind may start; text behind it is used up.
    free = dict.fromkeys(KINDS, 0)
    for last, (kind, back) in _anchors().iter(text):
        at = last - back
        if at < free[kind]:
            continue
        if kind == "email":
            start = at
            while start > free[kind] and text[start - 1] in LOCAL_PART:
                start -= 1
            match = DOMAIN.match(text, at + 1) if start < at else None
            if match:
                found[kind].append((start, match.end()))
                free[kind] = match.end()
        elif kind == "ip":
            start = at
            while start > free[kind] and "0" <= text[start - 1] <= "9":
                start -= 1
            match = DOTTED_NUMBERS.match(text, start)
            if match:
                free[kind] = match.end()
                parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
                if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                    found[kind].append(match.span())
        elif kind == "card":
            match = DIGIT_RUN.match(text, at)
            free[kind] = match.end()
            digits = match[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found[kind].append(match.span())
        elif kind == "phone":
            match = PHONE.match(text, at)
            if match:
                free[kind] = match.end()
                if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                    found[kind].append(match.span())
        elif kind == "address":
            match = CREDENTIAL_ADDRESS.match(text, at)
            if match:
                start = at
                while start > free[kind] and text[start - 1].isalnum():
                    start -= 1
                found[kind].append((start, match.end()))
                free[kind] = match.end()
        else:
            match = (ACCOUNT_VALUE if kind == "account" else SECRET_VALUE).match(text, last + 1)
            if match and (at == 0 or not text[at - 1].isalpha()):
                value = match[1].replace(" ", "").replace("-", "")
                if kind == "secret" and any(c.isdigit() for c in value) or kind == "account" and (value.isdigit() or valid_iban(value)):
                    found[kind].append(match.span(1))
                    free[kind] = match.end()
    return found


def mask(text: str, found: dict[str, list[Span]]) -> str:
    """Replace every span by its kind in brackets; of overlapping spans, the first and longest names the whole."""
    out, end = [], 0
    for start, stop, kind in sorted(((s, -e, k) for k, spans in found.items() for s, e in spans)):
        stop = -stop
        if start >= end:
            out += [text[end:start], f"[{kind}]"]
        end = max(end, stop)
    return "".join([*out, text[end:]])


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in every whole text of (doc_id, text, ...).

    Returns doc_id and, for each kind, an array of spans (start, end); a null
    text is empty. Repeated rows are searched each.
    """
    kind = "array<struct<start: int, end: int>>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [find_personal_data(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([[{"start": s, "end": e} for s, e in f[k]] for f in found], spans) for k in KINDS)], ["doc_id", *KINDS])

    return docs.select("doc_id", "text").mapInArrow(search, ", ".join(["doc_id bigint", *(f"{k} {kind}" for k in KINDS)]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind; null stays null."""
    prepare(docs.sparkSession)
    names = docs.columns

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [text if text is None else mask(text, find_personal_data(text)) for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()) if i == at else c for i, c in enumerate(batch.columns)], names=names)

    return docs.mapInArrow(rewrite, docs.schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, spans and a digest of the personal data in every document."""
    found = personal_data(read(spark, folder, "documents"))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    def listed(kinds: tuple[str, ...]) -> Column:
        return F.array_join(F.concat(*map(named, kinds)), ",")

    return found.select(
        "doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(BASE_KINDS), 256).alias("base_sha256"), listed(KINDS).alias("spans"))

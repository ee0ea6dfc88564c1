"""Personal data in texts, found from anchors."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tonetide.llm.batches import map_texts

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
#: Words that announce an identifier, as whole words in lower, title or upper case.
CUES = ("account", "acct", "iban", "passport", "ssn", "token")

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_USER = re.compile(r"[^\s/@?#]+@[A-Za-z0-9.-]+")
_IDENTIFIER = re.compile(r"(?:\x20(?:no\.?|number))?[\x20\t:=#\"']{1,5}([A-Za-z0-9](?:[\x20-]?[A-Za-z0-9]){5,33})(?![A-Za-z0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in {
        "at": "@",
        "plus": "+",
        "digit": "0123456789",
        "scheme": SCHEMES,
        "cue": [w for c in CUES for w in (c, c.title(), c.upper())],
    }.items():
        for w in words:
            found.add_word(w, (kind, len(w)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _is_byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of the personal data in ``text``, by kind in the
    order of ``KINDS``, then start; code points, end exclusive.

    One pass finds anchors: at-signs, plus signs, digits, URL schemes and
    identifier cues.  From each, a parser for its kind extends to the full
    boundaries and validates:

    email    local part, at-sign, domain of two labels or more
    ip       four dotted numbers up to 255
    card     16 to 19 digits, single spaces or hyphens between, Luhn check
    phone    plus sign and 8 to 15 digits
    login    user name or password within a URL, up to the host's end
    account  six characters or more with four digits or more after a cue

    Spans of one kind never overlap; the first begins leftmost.  A span that
    fails validation is dropped whole.
    """
    if not text:
        return []
    spans: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    done = dict.fromkeys(KINDS, 0)
    last_at = -1
    for end, (anchor, size) in _anchors().iter(text):
        at = end - size + 1
        if anchor == "digit":
            if at >= done["card"]:
                m = _CARD.match(text, at)
                done["card"] = m.end() if m else at + 1
                if m and 16 <= len(m[0]) <= 37:
                    digits = _NOT_DIGIT.sub("", m[0])
                    if 16 <= len(digits) <= 19 and passes_luhn(digits):
                        spans["card"].append(m.span())
            if at >= done["ip"]:
                m = _IP.match(text, at)
                done["ip"] = (m or _DIGITS.match(text, at)).end()
                if m and all(map(_is_byte, m.groups())):
                    spans["ip"].append(m.span())
        elif anchor == "at":
            before = text[max(done["email"], last_at + 1) : at]
            local = len(before) - len(before.rstrip(_LOCAL_PART))
            last_at = at
            if local and (m := _DOMAIN.match(text, at + 1)):
                spans["email"].append((at - local, m.end()))
                done["email"] = m.end()
        elif anchor == "plus":
            if m := _PHONE.match(text, at):
                if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                    spans["phone"].append(m.span())
        elif anchor == "scheme":
            if at >= done["login"] and (m := _USER.match(text, end + 1)):
                spans["login"].append(m.span())
                done["login"] = m.end()
        elif at >= done["account"] and not text[at - 1 : at].isalnum():
            if (m := _IDENTIFIER.match(text, end + 1)) and len(_NOT_DIGIT.sub("", m[1])) >= 4:
                spans["account"].append(m.span(1))
                done["account"] = m.end()
    return [(k, a, b) for k in KINDS for a, b in spans[k]]


def redacted(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind, such as ``[EMAIL]``.
    Overlapping spans become one, named for the first."""
    if not text:
        return text
    out, end = [], 0
    for kind, a, b in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced.  Null stays null;
    all other columns stay as they are."""
    others = [c for c in docs.columns if c != text_col]
    schema = docs.select(*[f"`{c}`" for c in others], f"`{text_col}`").schema

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        cols = {name: batch.column(i) for i, name in enumerate(others)}
        return cols | {text_col: [redacted(t) for t in batch.column(len(others)).to_pylist()]}

    return map_texts(docs.select(schema.names), run, schema).select(docs.columns)


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the base kinds, ``spans`` (``kind:start:end``,
    comma-joined) and the SHA-256 of the base kinds' part of it.  A null or
    empty text has none; other columns are dropped."""

    def joined(spans: list[tuple[str, int, int]]) -> str:
        return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        found = [find_spans(t) for t in batch.column(1).to_pylist()]
        base = [[s for s in spans if s[0] in BASE_KINDS] for spans in found]
        counts = {f"n_{k}": [sum(s[0] == k for s in spans) for spans in base] for k in BASE_KINDS}
        return counts | {
            id_col: batch.column(0),
            "base_sha256": [hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base],
            "spans": [joined(spans) for spans in found],
        }

    kind = docs.schema[id_col].dataType.simpleString()
    counts = "".join(f"n_{k} bigint, " for k in BASE_KINDS)
    return map_texts(
        docs.select(id_col, text_col), run, f"`{id_col}` {kind}, {counts}base_sha256 string, spans string"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in all documents."""
    return personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

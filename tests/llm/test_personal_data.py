"""Anchored search against plain regular expressions.  All personal data here
is made up for the test."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tonetide.llm.personal_data import BASE_KINDS, find_spans, passes_luhn, personal_data, redact, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                out.append((kind, *m.span()))
    return out


def base(text: str) -> list[tuple]:
    return [s for s in find_spans(text) if s[0] in BASE_KINDS]


@given(st.text(alphabet="a1.@+- ()25\n", max_size=60))
@settings(max_examples=3000, deadline=None)
def test_any_mix_of_characters(text):
    assert base(text) == plain(text)


def test_pieces_in_any_order():
    rng = random.Random(4)
    pieces = ["a.b@c.de", "@", "x@y", "10.0.0.1", "999.1.1.1", "4111 1111 1111 1111", "4111111111111111", "+1 (234) 555-0199",
              ".", "-", " ", "é", "🙂", "٣", "12", "0", "+", "account: AB12 3456 78", "ftp://u:p@h.org", "\n", "00000000000000000"]
    for _ in range(30000):
        text = "".join(rng.choices(pieces, k=rng.randrange(1, 8)))
        assert base(text) == plain(text), text


def test_spans_that_need_a_cue():
    text = 'See https://ann:pw1@host.example/x and Account no: DE44-1234-5678, token = "ab12cd34"; tokens 123456'
    found = {(k, text[a:b]) for k, a, b in find_spans(text) if k not in BASE_KINDS}
    assert found == {("login", "ann:pw1@host.example"), ("account", "DE44-1234-5678"), ("account", "ab12cd34")}
    assert redacted("mail a.b@c.de, 10.0.0.1!") == "mail [EMAIL], [IP]!"


def test_tables(spark):
    rows = [(None, 1, "x"), ("", 2, "y"), ("a@b.cd " * 30000, 3, None), ("1" * 100000, 4, "z"), ("@" * 50000, 4, "z")]
    df = spark.createDataFrame(rows, "text string, doc_id long, spans string")
    got = personal_data(df).collect()
    assert sorted((r.doc_id, r.n_email) for r in got) == [(1, 0), (2, 0), (3, 30000), (4, 0), (4, 0)]
    clean = redact(df)
    assert clean.columns == df.columns
    texts = {r.doc_id: r.text for r in clean.where("doc_id < 4").collect()}
    assert texts == {1: None, 2: "", 3: "[EMAIL] " * 30000}
    assert personal_data(df.limit(0)).count() == redact(df.limit(0)).count() == 0

"""The tokenizer and the date rules agree with plain-Python readings of
their definitions on thousands of random strings (one Spark job each)."""

from __future__ import annotations

import datetime as dt
import random
import re
import unicodedata

from tonetide.functions import date_by_prefix, date_by_ymd, words

# Letters, digits, a combining mark, joiners, separators and an emoji, all of
# which Python and Java lower-case alike.
TEXT_ALPHABET = list("aZéÜßжΩ09²_'’.,- !?\n") + ["́", "😀"]
DATE_ALPHABET = list("0123456789-/.T: x")


def _kind(c: str) -> str:
    return unicodedata.category(c)[0]


def reference_words(text: str) -> list[str]:
    """Maximal runs of word characters, where a word character is a letter,
    mark, digit or underscore, or a joiner standing between two letters
    (apostrophe or period) or two digits (period, comma or apostrophe)."""
    t = text.lower()
    keep = []
    for i, c in enumerate(t):
        prev = _kind(t[i - 1]) if i > 0 else ""
        nxt = _kind(t[i + 1]) if i + 1 < len(t) else ""
        keep.append(
            _kind(c) in "LMN"
            or c == "_"
            or (c in "'’." and prev == nxt == "L")
            or (c in ".,'’" and prev == nxt == "N")
        )
    out, cur = [], ""
    for c, k in zip(t, keep):
        if k:
            cur += c
        elif cur:
            out.append(cur)
            cur = ""
    return out + ([cur] if cur else [])


def _valid(y: str, m: str, d: str) -> dt.date | None:
    try:
        return dt.date(int(y), int(m), int(d))
    except ValueError:
        return None


def reference_prefix(text: str | None) -> dt.date | None:
    m = re.match(r"([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})", text or "")
    return _valid(*m.groups()) if m else None


DIGITS = "0123456789"
WHITE = " \t\n\x0b\f\r"


def _digits(s: str, n: int) -> bool:
    return len(s) >= n and all(c in DIGITS for c in s[:n])


def reference_ymd(text: str | None) -> dt.date | None:
    """Leading white space, four digits, an optional non-digit, one or two
    digits, an optional non-digit, one or two digits, trailing white space.
    Among several splits the first is taken in the order a backtracking
    matcher tries them (separator taken before skipped, two digits before
    one); the date is checked only afterwards."""
    t = (text or "").lstrip(WHITE)
    if not _digits(t, 4):
        return None
    rest = t[4:]
    for sep0 in (1, 0):
        if sep0 and (not rest or rest[0] in DIGITS):
            continue
        r1 = rest[sep0:]
        for mlen in (2, 1):
            if not _digits(r1, mlen):
                continue
            r2 = r1[mlen:]
            for sep1 in (1, 0):
                if sep1 and (not r2 or r2[0] in DIGITS):
                    continue
                r3 = r2[sep1:]
                for dlen in (2, 1):
                    if _digits(r3, dlen) and all(c in WHITE for c in r3[dlen:]):
                        return _valid(t[:4], r1[:mlen], r3[:dlen])
    return None


def test_tokenizer_matches_reference(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choice(TEXT_ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(3000)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", words("t").alias("w")).collect()}
    bad = [(t, got[i], reference_words(t)) for i, t in enumerate(texts) if got[i] != reference_words(t)]
    assert bad[:3] == []


def test_date_rules_match_reference(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choice(DATE_ALPHABET) for _ in range(rng.randint(0, 14))) for _ in range(2000)]
    # Near-dates: a year and two short parts with random separators.
    def sep() -> str:
        return rng.choice(["", "-", "/", ".", " ", "x", "--"])

    for _ in range(2000):
        texts.append(
            rng.choice(["", " "])
            + str(rng.randint(1990, 2030))
            + sep()
            + str(rng.randint(0, 14)).zfill(rng.choice([1, 2]))
            + sep()
            + str(rng.randint(0, 33)).zfill(rng.choice([1, 2]))
            + rng.choice(["", " ", " 10:00", "T09:30:00Z", "7"])
        )
    # Near-dates in the prefix shape, with and without trailing text.
    for _ in range(1000):
        texts.append(
            f"{rng.randint(1990, 2030)}{rng.choice('-/')}{rng.randint(0, 13)}{rng.choice('-/')}"
            f"{str(rng.randint(0, 32)).zfill(rng.choice([1, 2]))}{rng.choice(['', '0', ' 10:00', 'x'])}"
        )
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: (r.p, r.y) for r in df.select("i", date_by_prefix("t").alias("p"), date_by_ymd("t").alias("y")).collect()}
    bad = [(t, got[i], (reference_prefix(t), reference_ymd(t))) for i, t in enumerate(texts)
           if got[i] != (reference_prefix(t), reference_ymd(t))]
    assert bad[:3] == []

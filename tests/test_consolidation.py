"""One current record per article from the feed and the export files.  All rows are
made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from tonetide.operators.quality import latest_per_key

DAYS = {"2019-01-05": dt.date(2019, 1, 5), " 20190106": dt.date(2019, 1, 6), "2019/2/7 10:00": dt.date(2019, 2, 7)}


def made_up_records(n: int) -> list[tuple]:
    rng = random.Random(n)
    times = [None, *(dt.datetime(2020, 1, d, 5) for d in (1, 2, 3))]
    return [
        (
            rng.choice([None, *range(n // 3)]), rng.choice([None, "", "soon", "2019-02-30", *DAYS, *DAYS]), rng.choice(["s", None]), "u",
            rng.choice("tT"), rng.choice(["c", "é", "\U0001f600", "￿", None]), rng.choice([" Sport\n", "sport", "\t", None]), "b",
            rng.choice([1.0, -0.5, float("nan"), None]), rng.choice(["Positive ", "neutral", ""]), "en", rng.choice(times),
        )
        for _ in range(n)
    ]


def cleaned(r: tuple) -> tuple | None:
    if r[0] is None or r[1] not in DAYS:
        return None
    r = [*r]
    r[1] = DAYS[r[1]]
    for i in (6, 9):
        r[i] = (r[i] or "").strip(" \t\r\n").lower() or None
    r[8] = None if r[8] != r[8] else r[8]
    return tuple(r)


def rank(r: tuple) -> list:
    """Null lowest; text by code point."""
    return [(v is not None, v if v is not None else 0) for v in (r[-1], *r[1:])]


def test_latest_record_per_key_with_null_keys(spark):
    rows = [(1, "a", 1), (1, "b", 2), (2, "c", None), (None, "d", 1), (None, "e", 3), (3, "f", 1), (3, "f", 1)]
    df = spark.createDataFrame(rows, "id int, text string, ingested_at int")
    assert sorted(r.text for r in latest_per_key(df).collect()) == ["b", "c", "e", "f"]

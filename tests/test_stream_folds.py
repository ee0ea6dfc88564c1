"""Score alerts and headline words of a stream, in batches of any size and across
restarts.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tonetide.operators import trends
from tonetide.schema import ARTICLE_SCHEMA
from tonetide.streaming import alerts, headlines, running

START = dt.datetime(2020, 1, 1, 20)


def feed(n: int = 900) -> list[tuple]:
    rng = random.Random(4)
    rows = []
    for i in range(n):
        score = rng.choice([None, float("nan"), 90.0, -40.5, *[float(rng.randint(-4, 5))] * 20])
        title = " ".join(rng.choice(["Rates", "the", "storm", *[f"w{rng.randrange(5000)}"] * 7]) for _ in range(6))
        date = rng.choice([None, "2019-12-30", "2020-01-02", "2020/2/3"])
        rows.append((i, date, "s", "u", rng.choice([title] * 9 + [None]), "c", rng.choice([None, "a"]), "b", score, "n", "en", START + dt.timedelta(minutes=17 * i)))
        if i % 50 == 0:
            rows.append(rows[-1])
    return rows


def in_parts(spark, tmp_path, rows, sizes, run):
    """Lands the rows as files of these sizes and runs the stream after each."""
    at = 0
    for k, size in enumerate([*sizes, len(rows)]):
        part = rows[at : at + size]
        if part:
            spark.createDataFrame(part, ARTICLE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{k}")
            run(running.article_stream(spark, f"{tmp_path}/in"))
        at += size


@pytest.mark.parametrize("sizes", [[], [1, 200, 15, 333]])
def test_alerts_depend_on_earlier_days_only(spark, tmp_path, sizes):
    rows, state = feed(), f"{tmp_path}/state"
    in_parts(spark, tmp_path, rows, sizes, lambda s: alerts.run_score_alerts(s, state))
    by_day = defaultdict(list)
    for r in rows:
        if r[8] is not None and r[8] == r[8]:
            by_day[r[11].date()].append(r)
    want, seen = [], []
    for day in sorted(by_day):
        if seen:
            q1, q3 = np.percentile(seen, [25, 75])
            low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            want += [(r[0], r[11], r[6], r[8], low, high) for r in by_day[day] if not low <= r[8] <= high]
        seen += [r[8] for r in by_day[day]]
    got = [tuple(r) for r in alerts.alerts(spark, state).collect()]
    assert len(want) > 20 and sorted(got, key=repr) == sorted(want, key=repr)
    stats = {r.month: r for r in trends.score_stats(trends.with_ymd_month(spark.createDataFrame(rows, ARTICLE_SCHEMA)), ["month"]).collect()}
    current = alerts.monthly_stats(spark, state).collect()
    assert len(current) == len(stats) == 4
    for r in current:
        assert r.median == stats[r.month].median
        assert (r.mean, r.sd) == pytest.approx((stats[r.month].mean, stats[r.month].sd))


@pytest.mark.parametrize("sizes", [[], [1, 200, 15, 333]])
def test_leading_words_keep_their_bounds(spark, tmp_path, sizes):
    rows, state, counters = feed(), f"{tmp_path}/state", 150
    stop = spark.createDataFrame([("the", "x")], "word string, lexicon string")
    in_parts(spark, tmp_path, rows, sizes, lambda s: headlines.run_headline_words(s, stop, state, counters))
    counts = defaultdict(Counter)
    for r in rows:
        counts[r[11].date()].update(w for w in (r[4] or "").lower().split() if w != "the")
    summary = headlines.current_state(spark, state, headlines.SUMMARY).collect()
    assert max(Counter(r.day for r in summary).values()) <= counters + 1
    got = {(r.day, r.word): r for r in headlines.leading_words(spark, state, share=0.03).collect()}
    assert any(len(c) > counters for c in counts.values())
    for day, words in counts.items():
        total = sum(words.values())
        assert {w for w, n in words.items() if n >= 0.04 * total} <= {w for d, w in got if d == day}
        for (d, w), r in got.items():
            if d == day:
                assert r.n_words == total and words[w] - total / (counters + 1) <= r.n <= words[w]


def test_nothing_has_landed(spark, tmp_path):
    (tmp_path / "in").mkdir()
    stream = running.article_stream(spark, f"{tmp_path}/in")
    stop = spark.createDataFrame([("the", "x")], "word string, lexicon string")
    alerts.run_score_alerts(stream, f"{tmp_path}/a")
    headlines.run_headline_words(stream, stop, f"{tmp_path}/h")
    assert alerts.alerts(spark, f"{tmp_path}/a").count() == alerts.monthly_stats(spark, f"{tmp_path}/a").count() == 0
    assert headlines.leading_words(spark, f"{tmp_path}/h").count() == 0

"""Phases of tone against every possible cut, and the words that change with them.
All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.tables import articles, write_tables
from tonetide.operators.shifts import daily_phases, phase_starts, phases
from tonetide.plans import stateful


def cheapest(days: list[list[float]]) -> list[int]:
    every = [s for d in days for s in d]
    mean = sum(every) / len(every)
    fee = 3 * sum((s - mean) ** 2 for s in every) / len(every) * math.log(len(every))
    found = []
    for k in range(len(days)):
        for rest in itertools.combinations(range(1, len(days)), k):
            cost = 0.0
            for a, b in itertools.pairwise([0, *rest, len(days)]):
                part = [s for d in days[a:b] for s in d]
                cost += fee + sum((s - sum(part) / len(part)) ** 2 for s in part)
            found.append((round(cost, 6), k, [0, *rest]))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(60))
def test_cheapest_of_all_cuts(seed):
    rng = random.Random(seed)
    level, days = 0, []
    for _ in range(rng.randint(1, 10)):
        level = rng.choice([level, level, level, -6, 0, 6])
        days.append([level + rng.choice([-1, 0, 0, 0.5, 1]) * (seed % 3) for _ in range(rng.randint(1, 12))])
    want = cheapest(days)
    n = np.array([len(d) for d in days], float)
    for offset in (0, 0.1, 1000):
        mean = np.array([np.mean(d) + offset for d in days])
        spread = sum(len(d) * np.var(d) for d in days)
        assert phase_starts(n, mean, spread) == want


def day(i: int) -> dt.date:
    return dt.date(2019, 1, 1) + dt.timedelta(days=i)


def test_planted_shifts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(0, 300, 2):
        for _ in range(8):
            rows.append((1, str(day(i)), None, "", (3 if 100 <= i < 180 else 0) + rng.choice([-1, 0, 1]), None))
            rows.append((1, str(day(i)), "flat", "", float(rng.choice([-1, 0, 1])), None))
    rows += [(1, "2019-02-03", "one", "", 5.0, None), (1, None, "one", "", 90.0, None), (1, "2019-02-04", "one", "", float("nan"), None)]
    rows = [(*r[:4], float(r[4]), r[5]) for r in rows]
    got = phases(daily_phases(articles(spark, rows), "category_level_1", F.to_date("date")), "category_level_1").collect()
    found = {(r[0], r.phase): r for r in got}
    assert len(got) == 5 and {r[0] for r in got} == {None, "flat", "one"}
    assert [(found[None, p].first_day, found[None, p].last_day) for p in (1, 2, 3)] == [
        (day(0), day(98)), (day(100), day(178)), (day(180), day(298))
    ]
    assert found[None, 1].change is None and found[None, 2].change == pytest.approx(3, abs=0.3)
    assert found[None, 2].n_scored == 320 and found["one", 1].avg_sentiment == 5


def test_words_that_change_with_a_shift(spark, tmp_path):
    rows = [
        (i, str(day(i // 10)), "a", "the flood rose" if i >= 200 else "the sun rose", (-2.0 if i >= 200 else 2.0) + i % 2, "neutral")
        for i in range(400)
    ]
    data = write_tables(spark, str(tmp_path), rows, ["the"])
    got = stateful.tone_shift_dates(spark, data, f"{tmp_path}/out").sort("phase").collect()
    assert [(r.first_day, r.n_scored) for r in got] == [(day(0), 200), (day(20), 200)]
    words = spark.read.parquet(f"{tmp_path}/out/words").sort("rank").collect()
    assert [tuple(r) for r in words] == [("a", 2, 1, "flood", 0, 200, "more"), ("a", 2, 2, "sun", 200, 0, "less")]


def test_no_articles(spark, tmp_path):
    data = write_tables(spark, str(tmp_path), [], ["the"])
    assert stateful.tone_shift_dates(spark, data, f"{tmp_path}/out").count() == 0

"""The approximate-quantile jobs stay within their stated rank error, and
their exact parts equal a brute-force computation."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from tonetide.functions.dates import date_by_ymd, month_floor
from tonetide.plans import outliers, trends


def scores_by_month(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/news_articles.parquet").select(
        month_floor(date_by_ymd("date")).alias("month"), "afinn_score"
    )
    groups = defaultdict(list)
    for month, score in df.collect():
        groups[month]
        if score is not None and not math.isnan(score):
            groups[month].append(score)
    return {m: sorted(v) for m, v in groups.items()}


def within_rank(value, xs, position, slack):
    """``value`` equals some ``xs[i]`` with ``|i - position| <= slack``."""
    return any(x == value and abs(i - position) <= slack for i, x in enumerate(xs))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_iqr_fences_within_one_percent(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    xs = sorted(x for v in scores_by_month(spark, data_dir).values() for x in v)
    n = len(xs)
    (row,) = outliers.approx_iqr_fences(spark, data_dir).collect()
    assert within_rank(row.q1, xs, 0.25 * (n - 1), 0.01 * n)
    assert within_rank(row.q3, xs, 0.75 * (n - 1), 0.01 * n)
    assert row.iqr == row.q3 - row.q1
    assert row.lower_bound == row.q1 - 1.5 * row.iqr
    assert row.upper_bound == row.q3 + 1.5 * row.iqr


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_monthly_stats_exact_parts_and_median_band(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    want = scores_by_month(spark, data_dir)
    got = {r.month: r for r in trends.approx_monthly_stats(spark, data_dir).collect()}
    assert got.keys() == want.keys()
    for month, xs in want.items():
        r, n = got[month], len(xs)
        assert r.n_scored == n
        if n == 0:
            assert (r.mean, r.median_approx, r.sd) == (None, None, None)
            continue
        mean = sum(xs) / n
        assert r.mean == pytest.approx(mean, rel=1e-12, abs=1e-12)
        if n < 2:
            assert r.sd is None
        else:
            sd = math.sqrt(sum((x - mean) ** 2 for x in xs) / (n - 1))
            assert r.sd == pytest.approx(sd, rel=1e-9, abs=1e-12)
        assert within_rank(r.median_approx, xs, (n - 1) / 2, max(1.0, 0.01 * n))

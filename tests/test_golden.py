"""Hand-checked results on a nine-row table."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.tables import GOLDEN_ROWS, GOLDEN_STOP_WORDS, write_tables
from tonetide.plans import outliers, periods, trends, words

D = dt.date


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")), GOLDEN_ROWS, GOLDEN_STOP_WORDS)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_category_month_sentiment_and_scale(spark, golden):
    got = {(r["category_level_1"], r["month"]): r for r in rows(trends.category_month_scaled(spark, golden))}
    assert set(got) == {
        ("economy", D(2019, 1, 1)),
        ("economy", D(2019, 2, 1)),
        ("economy", None),
        ("sport", D(2019, 1, 1)),
        ("sport", D(2019, 12, 1)),
        ("weather", D(2019, 3, 1)),
    }
    expected = {
        ("economy", D(2019, 1, 1)): (0.5, 0.512821),
        ("economy", D(2019, 2, 1)): (0.0, 0.5),
        ("economy", None): (1.0, 0.525641),
        ("sport", D(2019, 1, 1)): (2.0, 0.551282),
        ("sport", D(2019, 12, 1)): (19.5, 1.0),
    }
    for key, (avg, pos) in expected.items():
        assert got[key]["avg_sentiment"] == pytest.approx(avg)
        assert got[key]["fill_position"] == pytest.approx(pos, abs=1e-6)
    assert got[("weather", D(2019, 3, 1))]["avg_sentiment"] is None
    assert got[("weather", D(2019, 3, 1))]["fill_position"] is None


def test_month_axis_covers_gaps(spark, golden):
    axis = rows(trends.month_axis(spark, golden).orderBy("month"))
    assert [r["label"] for r in axis] == [
        "Jan 2019", "Feb 2019", "Mar 2019", "Apr 2019", "May 2019", "Jun 2019",
        "Jul 2019", "Aug 2019", "Sep 2019", "Oct 2019", "Nov 2019", "Dec 2019",
    ]


def test_label_share_stacks(spark, golden):
    got = {(r["category_level_1"], r["bing_sentiment"]): r for r in rows(trends.category_sentiment_share(spark, golden))}
    for cat in ("economy", "sport"):
        assert (got[(cat, "positive")]["count"], got[(cat, "positive")]["ymin"], got[(cat, "positive")]["ymax"]) == (2, 0, 0.5)
        assert (got[(cat, "neutral")]["proportion"], got[(cat, "neutral")]["ymin"], got[(cat, "neutral")]["ymax"]) == (0.25, 0.5, 0.75)
        assert (got[(cat, "negative")]["ymin"], got[(cat, "negative")]["ymax"]) == (0.75, 1.0)
    assert (got[("weather", "neutral")]["proportion"], got[("weather", "neutral")]["ymax"]) == (1.0, 1.0)


def test_daily_sentiment(spark, golden):
    got = {r["date"]: r["avg_afinn"] for r in rows(trends.daily_sentiment(spark, golden))}
    assert len(got) == 8
    assert got[D(2019, 1, 31)] == 2.0
    assert got[D(2019, 3, 10)] is None
    assert got[None] == 1.0


def test_monthly_stats_order_and_values(spark, golden):
    got = rows(trends.monthly_stats(spark, golden))
    assert [r["month"] for r in got] == [D(2019, 1, 1), D(2019, 2, 1), D(2019, 3, 1), D(2019, 12, 1), None]
    jan, feb, mar, dec, undated = got
    assert (jan["mean"], jan["median"]) == (1.0, 2.0)
    assert jan["sd"] == pytest.approx(3.605551, abs=1e-6)
    assert (feb["mean"], feb["median"], feb["sd"]) == (0.0, 0.0, None)
    assert (mar["mean"], mar["median"], mar["sd"]) == (None, None, None)
    assert dec["sd"] == pytest.approx(28.991378, abs=1e-6)
    assert (undated["mean"], undated["median"], undated["sd"]) == (1.0, 1.0, None)


def test_fences_and_outliers(spark, golden):
    (f,) = rows(outliers.iqr_fences(spark, golden))
    assert f == {"q1": -0.5, "q3": 3.0, "iqr": 3.5, "lower_bound": -5.75, "upper_bound": 8.25}
    assert [r["id"] for r in rows(outliers.score_outliers(spark, golden))] == [8]
    assert rows(outliers.outlier_count(spark, golden)) == [{"n_outliers": 1}]


def test_period_slice(spark, golden):
    got = {(r["period"], r["id"]) for r in rows(periods.period_slice(spark, golden))}
    assert got == {("jan_2019", i) for i in (1, 2, 3, 4)} | {("dec_2019", 7), ("dec_2019", 8)}


def test_word_counts_january(spark, golden):
    counts = rows(words.word_counts(spark, golden))
    assert sum(r["n"] for r in counts) == 12
    assert len(counts) == 11
    assert counts[0] == {"bing_sentiment": "positive", "word": "markets", "n": 2}


def test_comparison_terms_rank_by_separation(spark, golden):
    got = {(r["period"], r["word"]): r for r in rows(words.period_comparison(spark, golden))}
    expected = {
        ("jan_2019", "crash"): ("negative", 0.125, 2.0),
        ("jan_2019", "fall"): ("negative", 0.125, 2.0),
        ("jan_2019", "jobs"): ("negative", 0.125, 2.0),
        ("jan_2019", "gain"): ("positive", 1 / 12, 1.5),
        ("jan_2019", "great"): ("positive", 1 / 12, 1.5),
        ("jan_2019", "rally"): ("positive", 1 / 12, 1.5),
        ("jan_2019", "win"): ("positive", 1 / 12, 1.5),
        ("jan_2019", "markets"): ("positive", 1 / 24, 1.0),
        ("jan_2019", "match"): ("positive", 0.0, 0.5),
        ("jan_2019", "report"): ("positive", 0.0, 0.5),
        ("dec_2019", "cheer"): ("positive", 1 / 6, 2.0),
        ("dec_2019", "don't"): ("negative", 1 / 6, 2.0),
        ("dec_2019", "fans"): ("positive", 0.0, 0.5),
    }
    assert set(got) == set(expected)
    for key, (sentiment, score, weight) in expected.items():
        assert got[key]["sentiment"] == sentiment
        assert got[key]["score"] == pytest.approx(score)
        assert got[key]["weight"] == pytest.approx(weight)
    assert (got[("jan_2019", "markets")]["negative"], got[("jan_2019", "markets")]["positive"]) == (1, 2)


def test_monthly_comparison_skips_one_sided_month(spark, golden):
    months = {r["month"] for r in rows(words.monthly_comparison_terms(spark, golden))}
    assert months == {D(2019, 1, 1), D(2019, 12, 1)}


def test_category_iqr_fences(spark, golden):
    got = {r["category_level_1"]: r for r in rows(outliers.category_iqr_fences(spark, golden))}
    assert got["weather"]["n_scored"] == 0 and got["weather"]["q1"] is None and got["weather"]["n_outliers"] == 0
    sport = got["sport"]
    # sport scores: 2, -1, 40
    assert (sport["n_scored"], sport["q1"], sport["q3"]) == (3, 0.5, 21.0)
    assert sport["n_outliers"] == 0


def test_rolling_daily_sentiment_pools_the_trailing_week(spark, golden):
    got = {r["date"]: r for r in rows(trends.rolling_daily_sentiment(spark, golden))}
    # Undated rows have no window; every dated day appears once.
    assert set(got) == {
        D(2019, 1, 1), D(2019, 1, 15), D(2019, 1, 31), D(2019, 2, 1),
        D(2019, 3, 10), D(2019, 12, 1), D(2019, 12, 31),
    }
    # 2019-02-01 pools 01-31 (2.0 and an unscored row) with its own 0.0;
    # 01-15 lies outside its seven days.
    feb = got[D(2019, 2, 1)]
    assert (feb["n_articles"], feb["avg_afinn"], feb["n_scored_7d"]) == (1, 0.0, 2)
    assert feb["avg_afinn_7d"] == pytest.approx(1.0)
    # A day whose window holds no score has null means.
    march = got[D(2019, 3, 10)]
    assert (march["n_articles"], march["n_scored_7d"], march["avg_afinn"], march["avg_afinn_7d"]) == (1, 0, None, None)
    # A gap of a month does not pull December's first day towards older days.
    assert got[D(2019, 12, 1)]["avg_afinn_7d"] == pytest.approx(-1.0)


def test_source_month_sentiment_shares(spark, golden):
    got = rows(trends.source_month_sentiment(spark, golden))
    # Every golden row comes from one outlet, so it holds each month whole.
    assert {r["month"] for r in got} == {D(2019, 1, 1), D(2019, 2, 1), D(2019, 3, 1), D(2019, 12, 1), None}
    assert all(r["source"] == "Wire" and r["month_share"] == 1.0 for r in got)
    jan = next(r for r in got if r["month"] == D(2019, 1, 1))
    assert (jan["n_articles"], jan["n_scored"]) == (4, 3)
    assert jan["avg_sentiment"] == pytest.approx(1.0)


def test_label_score_agreement(spark, golden):
    from tonetide.plans import quality

    got = {(r.category_level_1, r.bing_sentiment, r.score_sign): (r.n, r.label_share)
           for r in quality.label_score_agreement(spark, golden).collect()}
    assert got == {
        ("economy", "positive", "positive"): (2, 1.0),
        ("economy", "negative", "negative"): (1, 1.0),
        ("economy", "neutral", "zero"): (1, 1.0),
        ("sport", "positive", "positive"): (2, 1.0),
        ("sport", "neutral", "missing"): (1, 1.0),
        ("sport", "negative", "negative"): (1, 1.0),
        ("weather", "neutral", "missing"): (1, 1.0),
    }

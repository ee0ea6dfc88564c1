"""Hand-checked delivery delays and the shift late records make, on rows
built here (all invented): on the 72-hour edge, just past it, ingested
before the publication day, undated, and dated only by the lenient rule."""

from __future__ import annotations

import datetime as dt

import pytest

from tonetide.plans import quality
from tonetide.schema import ARTICLE_SCHEMA

UTC = dt.timezone.utc
D = dt.date

ROWS = [
    # id, raw date, score, ingested at (UTC)
    (1, "2019-01-10", 2.0, dt.datetime(2019, 1, 10, 5, tzinfo=UTC)),
    (2, "2019-01-10", 4.0, dt.datetime(2019, 1, 13, 0, tzinfo=UTC)),
    (3, "2019-01-10", 10.0, dt.datetime(2019, 1, 13, 1, tzinfo=UTC)),
    (4, "2019-01-11", None, dt.datetime(2019, 1, 10, 23, tzinfo=UTC)),
    (5, None, 1.0, dt.datetime(2019, 1, 10, 0, tzinfo=UTC)),
    (6, "20190115", -2.0, dt.datetime(2019, 1, 15, 10, tzinfo=UTC)),
]


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("delivery"))
    rows = [(i, d, "Wire", "u", "t", "text", "c", "s", s, "positive", "en", ts) for i, d, s, ts in ROWS]
    spark.createDataFrame(rows, ARTICLE_SCHEMA).coalesce(1).write.parquet(f"{folder}/news_articles.parquet")
    return folder


def test_arrival_delay_profile(spark, feed):
    got = {r.month: r for r in quality.arrival_delay_profile(spark, feed).collect()}
    assert set(got) == {D(2019, 1, 1), None}
    jan = got[D(2019, 1, 1)]
    # delays in hours: 5, 72, 73, -1 and 10 (the last dated by the lenient rule)
    assert (jan.n_articles, jan.n_dated, jan.median_delay_hours, jan.max_delay_hours, jan.n_late) == (5, 5, 10.0, 73, 1)
    assert jan.p95_delay_hours == pytest.approx(72.8)
    assert jan.late_share == pytest.approx(0.2)
    undated = got[None]
    assert (undated.n_articles, undated.n_dated, undated.median_delay_hours, undated.n_late, undated.late_share) == (
        1, 0, None, 0, None,
    )


def test_late_record_shift(spark, feed):
    got = {(r.category_level_1, r.month): r for r in quality.late_record_shift(spark, feed).collect()}
    assert set(got) == {("c", D(2019, 1, 1)), ("c", None)}
    jan = got[("c", D(2019, 1, 1))]
    assert (jan.n_articles, jan.n_on_time) == (4, 3)
    assert jan.avg_sentiment == pytest.approx(16 / 3)
    assert jan.avg_on_time == pytest.approx(3.0)
    assert jan.shift == pytest.approx(16 / 3 - 3.0)
    # The heatmap month follows the strict rule only, so id 6 is undated here.
    undated = got[("c", None)]
    assert (undated.n_articles, undated.n_on_time, undated.avg_on_time, undated.shift) == (2, 0, None, None)
    assert undated.avg_sentiment == pytest.approx(-0.5)

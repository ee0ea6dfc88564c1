"""Date rules and tokenising on edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tonetide.functions import date_by_prefix, date_by_ymd, publication_day, words

D = dt.date

DATE_CASES = [
    ("2019-01-05", D(2019, 1, 5), D(2019, 1, 5)),
    ("2019/1/5", D(2019, 1, 5), D(2019, 1, 5)),
    ("20190105", None, D(2019, 1, 5)),
    ("2019.01.05", None, D(2019, 1, 5)),
    (" 2019-03-06 ", None, D(2019, 3, 6)),
    ("2019-01-31 10:00:00", D(2019, 1, 31), None),
    ("2019-07-23T19:27:00Z", D(2019, 7, 23), None),
    ("2019-02-30", None, None),
    ("2019", None, None),
    ("2019-01", None, None),
    ("06/07/2019", None, None),
    ("junk", None, None),
    ("", None, None),
    (None, None, None),
]


def test_date_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in DATE_CASES], "d string")
    got = df.select(
        "d", date_by_prefix("d").alias("p"), date_by_ymd("d").alias("y"), publication_day("d").alias("day")
    ).collect()
    for (text, p, y), row in zip(DATE_CASES, got):
        assert (row.p, row.y) == (p, y), text
        assert row.day == (p or y), text


TOKEN_CASES = [
    ("Don't stop: the U.S. economy's well-known 3.5% rise", "don't stop the u.s economy's well known 3.5 rise"),
    ("It’s 1,000.50 euros, COVID-19!", "it’s 1,000.50 euros covid 19"),
    ("Café ÜBER straße foo_bar", "café über straße foo_bar"),
    ("end.Next a@b.com http://x.org/p", "end.next a b.com http x.org p"),
    ("ΟΔΟΣ İstanbul", "οδος i̇stanbul"),
    ("   ...  ", ""),
    ("", ""),
]


def test_tokens(spark):
    df = spark.createDataFrame([(c[0],) for c in TOKEN_CASES] + [(None,)], "t string")
    got = [r.w for r in df.select(words("t").alias("w")).collect()]
    for (text, expected), w in zip(TOKEN_CASES, got):
        assert " ".join(w) == expected, text
    assert got[-1] is None


@pytest.mark.parametrize("text", ["a" * 100_000, "1," * 100_000 + "1"])
def test_long_tokens_are_one_word(spark, text):
    df = spark.createDataFrame([(text,)], "t string")
    (row,) = df.select(F.size(words("t")).alias("n"), F.length(words("t")[0]).alias("len")).collect()
    assert row.n == 1 and row.len == len(text)


def test_hours_after_day_start(spark):
    from tonetide.functions import hours_after_day_start

    utc = dt.timezone.utc
    rows = [
        (dt.datetime(2019, 1, 5, 23, 59, 59, tzinfo=utc), D(2019, 1, 5), 23),
        (dt.datetime(2019, 1, 8, 0, 0, 0, tzinfo=utc), D(2019, 1, 5), 72),
        (dt.datetime(2019, 1, 4, 23, 30, 0, tzinfo=utc), D(2019, 1, 5), -1),
        (None, D(2019, 1, 5), None),
        (dt.datetime(2019, 1, 5, 1, 0, 0, tzinfo=utc), None, None),
    ]
    df = spark.createDataFrame([r[:2] for r in rows], "ts timestamp, day date")
    got = [r.h for r in df.select(hours_after_day_start("ts", "day").alias("h")).collect()]
    assert got == [r[2] for r in rows]


def test_stop_words_by_lexicon(spark, test_data_dir):
    from tonetide.sources.articles import read_stop_words

    data_dir = f"{test_data_dir}/sf0.001"
    table = spark.read.parquet(f"{data_dir}/stop_words.parquet")
    everything = {r.word for r in read_stop_words(spark, data_dir).collect()}
    assert everything == {r.word for r in table.select("word").distinct().collect()}
    core = {r.word for r in read_stop_words(spark, data_dir, ["core"]).collect()}
    assert core == {r.word for r in table.where("lexicon = 'core'").collect()}
    assert core < everything


def test_period_months_cover_every_touched_month():
    from tonetide.operators.periods import DEFAULT_PERIODS, period_months

    assert period_months() == [D(2019, 1, 1), D(2019, 12, 1)] and len(DEFAULT_PERIODS) == 2
    across = period_months([("winter", "2019-11-15", "2020-02-03"), ("again", "2019-12-01", "2019-12-31")])
    assert across == [D(2019, 11, 1), D(2019, 12, 1), D(2020, 1, 1), D(2020, 2, 1)]
    assert period_months([("one_day", "2020-02-29", "2020-02-29")]) == [D(2020, 2, 1)]

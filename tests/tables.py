"""Small article tables built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tonetide.schema import ARTICLE_SCHEMA

T0 = dt.datetime(2020, 1, 1, 12, 0, 0)


def articles(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Article rows from (id, date, category, content, score, label)
    tuples; the other feed columns get simple filler values."""
    full = [
        (i, d, "Wire", f"https://wire.example/{i}", f"t{i}", c, cat, "sub", s, lab, "en", T0 + dt.timedelta(hours=k))
        for k, (i, d, cat, c, s, lab) in enumerate(rows)
    ]
    return spark.createDataFrame(full, ARTICLE_SCHEMA)


def write_tables(spark: SparkSession, folder: str, rows: list[tuple], stop_words: list[str]) -> str:
    articles(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/news_articles.parquet")
    spark.createDataFrame([(w, "core") for w in stop_words], "word string, lexicon string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(f"{folder}/stop_words.parquet")
    return folder


# Nine invented articles covering null dates, scores and text, both periods
# and a month with neither positive nor negative articles.
GOLDEN_ROWS = [
    (1, "2019-01-01", "economy", "The markets rally, markets gain.", 4.0, "positive"),
    (2, "2019-01-15", "economy", "Markets crash and jobs fall", -3.0, "negative"),
    (3, "2019-01-31", "sport", "A great win", 2.0, "positive"),
    (4, "2019-01-31", "sport", "The match report", None, "neutral"),
    (5, "2019-02-01", "economy", "Rates hold", 0.0, "neutral"),
    (6, "2019-03-10", "weather", None, None, "neutral"),
    (7, "2019-12-01", "sport", "Fans don't cheer", -1.0, "negative"),
    (8, "2019-12-31", "sport", "Fans cheer, cheer!", 40.0, "positive"),
    (9, None, "economy", "Undated note", 1.0, "positive"),
]
GOLDEN_STOP_WORDS = ["a", "and", "the"]

"""Files and rows that arrive late, twice or under odd names.  All rows and files
are made up for the test."""

from __future__ import annotations

import os
import re
import shutil
import time

from pyspark.sql import functions as F

from tests.tables import GOLDEN_ROWS
from tonetide.plans import stateful
from tonetide.schema import ARTICLE_COLUMNS, ARTICLE_SCHEMA
from tonetide.sources.store import write_article_store
from tonetide.streaming import running, upsert
from tonetide.streaming.csv_load import load_new_exports, read_loaded

HEADER = ",".join(ARTICLE_COLUMNS) + "\n"


def record(i: int, score: str = "1", more: str = "") -> str:
    return f"{i},2019-01-01,s,u,t,c,a,b,{score},positive,en,2019-01-01T00:00:00Z{more}\n"


def articles(spark, ids, day="2019-01-02 05:00:00"):
    rows = [(i, "2019-01-01", "s", "u", "t", "c", "a", "b", 1.0, "positive", "en", None) for i in ids]
    return spark.createDataFrame(rows, ARTICLE_SCHEMA).withColumn("ingested_at", F.lit(day).cast("timestamp"))


def one_file(df, path: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}.parts")
    (part,) = [f for f in os.listdir(f"{path}.parts") if f.endswith(".parquet")]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    shutil.copy(f"{path}.parts/{part}", path)


def age(path, days: int) -> None:
    then = time.time() - days * 86400
    os.utime(path, (then, then))


def test_csv_file_with_an_old_time_stamp_is_loaded(spark, tmp_path):
    landing, table = tmp_path / "landing", str(tmp_path / "table")
    landing.mkdir()
    (landing / "new.csv").write_text(HEADER + record(1))
    load_new_exports(spark, str(landing), table)
    (landing / "old.csv").write_text(HEADER + record(2))
    age(landing / "old.csv", 10)
    for _ in range(2):
        load_new_exports(spark, str(landing), table)
        assert sorted(r.id for r in read_loaded(spark, table).collect()) == [1, 2]


def test_article_file_with_an_old_time_stamp_is_streamed(spark, tmp_path):
    folder, state = str(tmp_path / "feed"), str(tmp_path / "state")
    one_file(articles(spark, [1]), f"{folder}/a.parquet")
    shutil.rmtree(f"{folder}/a.parquet.parts")
    stateful.label_count_stream(spark, running.article_stream(spark, folder), state)
    one_file(articles(spark, [2, 3]), f"{tmp_path}/b.parquet")
    shutil.copy(f"{tmp_path}/b.parquet", f"{folder}/b.parquet")
    age(f"{folder}/b.parquet", 10)
    assert stateful.label_count_stream(spark, running.article_stream(spark, folder), state).first()["count"] == 3


def test_single_file_table_is_counted_once_and_anew_when_replaced(spark, tmp_path):
    data = str(tmp_path / "data")
    one_file(articles(spark, [1, 2]), f"{data}/news_articles.parquet")
    os.makedirs(f"{data}/copy")
    shutil.copy(f"{data}/news_articles.parquet", f"{data}/copy/news_articles.parquet")
    assert stateful.stream_label_counts(spark, data).first()["count"] == 2
    one_file(articles(spark, range(5)), f"{data}/news_articles.parquet")
    spark.catalog.refreshByPath(f"{data}/news_articles.parquet")
    assert stateful.stream_label_counts(spark, data).first()["count"] == 5


def test_day_that_grew_is_merged_again(spark, tmp_path):
    store = str(tmp_path)
    for ids, day in ((2, "2019-01-02"), (5, "2019-01-02"), (5, "2019-01-02"), (1, "2019-01-03")):
        upsert.merge_daily_batches(spark, articles(spark, range(ids), f"{day} 05:00:00"), store)
    assert [r.n_articles for r in upsert.read_daily(spark, store).collect()] == [6]


def test_store_is_replaced_whatever_the_session_overwrites(spark, tmp_path):
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        df = articles(spark, [1])
        write_article_store(df, str(tmp_path / "store"))
        got = write_article_store(df.withColumn("date", F.lit("2019-05-01")), str(tmp_path / "store"))
        assert [str(r.month) for r in got.collect()] == ["2019-05-01"]
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_comparison_words_split_the_text_once(spark, tmp_path):
    from tonetide.plans import words

    rows = [(i, d, "s", "u", "t", c, k, k, s, lab, "en", None) for i, d, k, c, s, lab in GOLDEN_ROWS]
    path = str(tmp_path)
    spark.createDataFrame(rows, ARTICLE_SCHEMA).repartition(6).write.parquet(f"{path}/news_articles.parquet")
    spark.createDataFrame([("the", "core")], "word string, lexicon string").write.parquet(f"{path}/stop_words.parquet")
    for job in (words.comparison_terms, words.period_comparison):
        query = job(spark, path)._jdf.queryExecution()
        query.executedPlan().execute().count()
        # The class totals take their counts from the shuffle of the word counts.
        assert re.search(r"ReusedExchange \[[^]]*word#[^]]*count#", query.executedPlan().toString())

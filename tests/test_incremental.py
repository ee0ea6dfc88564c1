"""Streaming aggregates, the per-day upsert and the CSV loader survive
restarts: state resumes, nothing is lost and nothing is counted twice."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tonetide.operators import labels, terms, trends
from tonetide.plans import stateful
from tonetide.sources.articles import read_stop_words
from tonetide.streaming import running, upsert
from tonetide.schema import CATEGORY, LABEL


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture()
def odd(test_data_dir):
    return f"{test_data_dir}/odd"


def land_parts(spark, src, folder, parts, start, stop):
    """Writes arrival files ``start``..``stop - 1`` of ``src`` split by
    ingest time into ``parts`` files."""
    staged = src.withColumn("__part", F.ntile(parts).over(_arrival_order()))
    for p in range(start, stop):
        staged.where(F.col("__part") == p + 1).drop("__part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def _arrival_order():
    from pyspark.sql import Window

    return Window.orderBy("ingested_at", "id")


def test_label_count_stream_resumes(spark, odd, tmp_path):
    src = spark.read.parquet(f"{odd}/news_articles.parquet")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    land_parts(spark, src, landing, 4, 0, 2)
    first = stateful.label_count_stream(spark, running.article_stream(spark, landing, max_files_per_trigger=1), state)
    assert sum(r["count"] for r in first.collect()) < src.count()
    land_parts(spark, src, landing, 4, 2, 4)
    for _ in range(2):
        got = stateful.label_count_stream(spark, running.article_stream(spark, landing, max_files_per_trigger=1), state)
        assert multiset(got) == multiset(labels.label_counts(src, [CATEGORY, LABEL]))


def test_category_month_and_word_streams(spark, odd, tmp_path):
    src = spark.read.parquet(f"{odd}/news_articles.parquet")
    landing = str(tmp_path / "landing")
    land_parts(spark, src, landing, 3, 0, 3)
    stream = running.article_stream(spark, landing, max_files_per_trigger=2)
    cells = stateful.category_month_stream(spark, stream, str(tmp_path / "s1"))
    expected = trends.category_month_sentiment(src)
    got = {(r[0], r[1]): r[2] for r in cells.collect()}
    want = {(r[0], r[1]): r[2] for r in expected.collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert (got[k] is None and v is None) or got[k] == pytest.approx(v)

    stop = read_stop_words(spark, odd)
    counts = stateful.word_count_stream(spark, running.article_stream(spark, landing), stop, str(tmp_path / "s2"))
    from tonetide.functions.dates import month_floor, publication_day

    dated = src.withColumn("month", month_floor(publication_day("date")))
    batch = terms.word_counts(terms.remove_stop_words(terms.tokens(dated, keep=["month", LABEL]), stop), ["month", LABEL])
    assert multiset(counts) == multiset(batch.select("month", LABEL, "word", "n"))


def test_empty_stream_gives_no_rows(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    got = stateful.label_count_stream(spark, running.article_stream(spark, str(landing)), str(tmp_path / "s"))
    assert got.count() == 0 and got.columns == [CATEGORY, LABEL, "count"]


def test_daily_upsert_is_idempotent_and_incremental(spark, odd, tmp_path):
    src = spark.read.parquet(f"{odd}/news_articles.parquet")
    store = str(tmp_path / "store")
    days = sorted(r[0] for r in src.select(upsert.utc_day("ingested_at")).distinct().collect())
    cut = days[len(days) // 2]
    early = src.where(upsert.utc_day("ingested_at") < F.lit(cut))
    upsert.merge_daily_batches(spark, early, store)
    upsert.merge_daily_batches(spark, src, store)
    upsert.merge_daily_batches(spark, src, store)
    # Two runs merged something; the third found nothing new.
    runs = sorted(r[0] for r in spark.read.parquet(f"{store}/{upsert.BATCHES}").select(upsert.RUN).distinct().collect())
    assert runs == [1, 2]
    got = {r["date"]: r for r in upsert.read_daily(spark, store).collect()}
    s = F.nanvl("afinn_score", F.lit(None).cast("double"))
    from tonetide.functions.dates import date_by_ymd

    want = src.groupBy(date_by_ymd("date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"), F.count(s).alias("k"), F.sum(s).alias("s")
    )
    want = {r["date"]: r for r in want.collect()}
    assert got.keys() == want.keys()
    for d, w in want.items():
        assert (got[d]["n_articles"], got[d]["n_scored"]) == (w["n"], w["k"])
        assert got[d]["score_sum"] == pytest.approx(w["s"]) if w["s"] is not None else got[d]["score_sum"] is None


@pytest.mark.parametrize("merged_before", [False, True])
def test_daily_upsert_is_completed_after_a_failed_write(spark, odd, tmp_path, monkeypatch, merged_before):
    src = spark.read.parquet(f"{odd}/news_articles.parquet")
    store = str(tmp_path / "store")
    if merged_before:
        first = src.agg(F.min(upsert.utc_day("ingested_at"))).first()[0]
        upsert.merge_daily_batches(spark, src.where(upsert.utc_day("ingested_at") == F.lit(first)), store)

    def lost(*args):
        raise RuntimeError("executors lost")

    with monkeypatch.context() as m:
        m.setattr(upsert, "write_daily", lost)
        with pytest.raises(RuntimeError):
            upsert.merge_daily_batches(spark, src, store)
    for _ in range(2):
        upsert.merge_daily_batches(spark, src, store)
        assert sum(r["n_articles"] for r in upsert.read_daily(spark, store).collect()) == src.count()
    # The second of these runs had nothing left to write.
    tables = spark.read.parquet(f"{store}/{upsert.DAILY}").select(upsert.RUN).distinct().count()
    assert tables == 1 + merged_before


def test_running_aggregate_snapshots_fold_updates(spark, odd, tmp_path):
    src = spark.read.parquet(f"{odd}/news_articles.parquet")
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    keys, count = [CATEGORY, LABEL], [F.count(F.lit(1)).alias("count")]
    expected = multiset(labels.label_counts(src, keys))

    def run():
        stream = running.article_stream(spark, landing, max_files_per_trigger=1)
        schema = running.run_running_aggregate(stream, keys, count, state, compact_every=2)
        return running.current_result(spark, state, keys, ["count"], schema)

    land_parts(spark, src, landing, 5, 0, 3)
    run()
    land_parts(spark, src, landing, 5, 3, 5)
    got = run()
    # Five one-file batches: snapshots after batches 1 and 3, batch 4 read as an update.
    snaps = spark.read.parquet(f"{state}/{running.SNAPSHOTS}").select(running.UPTO).distinct().collect()
    assert sorted(r[0] for r in snaps) == [1, 3]
    assert multiset(got) == expected
    # The latest snapshot alone is the whole result up to its batch.
    upto3 = spark.read.parquet(f"{state}/{running.SNAPSHOTS}/{running.UPTO}=3")
    assert sum(r["count"] for r in upto3.collect()) < src.count()

"""Every job runs on empty tables and returns its columns with no rows, or
the one summary row its definition asks for."""

from __future__ import annotations

import pytest

from tonetide import cli
from tonetide.plans import stateful

ONE_ROW = {"overall_stats", "iqr_fences", "approx_iqr_fences", "outlier_count"}


@pytest.fixture(scope="module")
def empty(spark, test_data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for table in ("news_articles", "stop_words"):
        src = spark.read.parquet(f"{test_data_dir}/sf0.001/{table}.parquet")
        src.limit(0).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(cli.BATCH_JOBS))
def test_batch_job_on_empty_tables(spark, empty, name):
    rows = cli.BATCH_JOBS[name](spark, empty).collect()
    if name == "column_null_profile":
        assert len(rows) == 12 and all(r.non_null == 0 and r.nulls == 0 for r in rows)
    elif name in ONE_ROW:
        assert len(rows) == 1
    else:
        assert rows == []


def test_writing_jobs_on_empty_tables(spark, empty, tmp_path):
    report = {r.output: r.n_rows for r in stateful.sentiment_trends_report(spark, empty, str(tmp_path / "r")).collect()}
    assert report == {name: 0 for name in stateful.REPORT_OUTPUTS}
    assert stateful.daily_sentiment_upsert(spark, empty, str(tmp_path / "u")).collect() == []
    assert stateful.build_article_store(spark, empty, str(tmp_path / "s")).collect() == []

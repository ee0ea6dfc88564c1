"""The article store: stored rows, and period jobs that read only the
month folders they need."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.compare import diff
from tonetide.plans import stateful, words


def test_stored_period_comparison_reads_two_months(spark, test_data_dir, tmp_path):
    data_dir = f"{test_data_dir}/odd"
    store_dir = str(tmp_path / "store")
    stored = stateful.build_article_store(spark, data_dir, store_dir)
    assert stored.count() == spark.read.parquet(f"{data_dir}/news_articles.parquet").count()

    from_store = words.stored_period_comparison(spark, store_dir, data_dir)
    scans = [
        line for line in from_store._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line
    ]
    store_scans = [s for s in scans if "store" in s]
    assert store_scans and all("PartitionFilters: [" in s and "month" in s.split("PartitionFilters")[1] for s in store_scans)
    assert all("title" not in s for s in store_scans)

    a = [tuple(r) for r in from_store.collect()]
    b = [tuple(r) for r in words.period_comparison(spark, data_dir).collect()]
    assert a and diff(a, b) == []


def test_store_months_hold_their_rows(spark, test_data_dir, tmp_path):
    data_dir = f"{test_data_dir}/odd"
    store_dir = str(tmp_path / "store")
    stateful.build_article_store(spark, data_dir, store_dir)
    jan = spark.read.parquet(store_dir).where(F.col("month") == F.lit("2019-01-01").cast("date"))
    assert jan.count() > 0
    assert jan.where(F.trunc("pub_date", "month") != F.col("month")).count() == 0

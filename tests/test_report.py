"""The full report writes each table exactly as its own job computes it,
and a rerun replaces its output."""

from __future__ import annotations

from tests.compare import diff
from tonetide.plans import outliers, stateful, trends, words

OWN_JOBS = {
    "category_month": trends.category_month_sentiment,
    "label_mix": trends.category_sentiment_share,
    "daily": trends.daily_sentiment,
    "monthly_stats": trends.monthly_stats,
    "outliers": outliers.score_outliers,
    "comparison_terms": words.period_comparison,
}


def test_report_tables_equal_their_jobs_and_rerun_replaces(spark, test_data_dir, tmp_path):
    data_dir = f"{test_data_dir}/odd"
    out = str(tmp_path / "report")
    first = {r.output: r.n_rows for r in stateful.sentiment_trends_report(spark, data_dir, out).collect()}
    assert list(first) == stateful.REPORT_OUTPUTS
    for name, job in OWN_JOBS.items():
        expected = job(spark, data_dir)
        written = spark.read.parquet(f"{out}/{name}").select(*expected.columns)
        assert first[name] == expected.count(), name
        assert diff([tuple(r) for r in written.collect()], [tuple(r) for r in expected.collect()]) == [], name
    again = {r.output: r.n_rows for r in stateful.sentiment_trends_report(spark, data_dir, out).collect()}
    assert again == first

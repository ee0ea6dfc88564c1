"""The command line runs jobs and writes their tables."""

from __future__ import annotations

from tests.compare import diff
from tonetide import cli
from tonetide.plans import trends


def test_list_names_every_batch_job(capsys):
    assert cli.main(["list"]) == 0
    names = capsys.readouterr().out.split()
    assert "category_month_sentiment" in names and "outlet_comparison_terms" in names
    assert len(names) == len(cli.BATCH_JOBS)


def test_job_writes_its_table(spark, test_data_dir, tmp_path):
    data_dir, out = f"{test_data_dir}/sf0.001", str(tmp_path / "heatmap")
    assert cli.main(["job", "category_month_sentiment", "--data", data_dir, "--out", out], spark) == 0
    written = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert diff(written, [tuple(r) for r in trends.category_month_sentiment(spark, data_dir).collect()]) == []


def test_report_and_upsert_commands(spark, test_data_dir, tmp_path, capsys):
    data_dir = f"{test_data_dir}/sf0.001"
    assert cli.main(["report", "--data", data_dir, "--out", str(tmp_path / "r")], spark) == 0
    assert cli.main(["upsert", "--data", data_dir, "--store", str(tmp_path / "u")], spark) == 0
    out = capsys.readouterr().out
    assert "comparison_terms:" in out and "per-day table holds" in out


def test_stream_store_and_csv_commands(spark, test_data_dir, tmp_path, capsys):
    data_dir = f"{test_data_dir}/sf0.001"
    landing = tmp_path / "landing"
    landing.mkdir()
    # An invented export file with one record.
    (landing / "a.csv").write_text(
        "id,date,source,url,title,content,category_level_1,category_level_2,afinn_score,bing_sentiment,lang,ingested_at\n"
        "1,2019-01-05,W,u,t,text,cat,sub,2,positive,en,2019-01-06T00:00:00\n"
    )
    assert cli.main(["stream", "label_counts", "--data", data_dir, "--state", str(tmp_path / "s")], spark) == 0
    assert cli.main(["store", "--data", data_dir, "--out", str(tmp_path / "store")], spark) == 0
    assert cli.main(["load-csv", "--landing", str(landing), "--table", str(tmp_path / "t")], spark) == 0
    out = capsys.readouterr().out
    assert "label_counts:" in out and "article store written" in out and "holds 1 records" in out


def test_custom_period_equals_that_month_of_the_monthly_comparison(spark, test_data_dir, tmp_path):
    import datetime as dt

    from pyspark.sql import functions as F

    from tonetide.plans import words

    data_dir, out = f"{test_data_dir}/sf0.01", str(tmp_path / "feb")
    args = ["job", "period_comparison", "--data", data_dir, "--out", out, "--period", "feb_2019:2019-02-01:2019-02-28"]
    assert cli.main(args, spark) == 0
    got = spark.read.parquet(out)
    assert {r.period for r in got.select("period").distinct().collect()} == {"feb_2019"}
    monthly = words.monthly_comparison_terms(spark, data_dir).where(F.col("month") == F.lit(dt.date(2019, 2, 1)))
    cols = ["word", "sentiment", "score", "weight"]
    assert diff([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in monthly.select(*cols).collect()]) == []


def test_periods_rejected_where_a_job_takes_none(spark, test_data_dir, tmp_path):
    args = ["job", "daily_sentiment", "--data", f"{test_data_dir}/sf0.001", "--out", str(tmp_path / "d"),
            "--period", "x:2019-01-01:2019-01-31"]
    assert cli.main(args, spark) == 2


def test_job_writes_headed_csv(spark, test_data_dir, tmp_path):
    data_dir, out = f"{test_data_dir}/sf0.001", str(tmp_path / "monthly")
    assert cli.main(["job", "monthly_stats", "--data", data_dir, "--out", out, "--format", "csv"], spark) == 0
    back = spark.read.options(header="true", nullValue="NA", inferSchema="true").csv(out)
    assert back.columns == ["month", "mean", "median", "sd"]
    assert back.count() == trends.monthly_stats(spark, data_dir).count()


def test_long_list_describes_every_job(capsys):
    assert cli.main(["list", "--long"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(cli.BATCH_JOBS)
    assert all(": " in line and len(line.split(": ", 1)[1]) > 10 for line in lines)


def test_period_argument_is_checked(capsys):
    import pytest

    assert cli._period("q1:2020-01-01:2020-03-31") == ("q1", "2020-01-01", "2020-03-31")
    for bad in ["q1:2020-03-31:2020-01-01", "q1:2020-01-01", "q1:2020-13-01:2020-12-31"]:
        with pytest.raises(SystemExit):
            cli.main(["job", "period_slice", "--data", "d", "--out", "o", "--period", bad])
    capsys.readouterr()

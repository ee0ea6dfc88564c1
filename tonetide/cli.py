"""Command line for running tonetide jobs on a cluster.

    python -m tonetide list
    python -m tonetide job category_month_sentiment --data /data/news --out /shared/out/heatmap
    python -m tonetide job period_comparison --data /data/news --out /shared/out/words \
        --period q1_2020:2020-01-01:2020-03-31 --period q1_2021:2021-01-01:2021-03-31
    python -m tonetide report --data /data/news --out /shared/reports/news
    python -m tonetide store --data /data/news --out /shared/news_store
    python -m tonetide upsert --data /data/news --store /shared/daily
    python -m tonetide stream word_counts --data /data/news --state /shared/streams/words
    python -m tonetide load-csv --landing /landing/exports --table /shared/articles_from_csv

The Spark session comes from the environment (``spark-submit`` options or
``spark-defaults.conf``); nothing here sets cluster options.  ``job`` writes
the job's table as Parquet (or headed CSV), replacing earlier output; the other commands
write where their jobs always write and print a short summary.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tonetide.plans import exports, outliers, periods, quality, stateful, themes, trends, words
from tonetide.sources.csv_exports import EXPORT_WRITE_OPTIONS

# Batch jobs of (spark, data_dir), by name.
BATCH_JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(module, name)
    for module, names in [
        (
            trends,
            [
                "category_month_sentiment", "category_month_scaled", "month_axis", "category_month_grid",
                "category_sentiment_counts", "category_sentiment_share", "category_month_label_share",
                "monthly_label_share", "daily_sentiment", "daily_sentiment_by_category",
                "rolling_daily_sentiment", "source_month_sentiment", "monthly_stats", "category_monthly_stats",
                "approx_monthly_stats", "overall_stats", "outlet_category_month_sentiment", "category_month_change",
                "outlet_tone_bias", "sentiment_change_drivers",
            ],
        ),
        (
            outliers,
            [
                "iqr_fences", "approx_iqr_fences", "score_outliers", "outlier_count", "monthly_outlier_counts",
                "outliers_by_category_label", "monthly_stats_without_outliers", "category_iqr_fences",
            ],
        ),
        (
            quality,
            [
                "parse_dates", "date_parse_report", "column_null_profile", "dedupe_redeliveries",
                "label_score_agreement", "arrival_delay_profile", "late_record_shift",
            ],
        ),
        (periods, ["period_slice", "period_label_mix", "period_shift_by_category"]),
        (
            words,
            [
                "article_tokens", "content_words", "word_counts", "term_matrix", "comparison_terms",
                "period_comparison", "monthly_comparison_terms", "category_comparison_terms",
                "outlet_comparison_terms", "top_words_per_sentiment", "category_themes",
                "predict_sentiment_labels", "recurring_phrases",
            ],
        ),
        (themes, ["article_themes"]),
    ]
    for name in names
}

STREAMS = {
    "category_month": stateful.stream_category_month_sentiment,
    "label_counts": stateful.stream_label_counts,
    "word_counts": stateful.stream_word_counts,
}


def _period(text: str) -> tuple[str, str, str]:
    """NAME:FIRST:LAST with ISO days, both ends included."""
    try:
        name, first, last = text.split(":")
        if dt.date.fromisoformat(first) > dt.date.fromisoformat(last):
            raise ValueError
    except ValueError:
        raise argparse.ArgumentTypeError(f"expected NAME:FIRST:LAST with ISO days in order, got {text!r}")
    return name, first, last


def _accepts_periods(job: Callable[..., DataFrame]) -> bool:
    return "chosen" in inspect.signature(job).parameters


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m tonetide", description="Sentiment-trend jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    listing = sub.add_parser("list", help="list the batch jobs")
    listing.add_argument("--long", action="store_true", help="add each job's one-line description")
    job = sub.add_parser("job", help="run one batch job and write its table (Parquet or CSV)")
    job.add_argument("name", choices=sorted(BATCH_JOBS), metavar="NAME", help="a job shown by list")
    job.add_argument("--data", required=True, help="folder holding news_articles.parquet and stop_words.parquet")
    job.add_argument("--out", required=True, help="output folder, replaced")
    job.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="parquet, or headed CSV in the export dialect (missing values as NA) for charting tools",
    )
    job.add_argument(
        "--period",
        action="append",
        type=_period,
        metavar="NAME:FIRST:LAST",
        help="a period for the period jobs (repeatable; default January and December 2019)",
    )
    report = sub.add_parser("report", help="write the six chart tables")
    report.add_argument("--data", required=True)
    report.add_argument("--out", required=True)
    store = sub.add_parser("store", help="store the feed partitioned by month, dates parsed")
    store.add_argument("--data", required=True)
    store.add_argument("--out", required=True)
    upsert = sub.add_parser("upsert", help="merge new ingest days into the per-day table")
    upsert.add_argument("--data", required=True)
    upsert.add_argument("--store", required=True)
    stream = sub.add_parser("stream", help="bring a running aggregate up to date")
    stream.add_argument("name", choices=sorted(STREAMS))
    stream.add_argument("--data", required=True)
    stream.add_argument("--state", required=True)
    load = sub.add_parser("load-csv", help="load newly landed CSV export files, each once")
    load.add_argument("--landing", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--by-month", action="store_true", help="write an article store partitioned by month")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name in sorted(BATCH_JOBS):
            summary = " ".join((BATCH_JOBS[name].__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name}: {summary}" if args.long else name)
        return 0
    spark = spark or SparkSession.builder.appName(f"tonetide {args.command}").getOrCreate()
    if args.command == "job":
        job = BATCH_JOBS[args.name]
        if args.period and not _accepts_periods(job):
            print(f"{args.name} takes no periods", file=sys.stderr)
            return 2
        df = job(spark, args.data, args.period) if args.period else job(spark, args.data)
        if args.format == "csv":
            df.write.mode("overwrite").options(**EXPORT_WRITE_OPTIONS).csv(args.out)
        else:
            df.write.mode("overwrite").parquet(args.out)
        print(f"{args.name}: written to {args.out}")
    elif args.command == "report":
        for row in stateful.sentiment_trends_report(spark, args.data, args.out).collect():
            print(f"{row.output}: {row.n_rows} rows")
    elif args.command == "store":
        stateful.build_article_store(spark, args.data, args.out)
        print(f"article store written to {args.out}")
    elif args.command == "upsert":
        days = stateful.daily_sentiment_upsert(spark, args.data, args.store)
        print(f"per-day table holds {days.count()} days")
    elif args.command == "stream":
        result = STREAMS[args.name](spark, args.data, args.state)
        print(f"{args.name}: {result.count()} keys")
    elif args.command == "load-csv":
        load = exports.incremental_csv_store if args.by_month else exports.incremental_csv_load
        table = load(spark, args.landing, args.table)
        print(f"article table holds {table.count()} records")
    return 0


if __name__ == "__main__":
    sys.exit(main())

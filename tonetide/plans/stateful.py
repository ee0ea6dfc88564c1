"""Jobs that write or keep state: the article store, the full report, the
per-day upsert table and the streaming aggregates.

Each job writes under a folder it is given, or, by default, under its own
folder in the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Default folders are keyed by job and input, so a rerun over the same input
finds its earlier state: reports are replaced, streams and upserts resume.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.dates import date_by_ymd, month_floor, publication_day
from tonetide.functions.scores import clean_score
from tonetide.operators import history, labels, outliers, periods, shifts, terms, trends
from tonetide.operators.joins import join_on_keys
from tonetide.plans import words
from tonetide.schema import ARTICLE_COLUMNS, CATEGORY, CONTENT, DATE, LABEL, SCORE
from tonetide.shared import job_dir
from tonetide.sources import store
from tonetide.sources.articles import articles_path, read_articles, read_stop_words
from tonetide.streaming import alerts, headlines, running, upsert

# Bump when the layout of stored state changes, so old state is not resumed.
STATE_VERSION = "3"


def state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The default folder of ``job`` over ``data_dir`` under the shared folder."""
    return job_dir(spark, job, key=f"{STATE_VERSION}:{data_dir}")


def build_article_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validates the feed and stores it once, partitioned by month."""
    folder = out_dir or state_folder(spark, "article_store", data_dir)
    return store.write_article_store(read_articles(spark, data_dir), folder)


def article_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stores every version of each article and returns them; ``history.as_of`` gives the
    articles as they stood at a chosen moment."""
    folder = out_dir or state_folder(spark, "article_history", data_dir)
    history.article_versions(read_articles(spark, data_dir).select(*ARTICLE_COLUMNS)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


#: Periods whose outlier fences are asked for by default.
FENCE_PERIODS = [*periods.DEFAULT_PERIODS, ("year_2019", "2019-01-01", "2019-12-31")]


def period_outlier_fences(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, chosen: Sequence[tuple[str, str, str]] = FENCE_PERIODS
) -> DataFrame:
    """Outlier fences of the ``chosen`` periods (name, first and last day), from stored
    daily summaries, which ``outliers.fences_from_summaries`` can answer other periods from
    without reading articles again."""
    folder = out_dir or state_folder(spark, "score_summaries", data_dir)
    outliers.score_summaries(read_articles(spark, data_dir), publication_day(DATE)).write.mode("overwrite").parquet(folder)
    return outliers.fences_from_summaries(spark.read.parquet(folder), chosen)


def tone_shift_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The phases between which each category's tone shifts, from scores inside the
    outlier fences.  Writes them under ``out_dir`` as ``phases``, and as ``words`` those
    that became more or less common with each shift."""
    folder = out_dir or state_folder(spark, "tone_shift_dates", data_dir)
    articles = read_articles(spark, data_dir)
    fences = outliers.iqr_fences(articles)
    bounds = [fences.select(c).scalar() for c in ("lower_bound", "upper_bound")]
    usual = articles.where(clean_score(SCORE).between(*bounds))
    shifts.daily_phases(usual, CATEGORY, publication_day(DATE)).write.mode("overwrite").parquet(f"{folder}/days")
    days = spark.read.parquet(f"{folder}/days")
    shifts.phases(days, CATEGORY).write.mode("overwrite").parquet(f"{folder}/phases")
    # Only categories with a shift have their text read.
    shifted = spark.read.parquet(f"{folder}/phases").where("phase = 2").select(CATEGORY)
    dated = join_on_keys(usual, shifted, [CATEGORY], "left_semi").select(
        CATEGORY, publication_day(DATE).alias("day"), CONTENT
    )
    words_used = terms.remove_stop_words(terms.tokens(dated, keep=[CATEGORY, "day"]), read_stop_words(spark, data_dir))
    shifts.shifted_words(words_used, days, CATEGORY).write.mode("overwrite").parquet(f"{folder}/words")
    return spark.read.parquet(f"{folder}/phases")


# ---------------------------------------------------------------- report

REPORT_OUTPUTS = ["category_month", "label_mix", "daily", "monthly_stats", "outliers", "comparison_terms"]


def report_tables(articles: DataFrame, stop_words: DataFrame) -> dict[str, DataFrame]:
    """The six chart-ready tables of the analysis, from one load of each input."""
    daily = trends.mean_score(articles.withColumn(DATE, date_by_ymd(DATE)), [DATE], out="avg_afinn")
    monthly = trends.score_stats(trends.with_ymd_month(articles), ["month"]).orderBy(
        F.col("month").asc_nulls_last()
    )
    sliced = periods.period_slice(articles.select(DATE, LABEL, CONTENT))
    return {
        "category_month": trends.category_month_sentiment(articles),
        "label_mix": labels.stacked_shares(labels.label_counts(articles, [CATEGORY, LABEL]), [CATEGORY]),
        "daily": daily,
        "monthly_stats": monthly,
        "outliers": outliers.score_outliers(articles, outliers.iqr_fences(articles)),
        "comparison_terms": words.comparison_by_period(sliced, stop_words),
    }


def sentiment_trends_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole analysis in one run.

    Reads the articles and stop words once, writes the six tables as Parquet
    under ``out_dir`` (replacing earlier output) and returns one row per
    table with its row count, counted from what was written.

    The six writes are independent Spark jobs submitted together from a
    thread pool, so the scheduler interleaves their tasks: the small final
    stages of one table (a global quantile, a top-k) run beside the scans of
    the others instead of leaving the cluster idle between jobs.
    """
    folder = out_dir or state_folder(spark, "sentiment_trends_report", data_dir)
    articles = read_articles(spark, data_dir)
    tables = report_tables(articles, read_stop_words(spark, data_dir))
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        writes = [
            pool.submit(df.write.mode("overwrite").parquet, f"{folder}/{name}")
            for name, df in tables.items()
        ]
        for w in writes:
            w.result()
    counts = [
        spark.read.parquet(f"{folder}/{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("output"), "n_rows"
        )
        for name in REPORT_OUTPUTS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


# ---------------------------------------------------------------- upsert

def daily_sentiment_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merges the feed into the stored per-day table, one ingest day per
    batch, skipping batches merged before; returns the stored table."""
    folder = store_dir or state_folder(spark, "daily_sentiment_upsert", data_dir)
    upsert.merge_daily_batches(spark, read_articles(spark, data_dir), folder)
    return upsert.read_daily(spark, folder).select("date", "n_articles", "n_scored", "score_sum", "avg_afinn")


# ---------------------------------------------------------------- streams

def _single_file(spark: SparkSession, data_dir: str) -> str | None:
    """Size and modification time of the article table if it is one file, None
    if it is a folder of part files.  Which of the two it is shows in the path of
    the file one row comes from, so no file list is brought to the driver."""
    path = articles_path(data_dir)
    file = spark.read.parquet(path).select("_metadata.*").first()
    if file is None or not file["file_path"].rstrip("/").endswith("/" + path.rsplit("/", 1)[1]):
        return None
    return f"{file['file_size']}:{file['file_modification_time'].timestamp()}"


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article table as a stream: a folder of part files is streamed as
    it is; a table stored as one file is streamed from its folder, filtered
    by name (a streaming source needs a folder)."""
    path = articles_path(data_dir)
    folder, name = path.rsplit("/", 1)
    if _single_file(spark, data_dir):
        return running.article_stream(spark, folder, file_glob=name)
    return running.article_stream(spark, path)


def _stream_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """As ``state_folder``; a table that is one file gets new state when the
    file is replaced, as nothing of the old one still counts."""
    version = _single_file(spark, data_dir)
    return state_folder(spark, job, f"{data_dir}:{version}" if version else data_dir)


def stream_category_month_sentiment(
    spark: SparkSession, data_dir: str, state_dir: str | None = None
) -> DataFrame:
    """Category-by-month mean score kept current as articles stream in."""
    folder = state_dir or _stream_folder(spark, "stream_category_month_sentiment", data_dir)
    return category_month_stream(spark, _stream(spark, data_dir), folder)


def category_month_stream(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    s = clean_score(SCORE)
    keyed = trends.with_prefix_month(stream)
    schema = running.run_running_aggregate(
        keyed, [CATEGORY, "month"], [F.count(s).alias("n_scored"), F.sum(s).alias("score_sum")], state_dir
    )
    cur = running.current_result(spark, state_dir, [CATEGORY, "month"], ["n_scored", "score_sum"], schema)
    return cur.select(
        CATEGORY, "month", F.try_divide(F.col("score_sum"), F.col("n_scored")).alias("avg_sentiment")
    )


def stream_label_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Articles per category and label kept current as articles stream in."""
    folder = state_dir or _stream_folder(spark, "stream_label_counts", data_dir)
    return label_count_stream(spark, _stream(spark, data_dir), folder)


def label_count_stream(spark: SparkSession, stream: DataFrame, state_dir: str) -> DataFrame:
    schema = running.run_running_aggregate(
        stream, [CATEGORY, LABEL], [F.count(F.lit(1)).alias("count")], state_dir
    )
    return running.current_result(spark, state_dir, [CATEGORY, LABEL], ["count"], schema)


def stream_word_counts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Monthly content-word counts per label kept current as articles stream in."""
    folder = state_dir or _stream_folder(spark, "stream_word_counts", data_dir)
    return word_count_stream(spark, _stream(spark, data_dir), read_stop_words(spark, data_dir), folder)


def word_count_stream(spark: SparkSession, stream: DataFrame, stop_words: DataFrame, state_dir: str) -> DataFrame:
    dated = stream.withColumn("month", month_floor(publication_day(DATE)))
    word_rows = terms.remove_stop_words(terms.tokens(dated, keep=["month", LABEL]), stop_words)
    schema = running.run_running_aggregate(
        word_rows, ["month", LABEL, "word"], [F.count(F.lit(1)).alias("n")], state_dir
    )
    return running.current_result(spark, state_dir, ["month", LABEL, "word"], ["n"], schema)


def stream_score_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Articles whose score was unusual by what had arrived on earlier days, flagged as
    they stream in.  ``alerts.monthly_stats`` reads the current monthly statistics from
    the same state."""
    folder = state_dir or _stream_folder(spark, "stream_score_alerts", data_dir)
    alerts.run_score_alerts(_stream(spark, data_dir), folder)
    return alerts.alerts(spark, folder)


def stream_headline_words(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """The words that lead each arrival day's headlines, kept current as articles
    stream in."""
    folder = state_dir or _stream_folder(spark, "stream_headline_words", data_dir)
    headlines.run_headline_words(_stream(spark, data_dir), read_stop_words(spark, data_dir), folder)
    return headlines.leading_words(spark, folder)

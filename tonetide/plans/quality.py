"""Jobs that check the article feed: date parsing, missing values,
re-deliveries, agreement of score and label, and how late records arrive
and how much that moves the published figures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.dates import (
    date_by_prefix,
    date_by_ymd,
    hours_after_day_start,
    month_floor,
    publication_day,
)
from tonetide.functions.scores import clean_score
from tonetide.operators import labels, quality
from tonetide.schema import CATEGORY, DATE, ID, INGESTED_AT, LABEL, SCORE
from tonetide.sources.articles import read_articles


def label_score_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sign of the lexicon score lines up with the sentiment label,
    per category.

    score_sign is positive, zero or negative for a score, missing for a null
    or NaN one.  One row per observed category, label (both exact text, null
    their own value) and sign, with n its rows and label_share its share of
    the category's rows under that label, so a label whose articles mostly
    score the other way stands out.
    """
    s = clean_score(SCORE)
    sign = (
        F.when(s.isNull(), F.lit("missing"))
        .when(s > 0, F.lit("positive"))
        .when(s < 0, F.lit("negative"))
        .otherwise(F.lit("zero"))
    )
    counts = labels.label_counts(
        read_articles(spark, data_dir).withColumn("score_sign", sign), [CATEGORY, LABEL, "score_sign"], out="n"
    )
    return labels.with_share(counts, [CATEGORY, LABEL], count="n", out="label_share")


# Records arriving more than this many hours after their publication day
# began count as late.
LATE_AFTER_HOURS = 72


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after publication the feed delivers articles, per month.

    The delay of a record is the whole hours from the start (UTC) of its
    publication day (rule P, else rule Y) to its ingested_at.  One row per
    publication month, null its own month: n_articles all its rows; n_dated
    those with a publication day; the exact median and 95th percentile and
    the maximum of their delays; n_late those later than
    ``LATE_AFTER_HOURS`` hours, and late_share their share of n_dated.  Whole
    hours keep the exact percentiles' per-value counts small however large
    the feed.  The profile shows how long a streaming aggregate must keep
    state open for late records.
    """
    day = publication_day(DATE)
    hours = hours_after_day_start(INGESTED_AT, day)
    df = read_articles(spark, data_dir).select(month_floor(day).alias("month"), hours.alias("delay"))
    return df.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("delay").alias("n_dated"),
        F.median("delay").alias("median_delay_hours"),
        F.percentile("delay", 0.95).alias("p95_delay_hours"),
        F.max("delay").alias("max_delay_hours"),
        F.count(F.when(F.col("delay") > LATE_AFTER_HOURS, 1)).alias("n_late"),
    ).withColumn("late_share", F.try_divide(F.col("n_late"), F.col("n_dated")))


def late_record_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much records delivered late move each heatmap cell.

    Cells are those of ``category_month_sentiment`` (category and month by
    rule P, nulls their own values).  A record is on time when it arrived at
    most ``LATE_AFTER_HOURS`` whole hours after the start (UTC) of its
    publication day; records without a day are never on time.  Per cell:
    n_articles and avg_sentiment over all records, n_on_time and
    avg_on_time over the on-time ones (scores skipping null and NaN), and
    shift = avg_sentiment - avg_on_time, the change the late records made.
    """
    day = date_by_prefix(DATE)
    on_time = F.coalesce(hours_after_day_start(INGESTED_AT, day) <= LATE_AFTER_HOURS, F.lit(False))
    s = clean_score(SCORE)
    df = read_articles(spark, data_dir).select(
        CATEGORY, month_floor(day).alias("month"), s.alias("score"), on_time.alias("on_time")
    )
    return (
        df.groupBy(CATEGORY, "month")
        .agg(
            F.count(F.lit(1)).alias("n_articles"),
            F.avg("score").alias("avg_sentiment"),
            F.count(F.when(F.col("on_time"), 1)).alias("n_on_time"),
            F.avg(F.when(F.col("on_time"), F.col("score"))).alias("avg_on_time"),
        )
        .withColumn("shift", F.col("avg_sentiment") - F.col("avg_on_time"))
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both date rules per row, and the month they give (P first)."""
    return read_articles(spark, data_dir).select(
        ID,
        DATE,
        date_by_prefix(DATE).alias("date_prefix"),
        date_by_ymd(DATE).alias("date_ymd"),
    ).withColumn("month", month_floor(F.coalesce("date_prefix", "date_ymd")))


def date_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw dates each parsing rule accepts."""
    return quality.date_parse_report(read_articles(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present and missing values per column of the feed."""
    return quality.null_profile(read_articles(spark, data_dir))


def dedupe_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered record of each article id."""
    df = read_articles(spark, data_dir)
    return quality.latest_per_key(df).select(*df.columns)

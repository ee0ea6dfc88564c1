"""Jobs over the scored articles: category and month trends, label mixes,
daily series and score statistics.

Every job takes a Spark session and the folder holding the ``news_articles``
Parquet table and returns a lazy DataFrame.  Only the columns a job uses are
read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.dates import date_by_ymd, month_floor, publication_day
from tonetide.functions.scores import clean_score
from tonetide.operators import labels, trends
from tonetide.schema import CATEGORY, DATE, LABEL, SCORE, SOURCE
from tonetide.sources.articles import read_articles


def category_month_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per category and month: the heatmap's cells."""
    return trends.category_month_sentiment(read_articles(spark, data_dir))


def category_month_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heatmap cells with their position on a colour scale diverging at 0."""
    return trends.scale_diverging(category_month_sentiment(spark, data_dir))


def month_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month of the heatmap's range with its axis label."""
    months = trends.with_prefix_month(read_articles(spark, data_dir)).select("month")
    return trends.month_axis(months)


def category_month_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full category-by-month grid, empty cells included, with counts."""
    return trends.category_month_grid(read_articles(spark, data_dir))


def category_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles per category and sentiment label."""
    return labels.label_counts(read_articles(spark, data_dir), [CATEGORY, LABEL])


def category_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix per category as stacked proportions: the bar chart's data."""
    return labels.stacked_shares(category_sentiment_counts(spark, data_dir), [CATEGORY])


def category_month_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix per category and month (month of the publication day)."""
    df = read_articles(spark, data_dir).withColumn("month", month_floor(publication_day(DATE)))
    counts = labels.label_counts(df, [CATEGORY, "month", LABEL])
    return labels.with_share(counts, [CATEGORY, "month"])


def monthly_label_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix per month over all categories."""
    df = read_articles(spark, data_dir).withColumn("month", month_floor(publication_day(DATE)))
    return labels.with_share(labels.label_counts(df, ["month", LABEL]), ["month"])


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per publication day (rule Y): the line chart's data."""
    df = read_articles(spark, data_dir).withColumn(DATE, date_by_ymd(DATE))
    return trends.mean_score(df, [DATE], out="avg_afinn")


ROLLING_DAYS = 7


def rolling_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publication day's mean score (rule Y) beside the mean over the
    trailing seven calendar days, that day included.

    The trailing mean pools every scored row of the window (it is not a mean
    of daily means), so a thin day weighs as little as it should; days
    without articles are absent and leave their slot in the window empty.
    """
    df = read_articles(spark, data_dir).withColumn(DATE, date_by_ymd(DATE))
    s = clean_score(SCORE)
    daily = df.where(F.col(DATE).isNotNull()).groupBy(DATE).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(s).alias("n_scored"),
        F.sum(s).alias("score_sum"),
    )
    window = trends.trailing_sums(
        daily, ROLLING_DAYS, sums=["n_scored", "score_sum"], keep=["n_articles", "n_scored", "score_sum"]
    )
    return window.select(
        DATE,
        "n_articles",
        F.try_divide(F.col("score_sum"), F.col("n_scored")).alias("avg_afinn"),
        F.col("n_scored_window").cast("bigint").alias("n_scored_7d"),
        F.try_divide(F.col("score_sum_window"), F.col("n_scored_window")).alias("avg_afinn_7d"),
    )


def source_month_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and mean score per outlet and publication month.

    month is that of the publication day (rule P, else rule Y), null its own
    month; outlets are exact text, null its own outlet.  month_share is the
    outlet's share of the month's articles, so an outlet that dominates a
    month, and with it the month's mean, stands out.  Rows are reduced per
    outlet and month inside each task first, so a hot outlet costs one
    partial row per task.
    """
    df = read_articles(spark, data_dir).withColumn("month", month_floor(publication_day(DATE)))
    s = clean_score(SCORE)
    counts = df.groupBy(SOURCE, "month").agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(s).alias("n_scored"),
        F.avg(s).alias("avg_sentiment"),
    )
    share = labels.with_share(counts, ["month"], count="n_articles", out="month_share")
    return share.select(SOURCE, "month", "n_articles", "n_scored", "avg_sentiment", "month_share")


def outlet_category_month_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and mean score per outlet, category and month, to tell an
    outlet's own tone from its mix of categories."""
    return trends.with_prefix_month(read_articles(spark, data_dir)).groupBy(SOURCE, CATEGORY, "month").agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg(clean_score(SCORE)).alias("avg_sentiment")
    )


def category_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each category's mean score from one month to the next."""
    return trends.month_change(category_month_sentiment(spark, data_dir), [CATEGORY])


def outlet_tone_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more positively each outlet reports than others do on the same
    category in the same month."""
    return trends.tone_bias(read_articles(spark, data_dir))


def daily_sentiment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles and mean score per category and publication day (rule Y)."""
    df = read_articles(spark, data_dir).withColumn(DATE, date_by_ymd(DATE))
    return df.groupBy(CATEGORY, DATE).agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg(clean_score(SCORE)).alias("avg_afinn")
    )


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and sample deviation per month (rule Y), in month
    order with the undated month last."""
    df = trends.with_ymd_month(read_articles(spark, data_dir))
    return trends.score_stats(df, ["month"]).orderBy(F.col("month").asc_nulls_last())


def category_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and sample deviation per category and month."""
    df = trends.with_ymd_month(read_articles(spark, data_dir))
    return trends.score_stats(df, [CATEGORY, "month"], n_scored="n_scored")


def approx_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics with an approximate median, for very large inputs."""
    df = trends.with_ymd_month(read_articles(spark, data_dir))
    return trends.score_stats(df, ["month"], n_scored="n_scored", approx_median=True).select(
        "month", "n_scored", "mean", "median_approx", "sd"
    )


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the score over all articles."""
    s = clean_score(SCORE)
    return read_articles(spark, data_dir).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(s).alias("n_scored"),
        F.avg(s).alias("mean"),
        F.median(s).alias("median"),
        F.stddev_samp(s).alias("sd"),
        F.min(s).alias("min_score"),
        F.max(s).alias("max_score"),
    )


def sentiment_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the mean score moved because categories changed their tone or because
    coverage moved between them."""
    return trends.change_drivers(read_articles(spark, data_dir))

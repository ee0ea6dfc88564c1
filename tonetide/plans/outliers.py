"""Jobs over score outliers: exact and approximate interquartile-range
fences, the rows outside them, and their breakdowns by month, category and
label.  Global fences are one-row aggregates read as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.scores import clean_score
from tonetide.operators import outliers, trends
from tonetide.schema import CATEGORY, LABEL, SCORE
from tonetide.sources.articles import read_articles


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global exact quartiles and the 1.5 x IQR fences."""
    return outliers.iqr_fences(read_articles(spark, data_dir))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global fences from approximate quartiles."""
    return outliers.iqr_fences(read_articles(spark, data_dir), approx=True)


def score_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole article rows strictly outside the global fences."""
    articles = read_articles(spark, data_dir)
    return outliers.score_outliers(articles, outliers.iqr_fences(articles))


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of article rows outside the global fences."""
    return score_outliers(spark, data_dir).agg(F.count(F.lit(1)).alias("n_outliers"))


def monthly_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and global outliers below and above the fences per month (rule Y)."""
    articles = read_articles(spark, data_dir)
    fences = outliers.iqr_fences(articles)
    return outliers.count_outliers(trends.with_ymd_month(articles), fences, ["month"])


def outliers_by_category_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global outliers below and above the fences per category and label."""
    articles = read_articles(spark, data_dir)
    fences = outliers.iqr_fences(articles)
    low, high = outliers.outside_fences(articles, fences)
    return (
        articles.where(low | high)
        .groupBy(CATEGORY, LABEL)
        .agg(F.count(F.when(low, 1)).alias("n_low"), F.count(F.when(high, 1)).alias("n_high"))
    )


def monthly_stats_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statistics over the scores inside the global fences."""
    articles = read_articles(spark, data_dir)
    fences = outliers.iqr_fences(articles)
    lo = fences.select("lower_bound").scalar()
    hi = fences.select("upper_bound").scalar()
    s = clean_score(SCORE)
    kept = F.when(s.between(lo, hi), s)
    df = trends.with_ymd_month(articles).withColumn("__kept", kept)
    return trends.score_stats(df, ["month"], score="__kept", n_scored="n_kept")


def category_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences and outlier counts within each category."""
    return outliers.grouped_iqr_fences(read_articles(spark, data_dir), [CATEGORY])

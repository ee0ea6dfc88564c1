"""Jobs over comparison periods (January and December 2019 unless others
are given): the articles of each period, their label mix, and the change of
mean score per category.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tonetide.operators import labels, periods
from tonetide.schema import ARTICLE_COLUMNS, CATEGORY, LABEL
from tonetide.sources.articles import read_articles


def period_slice(
    spark: SparkSession, data_dir: str, chosen: Sequence[tuple[str, str, str]] = periods.DEFAULT_PERIODS
) -> DataFrame:
    """Articles of each period, labelled by period: January and December
    2019 unless ``chosen`` names others as (name, first day, last day)."""
    return periods.period_slice(read_articles(spark, data_dir).select(*ARTICLE_COLUMNS), chosen)


def period_label_mix(
    spark: SparkSession, data_dir: str, chosen: Sequence[tuple[str, str, str]] = periods.DEFAULT_PERIODS
) -> DataFrame:
    """Label mix per category in each comparison period."""
    sliced = period_slice(spark, data_dir, chosen)
    counts = labels.label_counts(sliced, ["period", CATEGORY, LABEL])
    return labels.with_share(counts, ["period", CATEGORY])


def period_shift_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of mean score per category from January to December 2019."""
    first, second = periods.DEFAULT_PERIODS[0][0], periods.DEFAULT_PERIODS[1][0]
    return periods.period_shift(period_slice(spark, data_dir), first, second)

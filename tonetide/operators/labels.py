"""Sentiment-label counts and mixes.

Counting is a hash aggregate with a map-side partial step.  Shares need the
total of their group, taken with a window over the already aggregated rows
(a handful per group), so only tiny rows move for it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonetide.schema import LABEL


def label_counts(df: DataFrame, keys: Sequence[str], out: str = "count") -> DataFrame:
    """Rows per observed key combination, repeats included."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def with_share(
    counts: DataFrame, group: Sequence[str], count: str = "count", out: str = "proportion"
) -> DataFrame:
    """Adds each row's share of its group's total count."""
    w = Window.partitionBy(*group)
    return counts.withColumn(out, F.col(count) / F.sum(count).over(w))


def stacked_shares(
    counts: DataFrame, group: Sequence[str], label: str = LABEL, count: str = "count"
) -> DataFrame:
    """Shares stacked from 0 to 1 within each group.

    The stack order is a null label first, then labels in descending
    code-point order (positive, neutral, negative).  Edges come from running
    counts divided by the total, so the top edge of each group is exactly 1.
    """
    total = F.sum(count).over(Window.partitionBy(*group))
    running = F.sum(count).over(
        Window.partitionBy(*group)
        .orderBy(F.col(label).desc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        counts.withColumn("__total", total)
        .withColumn("__running", running)
        .select(
            *counts.columns,
            (F.col(count) / F.col("__total")).alias("proportion"),
            ((F.col("__running") - F.col(count)) / F.col("__total")).alias("ymin"),
            (F.col("__running") / F.col("__total")).alias("ymax"),
        )
    )

"""Comparison periods: slicing articles into named date ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonetide.functions.dates import publication_day
from tonetide.functions.scores import clean_score
from tonetide.schema import CATEGORY, DATE, SCORE

# The two comparison periods: name, first day, last day (both included).
DEFAULT_PERIODS: list[tuple[str, str, str]] = [
    ("jan_2019", "2019-01-01", "2019-01-31"),
    ("dec_2019", "2019-12-01", "2019-12-31"),
]


def period_slice(
    df: DataFrame,
    periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS,
    date: str = DATE,
    out: str = "period",
    day: Column | None = None,
) -> DataFrame:
    """One row per input row and period containing its publication day
    (rule P, else rule Y, unless ``day`` gives it already parsed); rows with
    no day are in no period.  Periods may overlap: the matching periods are
    generated per row, no join needed."""
    if day is None:
        day = publication_day(date)
    ranges = F.array(
        *[
            F.struct(
                F.lit(name).alias("name"),
                F.lit(dt.date.fromisoformat(lo)).alias("lo"),
                F.lit(dt.date.fromisoformat(hi)).alias("hi"),
            )
            for name, lo, hi in periods
        ]
    )
    matched = F.filter(ranges, lambda p: day.between(p["lo"], p["hi"]))
    cols = df.columns
    return df.select(F.explode(matched).alias("__p"), *cols).select(
        F.col("__p.name").alias(out), *cols
    )


def period_months(periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS) -> list[dt.date]:
    """First days of every calendar month that some period touches."""
    months: set[dt.date] = set()
    for _, lo, hi in periods:
        m, last = dt.date.fromisoformat(lo).replace(day=1), dt.date.fromisoformat(hi)
        while m <= last:
            months.add(m)
            m = (m + dt.timedelta(days=32)).replace(day=1)
    return sorted(months)


def stored_period_slice(
    store: DataFrame,
    periods: Sequence[tuple[str, str, str]] = DEFAULT_PERIODS,
    out: str = "period",
    pub_date: str = "pub_date",
    month: str = "month",
) -> DataFrame:
    """:func:`period_slice` over the article store (see
    ``tonetide.sources.store``): the stored publication day is used as is,
    and a filter on the ``month`` partition column lets Spark list and read
    only the month folders the periods touch, so the rest of the text is
    never read."""
    pruned = store.where(F.col(month).isin(period_months(periods)))
    return period_slice(pruned, periods, out=out, day=F.col(pub_date))


def period_shift(sliced: DataFrame, first: str, second: str, period: str = "period") -> DataFrame:
    """Per category: rows and mean score in two periods, and the change."""
    s = clean_score(SCORE)
    in_first = F.col(period) == first
    in_second = F.col(period) == second
    return (
        sliced.groupBy(CATEGORY)
        .agg(
            F.count(F.when(in_first, 1)).alias("n_jan"),
            F.count(F.when(in_second, 1)).alias("n_dec"),
            F.avg(F.when(in_first, s)).alias("mean_jan"),
            F.avg(F.when(in_second, s)).alias("mean_dec"),
        )
        .withColumn("change", F.col("mean_dec") - F.col("mean_jan"))
    )

"""Sentiment trends: grouped means, exact statistics and the heatmap grid.

All aggregates are hash aggregates with a map-side partial step, so a hot
category or month is reduced inside each task before anything is shuffled.
Null keys stay as their own group and categories are compared as exact text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonetide.functions.dates import date_by_prefix, date_by_ymd, month_floor, month_label
from tonetide.functions.scores import clean_score
from tonetide.schema import CATEGORY, DATE, SCORE, SOURCE


def with_prefix_month(df: DataFrame, date: str = DATE, out: str = "month") -> DataFrame:
    """Adds ``out``: the month of the date read by rule P."""
    return df.withColumn(out, month_floor(date_by_prefix(date)))


def with_ymd_month(df: DataFrame, date: str = DATE, out: str = "month") -> DataFrame:
    """Adds ``out``: the month of the date read by rule Y."""
    return df.withColumn(out, month_floor(date_by_ymd(date)))


def mean_score(
    df: DataFrame, keys: Sequence[str], score: str = SCORE, out: str = "avg_sentiment"
) -> DataFrame:
    """Mean score per group, skipping null and NaN; a group with no score
    left still appears, with a null mean."""
    return df.groupBy(*keys).agg(F.avg(clean_score(score)).alias(out))


def score_stats(
    df: DataFrame,
    keys: Sequence[str],
    score: str = SCORE,
    n_scored: str | None = None,
    approx_median: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """Mean, median and sample standard deviation of the score per group.

    The median is exact by default.  Spark's exact percentile keeps one
    count per distinct value and group, which stays small for lexicon
    scores; ``approx_median`` switches to ``percentile_approx`` (rank error
    at most ``1 / accuracy`` of the group size) for continuous measures.
    """
    s = clean_score(score)
    median = (
        F.percentile_approx(s, 0.5, accuracy).alias("median_approx")
        if approx_median
        else F.median(s).alias("median")
    )
    aggs: list[Column] = []
    if n_scored:
        aggs.append(F.count(s).alias(n_scored))
    aggs += [F.avg(s).alias("mean"), median, F.stddev_samp(s).alias("sd")]
    return df.groupBy(*keys).agg(*aggs)


def category_month_sentiment(articles: DataFrame) -> DataFrame:
    """Mean score per category and month (month by rule P)."""
    return mean_score(with_prefix_month(articles), [CATEGORY, "month"])


def month_change(cells: DataFrame, keys: Sequence[str], value: str = "avg_sentiment") -> DataFrame:
    """Adds ``previous_avg``, the group's value in the calendar month directly
    before, and ``change``.  Gaps aren't bridged; rows without a month go."""
    by_month = Window.partitionBy(*keys).orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    return (
        cells.where(F.col("month").isNotNull())
        .withColumn("previous_avg", F.when(follows, F.lag(value).over(by_month)))
        .withColumn("change", F.col(value) - F.col("previous_avg"))
    )


def tone_bias(articles: DataFrame) -> DataFrame:
    """How each outlet's scores differ from those of other outlets on the same
    category in the same month.

    Articles are reduced to a sum and a count per outlet and cell.  The peers'
    mean of a cell is what the other outlets' sums and counts give; scores in
    cells without peers aren't compared.
    """
    s = clean_score(SCORE)
    cell = Window.partitionBy(CATEGORY, "month")
    sums = (
        with_prefix_month(articles)
        .groupBy(SOURCE, CATEGORY, "month")
        .agg(F.count(s).alias("n"), F.coalesce(F.sum(s), F.lit(0.0)).alias("total"))
        .withColumn("peers", F.sum("n").over(cell) - F.col("n"))
        .withColumn("peer_total", F.sum("total").over(cell) - F.col("total"))
    )
    compared = F.col("peers") > 0
    n = F.sum(F.when(compared, F.col("n")).otherwise(0))
    own = F.sum(F.when(compared, F.col("total")))
    peers = F.sum(F.when(compared, F.col("n") * F.col("peer_total") / F.col("peers")))
    return (
        sums.groupBy(SOURCE)
        .agg(
            F.sum("n").alias("n_scored"),
            n.alias("n_compared"),
            F.try_divide(own, n).alias("mean_score"),
            F.try_divide(peers, n).alias("peer_mean"),
        )
        .withColumn("bias", F.col("mean_score") - F.col("peer_mean"))
    )


def scale_diverging(cells: DataFrame, value: str = "avg_sentiment", out: str = "fill_position") -> DataFrame:
    """Colour position on a scale diverging around zero.

    ``0.5 + v / (2 * M)`` with ``M`` the largest absolute value over all rows,
    so the most extreme cell sits at 0 or 1.  ``M`` is a scalar subquery:
    Spark aggregates it with a partial step and inlines the one value, no
    single-partition window needed.  Null when ``M`` is 0 or missing.
    """
    m = cells.select(F.max(F.abs(F.col(value)))).scalar()
    return cells.withColumn(out, F.lit(0.5) + F.try_divide(F.col(value), F.lit(2.0) * m))


def month_axis(months: DataFrame, month: str = "month") -> DataFrame:
    """Every month from the earliest to the latest in ``months``, gaps
    included, with an English ``Mon yyyy`` label.  No rows when every month
    is null."""
    bounds = months.agg(F.min(month).alias("lo"), F.max(month).alias("hi"))
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    ).select("month", month_label("month").alias("label"))


def category_month_grid(articles: DataFrame) -> DataFrame:
    """Complete category-by-month grid with article counts and mean score.

    The feed is reduced to one row per category and month first.  That small
    table gives the month range, and each category looks its months up in a map
    of its own cells, so the feed is read once.
    """
    cells = (
        with_prefix_month(articles)
        .groupBy(CATEGORY, "month")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(clean_score(SCORE)).alias("avg"))
    )
    everything = Window.partitionBy()
    cell = F.when(F.col("month").isNotNull(), F.struct("month", F.struct("n", "avg")))
    return (
        cells.withColumn("lo", F.min("month").over(everything))
        .withColumn("hi", F.max("month").over(everything))
        .groupBy(CATEGORY)
        .agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"), F.map_from_entries(F.collect_list(cell)).alias("cells"))
        .select(CATEGORY, "cells", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        .withColumn("cell", F.try_element_at("cells", F.col("month")))
        .select(
            CATEGORY,
            "month",
            F.coalesce("cell.n", F.lit(0)).cast("bigint").alias("n_articles"),
            F.col("cell.avg").alias("avg_sentiment"),
        )
    )


def trailing_sums(
    daily: DataFrame,
    days: int,
    sums: Sequence[str],
    day: str = "date",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Trailing ``days``-calendar-day totals of ``sums`` for every day of
    ``daily`` (one row per observed day), named ``<column>_window``.

    Each row is copied forward to the ``days`` days whose window it falls in
    and the copies are summed per target day: an ordinary grouped aggregate,
    so no single-partition window over the whole series is needed.  The
    day's own values of ``keep`` ride along in the same aggregate.  Days
    missing from ``daily`` contribute nothing, so gaps in coverage leave
    their slots empty instead of stretching the window; only days present
    in ``daily`` are returned, and null days are left out.
    """
    if days < 1:
        raise ValueError(f"a trailing window needs at least one day, not {days}")
    lag = F.col("__lag")
    spread = daily.where(F.col(day).isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("__lag"),
        F.col(day).alias("__from"),
        *dict.fromkeys([*sums, *keep]),
    )
    return (
        spread.groupBy(F.date_add("__from", lag).alias(day))
        .agg(
            F.max(lag == 0).alias("__observed"),
            *[F.max(F.when(lag == 0, F.col(c))).alias(c) for c in keep],
            *[F.sum(c).alias(f"{c}_window") for c in sums],
        )
        .where("__observed")
        .drop("__observed")
    )


def change_drivers(df: DataFrame, score: str = SCORE) -> DataFrame:
    """What moved the mean score from one month to the next, per category.

    ``tone_effect`` is the part of ``month_change`` that comes from the category's own
    mean, ``mix_effect`` the part that comes from its share of the articles.  Over the
    categories of a month they add up to the whole change.  A category that is absent
    from one of the two months counts there with its mean in the other.  Months whose
    predecessor has no scores are left out.  Every cell is counted once and stands both
    for its own month and for the next one's past, so nothing is joined but totals.
    """
    cells = (
        with_prefix_month(df)
        .select(CATEGORY, "month", clean_score(score).alias("s"))
        .where("month is not null and s is not null")
        .groupBy(CATEGORY, "month")
        .agg(F.count("s").alias("n"), F.sum("s").alias("total"))
    )
    none = [F.lit(0).cast("bigint"), F.lit(0.0)]
    own = cells.select(CATEGORY, "month", "n", "total", *none).toDF(CATEGORY, "month", "n1", "t1", "n0", "t0")
    past = cells.select(CATEGORY, F.add_months("month", 1), *none, "n", "total").toDF(*own.columns)
    pairs = own.unionAll(past).groupBy(CATEGORY, "month").agg(*[F.sum(c).alias(c) for c in own.columns[2:]])
    months = pairs.groupBy("month").agg(*[F.sum(c).alias(f"all_{c}") for c in ("n1", "t1", "n0", "t0")]).where("all_n1 > 0 and all_n0 > 0")
    mean1, mean0 = F.try_divide("t1", "n1"), F.try_divide("t0", "n0")
    a1, a0 = F.coalesce(mean1, mean0), F.coalesce(mean0, mean1)
    s1, s0 = F.col("n1") / F.col("all_n1"), F.col("n0") / F.col("all_n0")
    m1, m0 = F.col("all_t1") / F.col("all_n1"), F.col("all_t0") / F.col("all_n0")
    return pairs.join(months, "month").select(
        "month",
        CATEGORY,
        ((s1 + s0) / 2 * (a1 - a0)).alias("tone_effect"),
        ((s1 - s0) * (a1 + a0 - m1 - m0) / 2).alias("mix_effect"),
        (m1 - m0).alias("month_change"),
    )

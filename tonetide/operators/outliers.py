"""Interquartile-range fences and the rows outside them.

Quartiles are exact: linear interpolation at position ``(n - 1) * p`` of the
sorted values, as Spark's ``percentile`` computes.  Global fences are one-row
aggregates read through scalar subqueries, so every task compares against
two literals: no cross join and no single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonetide.functions.scores import clean_score
from tonetide.operators.joins import join_on_keys
from tonetide.operators.periods import period_slice
from tonetide.schema import SCORE

FENCE_MULTIPLIER = 1.5
FENCE_COLUMNS = ["q1", "q3", "iqr", "lower_bound", "upper_bound"]


def fences_from_quartiles(q: Column, multiplier: float = FENCE_MULTIPLIER) -> list[Column]:
    """Quartiles, their range and the fences from an array of both quartiles."""
    q1 = q.getItem(0)
    q3 = q.getItem(1)
    iqr = q3 - q1
    return [
        q1.alias("q1"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - F.lit(multiplier) * iqr).alias("lower_bound"),
        (q3 + F.lit(multiplier) * iqr).alias("upper_bound"),
    ]


def iqr_fences(
    df: DataFrame,
    score: str = SCORE,
    multiplier: float = FENCE_MULTIPLIER,
    approx: bool = False,
    accuracy: int = 10_000,
) -> DataFrame:
    """One row: quartiles, IQR and the fences over all non-null scores.

    ``approx`` uses ``percentile_approx`` (each quartile's rank within
    ``n / accuracy`` of the exact rank) for inputs whose scores are
    continuous and too many distinct values would make the exact map large.
    """
    s = clean_score(score)
    q = (
        F.percentile_approx(s, [0.25, 0.75], accuracy)
        if approx
        else F.percentile(s, [0.25, 0.75])
    )
    return df.agg(q.alias("q")).select(*fences_from_quartiles(F.col("q"), multiplier))


def outside_fences(
    df: DataFrame, fences: DataFrame, score: str = SCORE
) -> tuple[Column, Column]:
    """Predicates "strictly below the lower fence" and "strictly above the
    upper fence" for a one-row ``fences`` table; both false for null or
    NaN scores and when the fences are null."""
    lo = fences.select("lower_bound").scalar()
    hi = fences.select("upper_bound").scalar()
    s = clean_score(score)
    return F.coalesce(s < lo, F.lit(False)), F.coalesce(s > hi, F.lit(False))


def score_outliers(df: DataFrame, fences: DataFrame, score: str = SCORE) -> DataFrame:
    """Whole rows whose score lies strictly outside the fences."""
    low, high = outside_fences(df, fences, score)
    return df.where(low | high)


def count_outliers(df: DataFrame, fences: DataFrame, keys: Sequence[str], score: str = SCORE) -> DataFrame:
    """Per group: rows, rows below the lower fence and rows above the upper."""
    low, high = outside_fences(df, fences, score)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(F.when(low, 1)).alias("n_low"),
        F.count(F.when(high, 1)).alias("n_high"),
    )


def grouped_iqr_fences(
    df: DataFrame, keys: Sequence[str], score: str = SCORE, multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """Quartiles, fences and outlier count computed within each group.

    Rows are first reduced to one row per group and distinct score with its
    frequency (a partial hash aggregate, so a hot group costs no more than
    its distinct scores).  The quartiles are weighted percentiles over those
    pairs.  The pairs are then joined with their group's fences (one row per
    group) and summed per group, which counts the outliers and carries the
    fences; groups whose scores are all missing keep null fences and count
    no outliers.
    """
    pairs = (
        df.select(*keys, clean_score(score).alias("score"))
        .groupBy(*keys, "score")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    fences = (
        pairs.groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("score").isNotNull(), F.col("freq"))).alias("n_scored"),
            F.percentile("score", [0.25, 0.75], F.col("freq")).alias("q"),
        )
        .select(*keys, "n_scored", *fences_from_quartiles(F.col("q"), multiplier))
    )
    outside = (F.col("score") < F.col("lower_bound")) | (F.col("score") > F.col("upper_bound"))
    return (
        join_on_keys(pairs, fences, keys, "left")
        .groupBy(*keys)
        .agg(
            F.coalesce(F.max("n_scored"), F.lit(0)).cast("bigint").alias("n_scored"),
            *[F.max(c).alias(c) for c in FENCE_COLUMNS],
            F.coalesce(F.sum(F.when(outside, F.col("freq"))), F.lit(0)).cast("bigint").alias("n_outliers"),
        )
    )


#: Size of a day's quantile sketch.  Ranks are off by about a third of a percent; the
#: sketch takes 20 KB at most, however many scores it sums up.
SKETCH_SIZE = 1_000


def score_summaries(df: DataFrame, day: Column, score: str = SCORE) -> DataFrame:
    """One row per ``day``, null left out: ``n_scored`` and a quantile ``sketch``."""
    s = clean_score(score)
    rows = df.select(day.alias("day"), s.alias("score")).where("day is not null and score is not null")
    return rows.groupBy("day").agg(F.count("score").alias("n_scored"), F.kll_sketch_agg_double("score", SKETCH_SIZE).alias("sketch"))


def fences_from_summaries(
    summaries: DataFrame, periods: Sequence[tuple[str, str, str]], multiplier: float = FENCE_MULTIPLIER
) -> DataFrame:
    """``n_scored`` (exact), quartiles and fences of each period, from daily summaries
    alone.  A quartile is one of the scores, its rank off by 1% of them at most; a
    period without scores has null fences."""
    names = summaries.sparkSession.createDataFrame([(p[0],) for p in periods], "period string")
    merged = (
        period_slice(summaries, periods, day=F.col("day"))
        .groupBy("period")
        .agg(F.sum("n_scored").alias("n_scored"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    )
    quartiles = F.array(*[F.kll_sketch_get_quantile_double("sketch", F.lit(q)) for q in (0.25, 0.75)])
    fences = merged.select("period", "n_scored", *fences_from_quartiles(quartiles, multiplier))
    return names.join(fences, "period", "left").fillna(0, "n_scored")

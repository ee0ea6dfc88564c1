"""Alerts for unusual scores in an article stream.

The state is a histogram: how many articles of each arrival day and publication
month have each score.  Lexicon scores take few values, so it stays small, and both
the exact outlier fences before any day and the exact monthly statistics follow from
it.  Files must land in the order in which their articles arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.dates import date_by_ymd, month_floor
from tonetide.functions.scores import clean_score
from tonetide.operators.joins import join_on_keys
from tonetide.operators.outliers import fences_from_quartiles
from tonetide.schema import CATEGORY, DATE, ID, INGESTED_AT, SCORE
from tonetide.streaming.folds import all_events, current_state, run_fold
from tonetide.streaming.upsert import utc_day

HISTOGRAM = "day date, month date, score double, n bigint"
ALERTS = f"{ID} bigint, {INGESTED_AT} timestamp, {CATEGORY} string, {SCORE} double, lower_bound double, upper_bound double"


def _add_batch(before: DataFrame | None, batch: DataFrame) -> DataFrame:
    rows = batch.select(
        utc_day(INGESTED_AT).alias("day"),
        month_floor(date_by_ymd(DATE)).alias("month"),
        clean_score(SCORE).alias("score"),
        F.lit(1).cast("bigint").alias("n"),
    )
    if before is not None:
        rows = rows.unionByName(before)
    return rows.groupBy("day", "month", "score").agg(F.sum("n").alias("n"))


def fences_before(histogram: DataFrame, days: DataFrame) -> DataFrame:
    """The fences over all scores that arrived before each of ``days`` (one column,
    ``day``); a day with none before it has no row.

    Scores from before the first of these days are counted together, so that a batch
    of one day reads each score once.  The days themselves, as many as the batch
    spans, are brought to the driver.
    """
    asked = sorted(r[0] for r in days.distinct().collect())
    by_day = (
        histogram.where("score is not null")
        .groupBy(F.when(F.col("day") >= F.lit(asked[0] if asked else None), F.col("day")).alias("day"), "score")
        .agg(F.sum("n").alias("n"))
    )
    later = F.filter(F.lit(asked).cast("array<date>"), lambda d: F.col("day").isNull() | (d > F.col("day")))
    return (
        by_day.select(F.explode(later).alias("day"), "score", "n")
        .groupBy("day")
        .agg(F.percentile("score", [0.25, 0.75], F.col("n")).alias("q"))
        .select("day", *fences_from_quartiles(F.col("q")))
    )


def _outside(histogram: DataFrame, batch: DataFrame) -> DataFrame:
    scored = batch.select(ID, INGESTED_AT, CATEGORY, SCORE, utc_day(INGESTED_AT).alias("day")).where(
        clean_score(SCORE).isNotNull()
    )
    fences = fences_before(histogram, scored.select("day")).select("day", "lower_bound", "upper_bound")
    judged = join_on_keys(scored, fences, ["day"])
    return judged.where((F.col(SCORE) < F.col("lower_bound")) | (F.col(SCORE) > F.col("upper_bound"))).drop("day")


def run_score_alerts(stream: DataFrame, state_dir: str) -> None:
    """Judges every article available now by what had arrived on earlier days."""
    run_fold(stream, state_dir, _add_batch, _outside)


def alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """All articles flagged so far, with the fences they were judged by."""
    return all_events(spark, state_dir, ALERTS)


def monthly_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """Mean, exact median and sample deviation per month (rule Y) of all articles so
    far."""
    by_score = current_state(spark, state_dir, HISTOGRAM).groupBy("month", "score").agg(F.sum("n").alias("n"))
    scored = F.when(F.col("score").isNotNull(), F.col("n"))
    means = by_score.groupBy("month").agg(
        F.sum(scored).alias("__n"),
        F.try_divide(F.sum(F.col("score") * F.col("n")), F.sum(scored)).alias("mean"),
        F.percentile("score", 0.5, F.col("n")).alias("median"),
    )
    # Distances from the mean, as sums of squares would lose digits.
    spread = join_on_keys(by_score, means, ["month"]).groupBy("month").agg(
        F.first("mean").alias("mean"),
        F.first("median").alias("median"),
        F.first("__n").alias("__n"),
        F.sum(F.col("n") * (F.col("score") - F.col("mean")) ** 2).alias("__squares"),
    )
    return spread.select("month", "mean", "median", F.sqrt(F.try_divide("__squares", F.nullif(F.col("__n") - 1, F.lit(0)))).alias("sd"))

"""Days on which a group's mean score shifts, and the words that shift with it.

A group's days are cut into phases so that the squared distances of its scores
from their phase's mean, plus a penalty per phase, are as small as possible.
Only daily counts and sums matter for that, so Spark reduces the articles to one
row per group and day first, and the search sees at most as many rows as there
are days, however many articles a group has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonetide.functions.scores import clean_score
from tonetide.operators.joins import join_on_keys
from tonetide.operators.terms import comparison_terms
from tonetide.schema import SCORE

#: Each phase costs this many times the score's variance times the log of the number
#: of scores; more gives fewer phases.
PENALTY = 3.0
#: Words reported per shift.
SHIFT_WORDS = 20


def phase_starts(n: np.ndarray, mean: np.ndarray, spread: float, penalty: float = PENALTY) -> list[int]:
    """Positions at which the phases of a daily series start.

    ``n`` and ``mean`` describe each day's scores, ``spread`` is the sum of their
    squared distances from their own day's mean.  The result has the least cost of
    all cuts; among equals it has the fewest phases, then the earliest starts.

    Works from the last day back: the best cut from day ``i`` on is a first phase up
    to some later start followed by the best cut from there.  A start that already
    costs more without a new phase before it can never win again, so it is let go.
    """
    days = len(n)
    centred = mean - np.average(mean, weights=n)
    between = float(np.sum(n * centred**2))
    total = spread + between
    if total <= 1e-24 * np.sum(n * mean**2):  # equal scores, but for rounding
        return [0]
    fee = penalty * total / n.sum() * np.log(n.sum())
    slack = 1e-9 * total
    counts, sums = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * centred))
    # Cost of the best cut from each day on, but for what no cut can change.
    cost, phases, following = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    starts = np.array([days])
    for i in range(days - 1, -1, -1):
        explained = (sums[starts] - sums[i]) ** 2 / (counts[starts] - counts[i])
        reached = cost[starts] - explained
        equal = np.flatnonzero(reached <= reached.min() + slack)
        best = starts[equal[np.lexsort((starts[equal], phases[starts[equal]]))[0]]]
        cost[i] = reached[starts == best][0] + fee
        phases[i], following[i] = phases[best] + 1, best
        starts = np.append(starts[reached <= cost[i] + slack], i)
    out, at = [], 0
    while at < days:
        out.append(at)
        at = int(following[at])
    return out


def daily_phases(articles: DataFrame, group: str, day: Column, score: str = SCORE, penalty: float = PENALTY) -> DataFrame:
    """One row per group and day that has scores: ``phase`` (from 1 by date),
    ``n_scored`` and ``score_sum``.  Null is a group of its own; rows without a day
    or a score are left out."""
    s = clean_score(score)
    daily = (
        articles.select(F.col(group).alias("group"), day.alias("day"), s.alias("score"))
        .where("day is not null and score is not null")
        .groupBy("group", "day")
        .agg(
            F.count("score").alias("n_scored"),
            F.sum("score").alias("score_sum"),
            F.avg("score").alias("mean"),
            (F.var_pop("score") * F.count("score")).alias("spread"),
        )
    )

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("day", ignore_index=True)
        n = series["n_scored"].to_numpy(float)
        starts = phase_starts(n, series["mean"].to_numpy(), series["spread"].sum(), penalty)
        series["phase"] = np.searchsorted(starts, np.arange(len(series)), side="right")
        return series[["group", "day", "phase", "n_scored", "score_sum"]]

    kind = articles.schema[group].dataType.simpleString()
    cuts = daily.groupBy("group").applyInPandas(cut, f"group {kind}, day date, phase int, n_scored bigint, score_sum double")
    return cuts.withColumnRenamed("group", group)


def phases(daily: DataFrame, group: str) -> DataFrame:
    """One row per phase of :func:`daily_phases`: its first and last day, scores, mean
    score and how far that lies from the previous phase's."""
    before = F.lag("avg_sentiment").over(Window.partitionBy(group).orderBy("phase"))
    return (
        daily.groupBy(group, "phase")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("n_scored").alias("n_scored"),
            (F.sum("score_sum") / F.sum("n_scored")).alias("avg_sentiment"),
        )
        .withColumn("change", F.col("avg_sentiment") - before)
    )


def shifted_words(words: DataFrame, daily: DataFrame, group: str, k: int = SHIFT_WORDS) -> DataFrame:
    """The ``k`` words per shift whose share of all words changed most.

    ``words`` has a row per word occurrence with ``group`` and ``day``.  ``phase`` is
    the phase that the shift starts; ``n_before`` and ``n_after`` count the word in the
    phases on either side, and ``use`` says whether it became more or less common."""
    by_day = words.groupBy(group, "day", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = join_on_keys(by_day, daily.select(group, "day", "phase"), [group, "day"])
    # A phase's words come after the shift that starts it and before the next one.
    after = F.explode(F.array(F.lit(True), F.lit(False))).alias("after")
    matrix = (
        counts.select(group, "phase", "word", "n", after)
        .groupBy(group, F.when(F.col("after"), F.col("phase")).otherwise(F.col("phase") + 1).alias("phase"), "word")
        .agg(
            F.sum(F.when(F.col("after"), F.col("n")).otherwise(0)).alias("n_after"),
            F.sum(F.when(F.col("after"), 0).otherwise(F.col("n"))).alias("n_before"),
        )
    )
    top = comparison_terms(matrix, [group, "phase"], k, positive="n_after", negative="n_before")
    use = F.when(F.col("sentiment") == "positive", "more").otherwise("less")
    return top.where("score > 0").select(group, "phase", "rank", "word", "n_before", "n_after", use.alias("use"))

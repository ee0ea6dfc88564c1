"""Leading headline words per arrival day, in state of a fixed size.

Per day the state holds at most ``COUNTERS`` words.  When a batch brings more, all
counts are lowered by that of the first word too many and only words left above zero
stay (a Misra-Gries summary).  Each lowering takes as much from ``COUNTERS + 1`` words
at once, so a count never falls short by more than the day's words over
``COUNTERS + 1``, and it is never too high.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonetide.operators.terms import remove_stop_words, tokens
from tonetide.schema import INGESTED_AT, TITLE
from tonetide.streaming.folds import current_state, run_fold
from tonetide.streaming.upsert import utc_day

#: Words kept per day: a count is short by less than 0.05% of the day's words.
COUNTERS = 2_000
#: Share of a day's words from which a word leads.
LEADING = 0.01
#: A null word carries the day's exact number of words.
SUMMARY = "day date, word string, n bigint"


def summarise(counts: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``counts`` (day, word and n; word null for the day's total) cut to
    ``counters`` words per day.  Each task drops what can't be among them before
    anything moves."""
    words = counts.where("word is not null")
    by_count = Window.partitionBy("day").orderBy(F.col("n").desc(), "word")
    top = words.withColumn("rank", F.row_number().over(by_count)).where(F.col("rank") <= counters + 1)
    surplus = F.coalesce(F.max(F.when(F.col("rank") > counters, F.col("n"))).over(Window.partitionBy("day")), F.lit(0))
    kept = top.withColumn("n", F.col("n") - surplus).where("n > 0").select("day", "word", "n")
    return kept.unionByName(counts.where("word is null"))


def run_headline_words(stream: DataFrame, stop_words: DataFrame, state_dir: str, counters: int = COUNTERS) -> None:
    """Adds the headlines available now to each day's summary."""

    def add_batch(before: DataFrame | None, batch: DataFrame) -> DataFrame:
        titles = batch.select(utc_day(INGESTED_AT).alias("day"), TITLE)
        found = remove_stop_words(tokens(titles, keep=["day"], text=TITLE), stop_words)
        counts = found.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n"))
        totals = found.groupBy("day").agg(F.count(F.lit(1)).alias("n")).withColumn("word", F.lit(None).cast("string"))
        both = counts.unionByName(totals)
        if before is not None:
            both = both.unionByName(before).groupBy("day", "word").agg(F.sum("n").alias("n"))
        return summarise(both, counters)

    run_fold(stream, state_dir, add_batch)


def leading_words(spark: SparkSession, state_dir: str, share: float = LEADING) -> DataFrame:
    """Words with at least ``share`` of a day's headline words, with their count and
    the day's.  The bar lies 5% lower, as counts may fall short."""
    summary = current_state(spark, state_dir, SUMMARY)
    totals = summary.where("word is null").select(F.col("day").alias("__day"), F.col("n").alias("n_words"))
    words = summary.where("word is not null").join(totals, F.col("day") == F.col("__day"))
    return words.where(F.col("n") >= 0.95 * share * F.col("n_words")).select("day", "word", "n", "n_words")

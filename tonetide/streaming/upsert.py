"""A stored per-day sentiment table maintained by merging daily batches.

Articles are processed in batches, one per UTC calendar day of
``ingested_at``.  Each batch is reduced to per-publication-day partial
aggregates (rows, scored rows, score sum): these merge by addition, so
merging is commutative and a day's figures never depend on batch order.

The store keeps every merged batch's partial aggregates, tagged with the
batch day, under ``batches``; each merge run writes the batches it merged
into one new folder ``batches/run=<number>``, a handful of files however many
days it covers.  A day whose batch has as many articles in the store as in the
feed is skipped, so merging it a second time changes nothing.  A day that has
grown since, because a run came before its end, is merged again, and of each
day only the latest run counts.  All pending batches are merged in one
distributed job.  The per-day table itself is the batches summed by publication
day, written to a new folder ``daily/run=<number>`` after every merge; readers
take the latest, so they see the old table until the new one is complete.  One
merge runs at a time per store.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tonetide.functions.dates import date_by_ymd
from tonetide.functions.scores import clean_score
from tonetide.operators.joins import broadcast_if_small
from tonetide.schema import DATE, INGESTED_AT, SCORE

BATCH_DAY = "batch_day"
BATCHES = "batches"
DAILY = "daily"
RUN = "run"
SECONDS_PER_DAY = 86_400


def utc_day(ts: str) -> F.Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / SECONDS_PER_DAY).cast("int"))


def batch_deltas(articles: DataFrame) -> DataFrame:
    """Per batch day and publication day (rule Y): partial aggregates."""
    s = clean_score(SCORE)
    return articles.groupBy(utc_day(INGESTED_AT).alias(BATCH_DAY), date_by_ymd(DATE).alias("date")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count(s).alias("n_scored"),
        F.sum(s).alias("score_sum"),
    )


def _stored_batches(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The partial aggregates of every merged day, from the latest run that
    merged it; None for a new store."""
    try:
        batches = spark.read.parquet(f"{store_dir}/{BATCHES}")
    except AnalysisException:
        return None
    latest = batches.groupBy(BATCH_DAY).agg(F.max(RUN).alias(RUN))
    return batches.join(broadcast_if_small(latest), [BATCH_DAY, RUN], "left_semi")


def pending_days(articles: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch days that have more articles now than when they were merged."""
    now = articles.groupBy(utc_day(INGESTED_AT).alias(BATCH_DAY)).agg(F.count(F.lit(1)).alias("n"))
    then = stored.groupBy(BATCH_DAY).agg(F.sum("n_articles").alias("merged"))
    return now.join(then, BATCH_DAY, "left").where(F.col("n") > F.coalesce("merged", F.lit(0))).select(BATCH_DAY)


def _last_run(spark: SparkSession, store_dir: str) -> int:
    """The highest number that a run has used under ``batches`` or ``daily``."""
    last = 0
    for folder in (BATCHES, DAILY):
        try:
            last = max(last, spark.read.parquet(f"{store_dir}/{folder}").agg(F.max(RUN)).first()[0] or 0)
        except AnalysisException:
            continue
    return last


def _daily_is_complete(spark: SparkSession, stored: DataFrame, store_dir: str) -> bool:
    """Whether the per-day table has all merged articles.  Every merge adds some,
    so an older or unfinished table has fewer."""
    total = F.sum("n_articles")
    return stored.agg(total).first()[0] == read_daily(spark, store_dir).agg(total).first()[0]


def merge_daily_batches(spark: SparkSession, articles: DataFrame, store_dir: str) -> None:
    """Merges every batch that is new or has grown, then writes the per-day
    table anew.

    The other articles are dropped before aggregating, by a semi-join with the
    pending days (one row per day, so broadcast after a size check).  A run that
    failed and is repeated writes the same batches again under a later number,
    and only the later ones count.  If it failed after storing its batches, no
    day is pending, but the per-day table is still written.
    """
    stored = _stored_batches(spark, store_dir)
    run, pending = _last_run(spark, store_dir) + 1, articles
    if stored is not None:
        days = broadcast_if_small(pending_days(articles, stored))
        pending = articles.join(days, utc_day(INGESTED_AT) == F.col(BATCH_DAY), "left_semi")
    deltas = batch_deltas(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if not deltas.isEmpty():
            deltas.write.mode("overwrite").parquet(f"{store_dir}/{BATCHES}/{RUN}={run}")
        elif stored is None or _daily_is_complete(spark, stored, store_dir):
            return
    finally:
        deltas.unpersist()
    write_daily(spark, store_dir, run)


def write_daily(spark: SparkSession, store_dir: str, run: int) -> None:
    """The merged batches summed by publication day, as the table of ``run``."""
    batches = _stored_batches(spark, store_dir)
    daily = batches.groupBy("date").agg(
        F.sum("n_articles").cast("bigint").alias("n_articles"),
        F.sum("n_scored").cast("bigint").alias("n_scored"),
        F.sum("score_sum").alias("score_sum"),
    )
    daily = daily.withColumn(
        "score_sum", F.when(F.col("n_scored") > 0, F.col("score_sum"))
    ).withColumn("avg_afinn", F.try_divide(F.col("score_sum"), F.col("n_scored")))
    daily.write.mode("overwrite").parquet(f"{store_dir}/{DAILY}/{RUN}={run}")


DAILY_SCHEMA = "date date, n_articles bigint, n_scored bigint, score_sum double, avg_afinn double"


def read_daily(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored per-day table; no rows before anything was merged."""
    try:
        tables = spark.read.parquet(f"{store_dir}/{DAILY}")
    except AnalysisException:
        return spark.createDataFrame([], DAILY_SCHEMA)
    return tables.where(F.col(RUN) == tables.agg(F.max(RUN)).first()[0]).drop(RUN)

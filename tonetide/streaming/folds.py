"""Streams whose state is a table that every micro-batch folds itself into.

Batch ``n`` reads the state after batch ``n - 1``, adds its own rows and writes
the whole new state to ``state/batch_id=n``.  A batch that is repeated after a
failure starts from the same earlier state and overwrites its own folder, so no
row is lost or counted twice.  This suits state that stays small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

BATCH = "batch_id"
STATE = "state"
EVENTS = "events"


def run_fold(
    stream: DataFrame,
    state_dir: str,
    fold: Callable[[DataFrame | None, DataFrame], DataFrame],
    events: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> None:
    """Folds everything available now into the state, then stops.

    ``fold`` takes the state so far (``None`` at first) and a batch's rows and
    returns the new state.  ``events``, if given, takes the new state and the batch's
    rows and returns rows to keep for good.  Call again to resume after more files
    have landed.
    """
    spark = stream.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = spark.read.parquet(f"{state_dir}/{STATE}/{BATCH}={batch_id - 1}") if batch_id else None
        after = f"{state_dir}/{STATE}/{BATCH}={batch_id}"
        fold(before, batch).write.mode("overwrite").parquet(after)
        if events:
            rows = events(spark.read.parquet(after), batch)
            rows.write.mode("overwrite").parquet(f"{state_dir}/{EVENTS}/{BATCH}={batch_id}")

    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema).withColumn(BATCH, F.lit(0))


def current_state(spark: SparkSession, state_dir: str, schema: T.StructType | str) -> DataFrame:
    """The state after the latest batch; no rows of ``schema`` before any batch."""
    states = _stored(spark, f"{state_dir}/{STATE}", schema)
    latest = states.agg(F.max(BATCH)).first()[0]
    return states.where(F.col(BATCH) == latest).drop(BATCH)


def all_events(spark: SparkSession, state_dir: str, schema: T.StructType | str) -> DataFrame:
    """The rows that all batches have kept."""
    return _stored(spark, f"{state_dir}/{EVENTS}", schema).drop(BATCH)

"""Running aggregates over an article stream.

The aggregate runs as a Structured Streaming query in ``update`` mode: Spark
keeps the per-key partial aggregates as state, checkpoints progress and
state under ``checkpoint``, and emits only the keys a micro-batch changed.
Each micro-batch's changed rows are written to ``updates/batch_id=N`` with
overwrite, so a batch replayed after a failure rewrites the same folder and
never double-counts.  The current result is, per key, the row of the
highest batch that touched it.

So that reading the current result does not grow with the age of the
stream, every ``compact_every``-th batch also folds the previous snapshot
and the updates since into ``snapshots/upto=N``; a reader takes the latest
snapshot and only the updates after it.  Snapshots are written inside the
batch, before Spark commits it, so a snapshot exists for every committed
batch that is due one.

Restarting with the same folder resumes from the last committed batch;
rows arriving any time after their publication date are counted, because
no watermark ever drops state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tonetide.schema import ARTICLE_SCHEMA

BATCH = "batch_id"
UPTO = "upto"
UPDATES = "updates"
SNAPSHOTS = "snapshots"
# Fold the updates into a snapshot every this many micro-batches.
COMPACT_EVERY = 16
# Files per micro-batch: a backlog is worked off in several bounded batches
# instead of one batch holding everything that has landed.
MAX_FILES_PER_TRIGGER = 1_000
# By default a file stream skips files much older than the newest one it has
# seen.  Copies often keep their old time stamps, so no file is ever too old.
MAX_FILE_AGE = "100000d"


def article_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER,
) -> DataFrame:
    """Articles arriving as Parquet files anywhere under ``folder``.

    ``file_glob`` limits the stream to matching files directly in ``folder``,
    so a folder holding several tables can still be streamed.  Files are taken oldest
    first; ``max_files_per_trigger`` bounds a micro-batch (``None`` for no
    bound).
    """
    reader = spark.readStream.schema(ARTICLE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    else:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _latest(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the highest batch id (a partial
    aggregate, so a key updated in every batch never gathers its rows)."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(BATCH))
    return rows.groupBy(*keys).agg(latest.alias("__v")).select(
        *keys, *[F.col(f"__v.{v}").alias(v) for v in values]
    )


def _folded(
    spark: SparkSession, state_dir: str, keys: Sequence[str], values: Sequence[str], upto: int, every: int
) -> DataFrame:
    """The current result as of batch ``upto``: the snapshot written
    ``every`` batches earlier plus the updates since."""
    updates = spark.read.parquet(f"{state_dir}/{UPDATES}").where(
        (F.col(BATCH) > upto - every) & (F.col(BATCH) <= upto)
    )
    rows = updates.select(*keys, *values, BATCH)
    if upto - every >= 0:
        previous = spark.read.parquet(f"{state_dir}/{SNAPSHOTS}/{UPTO}={upto - every}")
        rows = rows.unionByName(previous.select(*keys, *values, F.lit(upto - every).alias(BATCH)))
    return _latest(rows, keys, values)


def run_running_aggregate(
    stream: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    state_dir: str,
    compact_every: int = COMPACT_EVERY,
) -> T.StructType:
    """Runs the keyed aggregate over everything available now, then stops,
    and returns the schema of the aggregated rows.

    Call again after more files land: the query resumes from its checkpoint.
    ``compact_every`` must stay the same for the life of ``state_dir``.
    """
    spark = stream.sparkSession
    aggregated = stream.groupBy(*keys).agg(*aggregates)
    values = [c for c in aggregated.columns if c not in keys]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/{UPDATES}/{BATCH}={batch_id}")
        if batch_id % compact_every == compact_every - 1:
            snapshot = _folded(spark, state_dir, keys, values, batch_id, compact_every)
            snapshot.write.mode("overwrite").parquet(f"{state_dir}/{SNAPSHOTS}/{UPTO}={batch_id}")

    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return aggregated.schema


def current_result(
    spark: SparkSession,
    state_dir: str,
    keys: Sequence[str],
    values: Sequence[str],
    schema: T.StructType,
) -> DataFrame:
    """Per key, the values emitted by the latest batch that updated it.
    ``schema`` is that of the aggregated rows; no rows before any batch.

    Reads the latest snapshot and the updates after it; the snapshot's batch
    number is one value brought to the driver, so both reads prune to their
    partitions by literal filters.
    """
    try:
        updates = spark.read.parquet(f"{state_dir}/{UPDATES}")
    except AnalysisException:
        return spark.createDataFrame([], schema).select(*keys, *values)
    rows = updates.select(*keys, *values, BATCH)
    try:
        snapshots = spark.read.parquet(f"{state_dir}/{SNAPSHOTS}")
        upto = snapshots.agg(F.max(UPTO)).first()[0]
    except AnalysisException:
        upto = None
    if upto is not None:
        snapshot = snapshots.where(F.col(UPTO) == upto).select(*keys, *values, F.col(UPTO).alias(BATCH))
        rows = rows.where(F.col(BATCH) > upto).unionByName(snapshot)
    return _latest(rows, keys, values)

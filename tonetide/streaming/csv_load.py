"""Exactly-once loading of CSV export files landing in a folder.

A Structured Streaming file source lists the landing folder, remembers in
its checkpoint which files it has taken, and hands only new files to each
run.  The Parquet file sink commits every micro-batch in its own metadata
log, so readers see only committed files and a batch replayed after a crash
is not duplicated.  Each run loads whatever landed since the last one and
stops (``availableNow``); running it twice over the same files loads nothing
the second time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tonetide.sources.csv_exports import FILE_NAME, RAW_EXPORT_SCHEMA, stream_raw_exports, typed_records
from tonetide.sources.store import MONTH, with_publication_dates
from tonetide.streaming.running import MAX_FILE_AGE, MAX_FILES_PER_TRIGGER


def _landed_records(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    """The typed records of the landing folder as a stream, file name kept."""
    options = {"maxFileAge": MAX_FILE_AGE}
    if max_files_per_trigger:
        options["maxFilesPerTrigger"] = str(max_files_per_trigger)
    return typed_records(stream_raw_exports(spark, landing, options))


def _append_once(records: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> None:
    """Runs the file-sink query over everything landed so far, then stops."""
    writer = records.writeStream.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    query = (
        writer.option("path", f"{table_dir}/data")
        .option("checkpointLocation", f"{table_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def load_new_exports(
    spark: SparkSession, landing: str, table_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> None:
    """Appends the records of files not loaded before to the stored table,
    at most ``max_files_per_trigger`` files per micro-batch (``None`` for no
    bound)."""
    _append_once(_landed_records(spark, landing, max_files_per_trigger), table_dir)


def load_new_exports_into_store(
    spark: SparkSession, landing: str, store_dir: str, max_files_per_trigger: int | None = MAX_FILES_PER_TRIGGER
) -> None:
    """Appends the records of files not loaded before to an article store:
    publication day parsed, NaN scores null, and the files of each micro-batch
    written under their ``month`` folder.  The store grows with each landing
    instead of being rewritten, and period jobs read it with partition
    pruning (see ``tonetide.sources.store``)."""
    records = with_publication_dates(_landed_records(spark, landing, max_files_per_trigger))
    _append_once(records, store_dir, partition_by=[MONTH])


def read_loaded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored article table (committed files only); for a store written
    by :func:`load_new_exports_into_store` also ``pub_date`` and ``month``."""
    try:
        return spark.read.parquet(f"{table_dir}/data")
    except AnalysisException:
        empty = typed_records(spark.createDataFrame([], RAW_EXPORT_SCHEMA).withColumn(FILE_NAME, F.lit(None).cast("string")))
        return empty

"""The article feed and the stop-word lookup, read from Parquet."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.schema import REQUIRED_COLUMNS

ARTICLES_TABLE = "news_articles"
STOP_WORDS_TABLE = "stop_words"
CSV_EXPORTS_TABLE = "csv_exports"


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def articles_path(data_dir: str) -> str:
    return table_path(data_dir, ARTICLES_TABLE)


def stop_words_path(data_dir: str) -> str:
    return table_path(data_dir, STOP_WORDS_TABLE)


def require_columns(df: DataFrame, columns: Iterable[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail fast, before any job runs, when a needed column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"article input lacks required columns: {', '.join(missing)}")
    return df


def read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``news_articles`` table of ``data_dir``, columns checked."""
    return require_columns(spark.read.parquet(articles_path(data_dir)))


def read_stop_words(spark: SparkSession, data_dir: str, lexicons: Iterable[str] | None = None) -> DataFrame:
    """The stop-word lookup: one row per distinct word over all lexicons, or
    over the named ``lexicons`` only (the filter reaches the Parquet scan)."""
    stop = spark.read.parquet(stop_words_path(data_dir))
    if lexicons is not None:
        stop = stop.where(F.col("lexicon").isin(list(lexicons)))
    return stop.select(F.col("word")).where(F.col("word").isNotNull()).distinct()

"""The article store: the feed validated and written once, dates parsed.

Downstream jobs read the store instead of the raw feed: the publication day
is parsed once, NaN scores are already null, and the table is partitioned by
month, so a period or month filter prunes whole folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.dates import month_floor, publication_day
from tonetide.functions.scores import clean_score
from tonetide.schema import DATE, SCORE
from tonetide.sources.articles import require_columns

PUB_DATE = "pub_date"
MONTH = "month"


def with_publication_dates(articles: DataFrame) -> DataFrame:
    """Adds ``pub_date`` (rule P, else rule Y) and ``month``; NaN scores
    become null.  Other columns pass through in order."""
    return (
        articles.withColumn(SCORE, clean_score(SCORE))
        .withColumn(PUB_DATE, publication_day(DATE))
        .withColumn(MONTH, month_floor(F.col(PUB_DATE)))
    )


def write_article_store(articles: DataFrame, folder: str) -> DataFrame:
    """Validates, then writes the store partitioned by month.

    The required columns are checked before any job starts.  Rows are
    rebalanced by month before the write: with adaptive execution on, Spark
    splits a hot month into several files of the advisory size and merges
    small months, so neither one huge task nor millions of tiny files result.
    Undated rows land in their own (null) partition.  The whole store is
    replaced, also where the session overwrites single partitions by default.  Returns the stored
    table as read back.
    """
    require_columns(articles)
    stored = with_publication_dates(articles)
    stored.hint("rebalance", MONTH).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(MONTH).parquet(folder)
    return read_article_store(articles.sparkSession, folder, stored)


def read_article_store(spark: SparkSession, folder: str, like: DataFrame | None = None) -> DataFrame:
    """Reads a store written by :func:`write_article_store`."""
    if like is None:
        return spark.read.parquet(folder)
    return spark.read.schema(like.schema).parquet(folder).select(*like.columns)

"""Versions of articles over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonetide.schema import ID, INGESTED_AT


def article_versions(articles: DataFrame) -> DataFrame:
    """One row per version of each article, with ``valid_from`` and ``valid_to`` (null for
    the current one) in place of the arrival time.

    A record that only repeats the one before it starts no version.  Of records that
    arrived at the same moment the greatest by all columns counts, so the order of
    loading doesn't matter and loading a record twice changes nothing.  Every moment from
    an article's first arrival on has exactly one version.
    """
    others = [c for c in articles.columns if c not in (ID, INGESTED_AT)]
    record = F.struct(*others)
    moments = articles.groupBy(ID, INGESTED_AT).agg(F.max(record).alias("record"))
    order = Window.partitionBy(ID).orderBy(INGESTED_AT)
    before = F.lag("record").over(order)
    first = F.row_number().over(order) == 1
    return (
        moments.withColumn("starts", first | ~F.col("record").eqNullSafe(before))
        .where("starts")
        .select(ID, "record.*", F.col(INGESTED_AT).alias("valid_from"), F.lead(INGESTED_AT).over(order).alias("valid_to"))
    )


def as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The articles as they stood at ``moment``."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))

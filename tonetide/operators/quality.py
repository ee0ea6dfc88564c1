"""Feed validation: missing values, date parseability and re-deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonetide.functions.dates import date_by_prefix, date_by_ymd, publication_day
from tonetide.functions.scores import clean_score
from tonetide.operators.joins import broadcast_if_small
from tonetide.schema import CATEGORY, DATE, ID, INGESTED_AT, LABEL, SCORE


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: present and missing values (NaN counts as
    missing in floating-point columns).  One pass over the data, then a
    tiny unpivot of the single result row."""
    def missing(c: str):
        col = F.col(f"`{c}`")
        dtype = df.schema[c].dataType
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    sums = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.when(missing(c), 1)).alias(f"__nulls_{i}") for i, c in enumerate(df.columns)],
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__nulls_{i}").alias("nulls"))
            for i, c in enumerate(df.columns)
        ]
    )
    return sums.select(F.col("__rows"), F.inline(entries)).select(
        "column_name", (F.col("__rows") - F.col("nulls")).alias("non_null"), "nulls"
    )


def date_rule_outcome(date: str = DATE) -> F.Column:
    """Which date rules accept the text: null_input, both, prefix_only,
    ymd_only or neither."""
    p = date_by_prefix(date).isNotNull()
    y = date_by_ymd(date).isNotNull()
    return (
        F.when(F.col(date).isNull(), F.lit("null_input"))
        .when(p & y, F.lit("both"))
        .when(p, F.lit("prefix_only"))
        .when(y, F.lit("ymd_only"))
        .otherwise(F.lit("neither"))
    )


def date_parse_report(df: DataFrame, date: str = DATE) -> DataFrame:
    return df.groupBy(date_rule_outcome(date).alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def best_per_key(df: DataFrame, key: str, best: Column) -> DataFrame:
    """One row per key.  ``best`` picks the winner's other columns, in order, as a
    struct.

    Most keys have one row.  Only the rows of repeated keys, found by a count that
    reads nothing but the key, are aggregated; all others pass as they are, and their
    texts are neither sorted nor grouped.
    """
    repeated = df.groupBy(F.col(key).alias("__key")).count().where("count > 1").select("__key")
    repeated = broadcast_if_small(repeated)
    same = F.col(key).eqNullSafe(F.col("__key"))
    others = [F.col(f"__r.`{c}`").alias(c) for c in df.columns if c != key]
    winners = df.join(repeated, same, "left_semi").groupBy(key).agg(best.alias("__r")).select(key, *others)
    return df.join(repeated, same, "left_anti").unionByName(winners)


def latest_per_key(df: DataFrame, key: str = ID, order: str = INGESTED_AT) -> DataFrame:
    """One row per key: the record with the greatest ``order`` value.  Among records
    tied on it any one is returned."""
    return best_per_key(df, key, F.max_by(F.struct(*[F.col(c) for c in df.columns if c != key]), F.col(order)))


#: Characters around a category or label that don't count.
OUTER_SPACE = " \t\r\n"


def clean_records(records: DataFrame) -> DataFrame:
    """Article records with ``pub_date`` and, where a record can't be used, the
    ``reason``.  Category and label lose outer white space and become lower-case, null
    if nothing is left; a NaN score becomes null."""

    def plain(name: str) -> Column:
        text = F.lower(F.btrim(F.col(name), F.lit(OUTER_SPACE)))
        return F.when(text != "", text)

    faults = [F.when(F.col(ID).isNull(), "no id"), F.when(F.col("pub_date").isNull(), "no publication date")]
    return (
        records.withColumn("pub_date", publication_day(DATE))
        .withColumns({CATEGORY: plain(CATEGORY), LABEL: plain(LABEL), SCORE: clean_score(SCORE)})
        .withColumn("reason", F.nullif(F.concat_ws(", ", *faults), F.lit("")))
    )


def current_records(usable: DataFrame) -> DataFrame:
    """The latest record of each id, a missing arrival time counting as earliest.
    Ties go to the greatest by all columns in order, so reruns agree."""
    columns = [c for c in usable.columns if c != ID]
    return best_per_key(usable, ID, F.max(F.struct(INGESTED_AT, F.struct(*columns).alias("row")))["row"])

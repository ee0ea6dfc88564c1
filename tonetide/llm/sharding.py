"""Shards of near-equal size that keep equal texts together."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ranges of the hash order; one range is never cut.
RANGES = 1 << 16
# Rows of a shard are numbered in this many parts, so that no task numbers a
# whole shard.
PARTS = 512


def smallest_capacity(ends: list[int], shards: int) -> int:
    """The smallest capacity with which groups in a fixed order fit into
    ``shards`` contiguous shards; ``ends`` has the running total at each group."""
    total = ends[-1] if ends else 0
    low, high = -(-total // shards), total
    while low < high:
        capacity = (low + high) // 2
        at = 0
        for _ in range(shards):
            fits = bisect_right(ends, at + capacity) - 1
            at = max(at, ends[fits]) if fits >= 0 else at
        if at == total:
            high = capacity
        else:
            low = capacity + 1
    return high


def cut_points(sizes: list[int], shards: int) -> list[int]:
    """The shard of each group: contiguous, none above the smallest capacity.

    Filling every shard to the capacity would starve the last one.  So each
    shard ends at the group nearest to its fair share of what is left, as far as
    the capacity lets it and the shards after it can hold the rest.
    """
    ends, total = [], 0
    for s in sizes:
        total += s
        ends.append(total)
    capacity = smallest_capacity(ends, shards)
    # latest[k]: the smallest total at which k more shards can hold the rest.
    latest = [total]
    for _ in range(shards):
        need = latest[-1] - capacity
        latest.append(0 if need <= 0 else ends[bisect_left(ends, need)])
    out, at, first = [], 0, 0
    for k in range(shards - 1, -1, -1):
        most = bisect_right(ends, at + capacity)
        least = bisect_left(ends, latest[k]) + 1 if latest[k] > at else first
        fair = at + (total - at) / (k + 1)
        stop = bisect_left(ends, fair)
        if stop < len(ends) and abs(ends[stop] - fair) <= abs((ends[stop - 1] if stop else 0) - fair):
            stop += 1
        stop = max(first, min(max(stop, least), most)) if k else len(ends)
        out += [shards - 1 - k] * (stop - first)
        at, first = ends[stop - 1] if stop else at, stop
    return out


def shard_documents(
    docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8
) -> DataFrame:
    """Put every document into one of ``shards`` shards of near-equal bytes.

    Texts are ordered by hash, so equal texts are neighbours, and the order is
    divided into ``RANGES`` ranges.  Only the ranges' total sizes, a fixed number
    whatever the input, reach the driver, where a binary search finds the
    smallest shard capacity for which contiguous shards suffice.

    Returns per document: the id, ``size`` (UTF-8 bytes plus ``overhead``),
    ``text_crc32``, ``shard`` from 0 and ``slot``, its gapless number within the
    shard.  A null text counts as empty.  A group of equal texts larger than a
    fair share makes its shard as large as itself.  Documents that share an id
    and a text get slots in any order.  Other columns are dropped.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.shiftrightunsigned(F.xxhash64(text), 64 - (RANGES.bit_length() - 1)).cast("int")
    sized = docs.select(
        id_col,
        (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        place.alias("range"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(PARTS)).cast("int").alias("part"),
    ).checkpoint()
    found = sized.groupBy("range").agg(F.sum("size").alias("size")).orderBy("range").collect()
    spark = docs.sparkSession
    shard_of = spark.createDataFrame(
        list(zip([r["range"] for r in found], cut_points([r["size"] for r in found], shards))), "range int, shard int"
    )
    placed = sized.join(F.broadcast(shard_of), "range")
    # At most shards * PARTS rows.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "part")
        .agg(F.count("*").alias("n"))
        .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "part").orderBy(id_col, "text_crc32")
    return (
        placed.withColumn("row", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), ["shard", "part"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("offset") + F.col("row")).cast("long").alias("slot"))
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

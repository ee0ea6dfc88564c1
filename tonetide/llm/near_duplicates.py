"""Near-duplicate documents by bottom-k sketches of their word shingles."""

from __future__ import annotations

from math import ceil, comb, log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.batches import map_texts
from tonetide.llm.components import connected_components, join_groups
from tonetide.llm.words import Words, mix
from tonetide.operators.joins import broadcast_if_small

#: Retained hash values per document.
SKETCH = 32
#: Accepted chance that the sketches miss a pair of documents at the threshold.
MISSED = 2e-6
#: Lists up to this length give pairs; longer ones are compared within a task.
SHORT_LIST = 16
#: Documents in such a task, about.
TILE = 1000


def sketch_size(percent: int, k: int) -> int:
    """``k``, or more where two sketches of ``k`` values might share none although
    the documents are similar enough."""
    return k if percent >= 100 else max(k, ceil(log(MISSED) / log(1 - percent / 100)))


def shared_values(percent: int, k: int) -> int:
    """How many of ``k`` values the sketches of two similar documents share at
    least.  For documents at the threshold the count is binomial; fewer have a
    chance of ``MISSED`` at most.  It is 14 of 32 for 80 percent."""
    p, fewer = percent / 100, 0.0
    for n in range(k):
        fewer += comb(k, n) * p**n * (1 - p) ** (k - n)
        if fewer > MISSED:
            return max(1, n)
    return k


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle: int, k: int = SKETCH) -> DataFrame:
    """Per document: ``id``, ``n`` (distinct shingles), ``set_key`` (equal for
    equal shingle sets) and ``sketch``, its ``k`` smallest shingle hashes."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        sets = Words(batch.column(1), lower=True).shingle_sets(shingle)
        keys = [
            b"%016x%016x" % (int(s.sum()), int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum())) for s in sets
        ]
        return {
            "id": batch.column(0),
            "n": [len(s) for s in sets],
            "set_key": keys,
            "sketch": [s[:k].view(np.int64) for s in sets],
        }

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(
        docs.select(id_col, text_col), run, f"id {kind}, n int, set_key binary, sketch array<bigint>"
    )


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and the whole shingle set of each document, as hashes."""

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        sets = Words(batch.column(1), lower=True).shingle_sets(shingle)
        return {"id": batch.column(0), "shingles": [s.view(np.int64) for s in sets]}

    kind = docs.schema[id_col].dataType.simpleString()
    return map_texts(docs.select(id_col, text_col), run, f"id {kind}, shingles array<bigint>")


def _estimate(k: int) -> Column:
    """Share of the union's ``k`` smallest values that both sketches hold."""
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, k)
    both = F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), union)
    return F.size(both) / F.size(union)


def _rare_values(reps: DataFrame, percent: int, k: int) -> DataFrame:
    """Inverted lists: ``value`` and ``id``.

    Similar documents share at least t retained values.  So a document that has
    fewer than t in common with all others together needs no list, which holds
    for most that merely quote a common passage.  And two sketches with t values
    in common also meet in the size - t + 1 rarest of each, so the commonest
    values need no list either.
    """
    values = reps.select("id", "n", F.explode("sketch").alias("value"))
    lists = values.groupBy("value").agg(F.count("*").alias("c")).where("c > 1")
    n = F.col("n")
    whole = F.ceil(n * percent / 100) - F.greatest(F.lit(0), F.ceil(n * 100 / percent) - k)
    needed = F.when(n <= k, F.greatest(F.lit(1), whole)).otherwise(shared_values(percent, k))
    alone = F.least(n, F.lit(k)) - F.size("shared")
    rare = F.greatest(F.lit(0), F.least(n, F.lit(k)) - needed + 1 - alone).cast("int")
    return (
        values.join(lists, "value")
        .groupBy("id", "n")
        .agg(F.array_sort(F.collect_list(F.struct("c", "value"))).alias("shared"))
        .where(F.size("shared") >= needed)
        .select("id", F.explode(F.slice("shared", F.lit(1), rare)).alias("x"))
        .select("id", "x.value")
    )


def _links_of_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose whole shingle sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    total = F.size("set_a") + F.size("set_b") - common
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .where(100 * common >= percent * total)
        .select("a", "b")
    )


def _common_counts(sets: list[np.ndarray], columns: int = 2048) -> np.ndarray:
    """Number of shingles that each two of ``sets`` have in common."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, col, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    row, col = row[times[col] > 1], place[col[times[col] > 1]]
    order = np.argsort(col, kind="stable")
    row, col = row[order], col[order]
    out = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for at in range(0, int(place[-1]) + 1, columns):
        a, b = np.searchsorted(col, [at, at + columns])
        has = np.zeros((len(sets), columns), dtype=np.float32)
        has[row[a:b], col[a:b] - at] = 1
        out += has @ has.T
    return out


def _links_of_groups(members: DataFrame, sets: DataFrame, kind: str, percent: int) -> DataFrame:
    """Links within groups of documents (``hub``, ``id``, ``n``), whole sets
    compared in tasks that return a link to the smallest id for each document.

    Similar sets differ in size by no more than the threshold allows, so a task
    has the documents of two neighbouring size classes, and only a tile of them
    against another where they are many.
    """
    level = F.floor(F.log("n") / float(np.log(100 / percent)) + 1e-9).cast("int")
    placed = members.withColumn("level", F.explode(F.array(level, level + 1)))
    group = ["hub", "level"]
    many = placed.groupBy(*group).count().where(F.col("count") > TILE)
    tiles = F.coalesce(F.ceil(F.col("count") / TILE), F.lit(1)).cast("int")
    dealt = (
        placed.join(broadcast_if_small(many), group, "left")
        .withColumn("own", F.pmod(F.xxhash64("id"), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .select("id", *group, F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("id", ignore_index=True)
        ids, root = pdf["id"].to_numpy(), np.arange(len(pdf))
        if len(pdf) > 1:
            common = _common_counts(list(pdf["shingles"]))
            size = pdf["shingles"].map(len).to_numpy()
            i, j = np.nonzero(np.triu(100 * common >= percent * (size[:, None] + size - common), 1))
            join_groups(root, i, j)
        moved = root != np.arange(len(pdf))
        return pd.DataFrame({"a": ids[moved], "b": ids[root][moved]})

    return dealt.join(sets, "id").groupBy(*group, "x", "y").applyInPandas(compare, f"a {kind}, b {kind}")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle: int = 5,
    percent: int = 80,
    k: int = SKETCH,
) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Words are runs of bytes other than white space, A-Z in lower case.  Two
    documents are linked when their distinct ``shingle``-word shingles have a
    Jaccard similarity of ``percent`` or more.  Returns one row per document:
    the id, ``n_shingles``, ``component_id`` (smallest id reachable by links)
    and ``kept`` (the id is that smallest one).

    Documents with equal shingle sets are folded first, so copies never form
    pairs.  Each document keeps the ``k`` smallest hashes of its set, or more for
    a low ``percent``; inverted
    lists of these give candidates.  Short lists give pairs, which the sketch of
    the union filters by its estimate; the members of long lists meet within
    tasks that return no pairs.  In both cases the whole sets decide.

    A text that is null, empty or without words is linked with nothing.  A
    text shorter than a shingle is one shingle.  Rows that share an id are one
    document with the links of all of them.  A row without an id is kept unless
    its shingles are all those of a row with one.  Extra columns are ignored.
    """
    k = sketch_size(percent, k)
    sk = sketches(docs, id_col, text_col, shingle, k).checkpoint()
    classes = sk.where("n > 0").groupBy("set_key").agg(F.min("id").alias("rep"))
    members = sk.select("id", "n", "set_key").join(classes, "set_key", "left")
    reps = sk.join(classes, F.col("id") == F.col("rep"), "left_semi").select("id", "n", "sketch")
    lists = _rare_values(reps, percent, k).checkpoint()
    length = lists.groupBy("value").agg(F.count("*").alias("c"), F.min("id").alias("hub")).where("c > 1")

    least = shared_values(percent, k) / k
    sized = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent
    short = lists.join(length.where(F.col("c") <= SHORT_LIST).select("value"), "value")
    pairs = (
        short.select("value", F.col("id").alias("a"))
        .join(short.select("value", F.col("id").alias("b")), "value")
        .where("a < b")
        .select("a", "b")
        .distinct()
    )
    for side in "ab":
        pairs = pairs.join(reps.select(*[F.col(c).alias(f"{c}_{side}") for c in reps.columns]), F.col(side) == F.col(f"id_{side}"))
    pairs = pairs.where(sized & (_estimate(k) >= least)).select("a", "b").checkpoint()
    long = length.where(F.col("c") > SHORT_LIST).select("value", "hub")
    grouped = lists.join(long, "value").select("hub", "id").distinct().join(reps.select("id", "n"), "id").checkpoint()

    # Only the texts that are compared are shingled again.
    ids = pairs.select(F.explode(F.array("a", "b")).alias(id_col)).unionAll(grouped.select("id")).distinct()
    texts = docs.select(id_col, text_col).join(broadcast_if_small(ids), id_col, "left_semi")
    sets = shingle_sets(texts, id_col, text_col, shingle).checkpoint()
    kind = docs.schema[id_col].dataType.simpleString()
    links = _links_of_pairs(pairs, sets, percent).unionAll(_links_of_groups(grouped, sets, kind, percent))
    component = connected_components(links)
    return (
        members.join(component.withColumnRenamed("node", "rep"), "rep", "left")
        .withColumn("component_id", F.coalesce("component", "rep", "id"))
        .select(
            F.col("id").alias(id_col),
            F.col("n").cast("long").alias("n_shingles"),
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4)

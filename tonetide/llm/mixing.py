"""Mixing sources to target weights, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tonetide.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
#: A source is repeated at most this many times.
MOST_COPIES = 3
# Slices of the hash range in which a source's words are counted.
SLICES = 4096
_DRAW = 1 << 24


def _draw(id_col: str, seed: int) -> Column:
    """A number from 0 to 2^24 - 1 that depends on the id and the seed only."""
    return F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(_DRAW))


def source_targets(sizes: DataFrame, weights: list[float], most: float = MOST_COPIES) -> DataFrame:
    """Targets that share the size of all sources by weight.

    ``sizes`` has ``source`` and ``source_size``; there is one row per source,
    so its total order is one small sort.  Sources take the ``weights`` in turn,
    in code point order with null last.  A target stops at ``most`` times its
    source's size and the excess is shared among the others by weight.  In the
    order of size over weight the sources that stop come first, so running sums
    give the level at which the rest settle: the level of the first source that
    doesn't stop, after which it only falls.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int"))
    cap = F.col("source_size") * float(most)
    by_cap = Window.orderBy("reach", F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", cap)
        .withColumn("reach", F.col("cap") / F.col("weight"))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("settled", F.max(F.when(F.col("reach") > F.col("level"), F.col("level"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("settled") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "weight", "target")
    )


def plan_mix(
    docs: DataFrame,
    weights: list[float],
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    most: float = MOST_COPIES,
    seed: int = 1,
) -> DataFrame:
    """``docs`` with ``size`` (words), ``source_size``, ``target`` and
    ``copies``, how often the mix takes each document.

    A source's rate is its target over its size.  Each document is taken
    floor(rate) times, and once more if its hash draw falls below the fraction.
    Documents differ much in length, so the fraction is turned into the draw
    below which the source's words actually add up to it: one count of words by
    source and slice of the hash range gives that cut.  Reruns agree.

    Words are counted per source and slice before any shuffle, so a source with
    a third of all rows is no heavier than another.  Null sources form one
    source.  A null or empty text has size 0.  Documents that share an id are
    taken alike.  Extra columns stay; names of added columns must be free.
    """
    sized = docs.withColumn("size", F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"))
    draw = _draw(id_col, seed)
    part = F.floor(draw / (_DRAW // SLICES)).cast("int")
    counts = (
        sized.select(F.col(source_col).alias("source"), "size", part.alias("slice"), draw.alias("draw"))
        .groupBy("source", "slice")
        .agg(F.sum("size").alias("words"), F.max("draw").alias("last"))
        .checkpoint()
    )
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # Guards a whole rate against a last digit lost in the sums.
    whole = F.floor(rate + 1e-9)
    targets = targets.withColumn("whole", whole).withColumn("extra", F.greatest(rate - whole, F.lit(0.0)))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.col("extra") * F.col("source_size")
    reached = F.col("reached")
    # The slice in which the wanted words are reached counts if that comes
    # nearer to them than leaving it out.
    cuts = (
        counts.withColumn("reached", F.sum("words").over(running))
        .join(targets.select(F.col("source").alias("s"), "extra", "source_size"), F.col("source").eqNullSafe(F.col("s")))
        .where((wanted > 0) & (reached - F.col("words") / 2 <= wanted))
        .groupBy("source")
        .agg(F.max("last").alias("cut"))
    )
    rates = targets.join(
        cuts.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left"
    ).select(
        F.col("source").alias("mix_source"), "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut")
    )
    return (
        sized.join(broadcast_if_small(rates), F.col(source_col).eqNullSafe(F.col("mix_source")), "left")
        .withColumn("copies", (F.col("whole") + F.when(draw <= F.col("cut"), 1).otherwise(0)).cast("int"))
        .drop("mix_source", "whole", "cut")
    )


def mix_sources(docs: DataFrame, weights: list[float], **options) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``plan_mix`` takes
    it, with the columns of ``docs``."""
    names = {"id_col": "doc_id", "text_col": "text", "source_col": "source"}
    used = {k: F.col(f"`{options.pop(k, name)}`").alias(k) for k, name in names.items()}
    # Packed, the caller's columns can't clash with those of the plan.
    packed = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row"), *used.values())
    planned = plan_mix(packed, weights, **{k: k for k in names}, **options)
    copies = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return planned.where("copies > 0").select("row", copies).select("row.*")


def mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, sources weighing 1, 2
    and 3 in turn."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_mix(docs, [1, 2, 3]).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )

"""Near-duplicate vectors by products of quantised tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.components import connected_components, join_groups

#: Vectors in a tile, about.
TILE = 4096


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 components, a scale for each vector and the length
    of what rounding lost."""
    scale = np.maximum(np.abs(unit).max(axis=1, initial=0.0), 1e-30) / 127
    q = np.rint(unit / scale[:, None]).astype(np.int8)
    return q, scale, np.linalg.norm(unit - q * scale[:, None], axis=1)


def similar_pairs(a: np.ndarray, b: np.ndarray, least: float, rows: int = 256) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with a[i] . b[j] >= ``least``, for unit vectors.

    For x = x' + e and y = y' + f the product x . y differs from the quantised
    one by at most |e| + |f| (1 + |e|), so a pair whose quantised product is lower
    than ``least`` by more than that is out for certain.  The rest is computed
    again in double precision.
    """
    (qa, sa, ea), (qb, sb, eb) = quantise(a), quantise(b)
    fa, fb = (q.astype(np.float32) * s[:, None].astype(np.float32) for q, s in ((qa, sa), (qb, sb)))
    slack = eb.max(initial=0.0) * (1 + ea) + ea + 1e-4  # the last for single precision
    for at in range(0, len(a), rows):
        near = fa[at : at + rows] @ fb.T >= (least - slack[at : at + rows, None]).astype(np.float32)
        if not near.any():
            continue
        i, j = np.nonzero(near)
        i += at
        for k in range(0, len(i), 1 << 16):
            x, y = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            linked = np.einsum("ij,ij->i", a[x], b[y]) >= least
            yield x[linked], y[linked]


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", tile: int = TILE
) -> DataFrame:
    """Link vectors whose cosine is ``least`` or more, in double precision.

    Returns per vector: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links, itself included) and
    ``kept`` (the id is that smallest one).

    Equal vectors are folded first.  The others are dealt by hash into tiles of
    about ``tile`` vectors, and one task compares two tiles; it returns a count
    and a group for each vector, never pairs.  Every two tiles meet, so the work
    grows with the square of the distinct vectors; only the exact bound of the
    quantised product saves work, and no pair is lost.

    A vector that is null, zero, or holds null or non-finite components is
    linked with nothing, and so are vectors of different lengths with one
    another.  Rows that share an id are one node of the links, and a row without
    an id links with equal vectors only.  Other columns are dropped.
    """
    v = F.col("v")
    sound = (
        (F.size(v) > 0)
        & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists(v, lambda x: x != 0)
    )
    # Single precision stays as it is until vectors are compared, which halves what moves.
    single = vectors.schema[vector_col].dataType.elementType.typeName() == "float"
    number = "float" if single else "double"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast(f"array<{number}>").alias("v"))
    rows = rows.withColumn("v", F.when(sound, F.transform("v", lambda x: x + F.lit(0.0).cast(number))))
    classes = (
        rows.where("v is not null").groupBy("v").agg(F.min("id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    )
    tiles = max(1, round(classes.count() / tile))
    own = F.pmod(F.xxhash64("rep"), F.lit(tiles)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    dealt = (
        classes.where("rep is not null")
        .withColumn("own", own)
        .withColumn("other", met)
        .select("rep", "copies", "v", "own", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
    )

    def compare(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        x, y = key
        pdf = pdf.sort_values("rep", ignore_index=True)
        copies, own = pdf["copies"].to_numpy(), pdf["own"].to_numpy()
        links, root = np.zeros(len(pdf), np.int64), np.arange(len(pdf))
        length = pdf["v"].map(len).to_numpy()
        for n in np.unique(length):
            a, b = np.flatnonzero((own == x) & (length == n)), np.flatnonzero((own == y) & (length == n))
            if not len(a) or not len(b):
                continue
            left, right = _unit(pdf["v"], a), _unit(pdf["v"], b)
            for i, j in similar_pairs(left, right, least):
                i, j = a[i], b[j]
                if x == y:
                    i, j = i[i != j], j[i != j]
                links += np.bincount(i, copies[j], len(pdf)).astype(np.int64)
                if x != y:
                    links += np.bincount(j, copies[i], len(pdf)).astype(np.int64)
                if len(i):
                    join_groups(root, i, j)
        found = links > 0
        rep = pdf["rep"].to_numpy()
        return pd.DataFrame({"rep": rep[found], "links": links[found], "root": rep[root][found]})

    kind = rows.schema["id"].dataType.simpleString()
    linked = dealt.groupBy("x", "y").applyInPandas(compare, f"rep {kind}, links bigint, root {kind}").checkpoint()
    counts = linked.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(linked.select("rep", "root")).withColumnRenamed("node", "rep")
    found = classes.join(counts, "rep", "left").join(groups, "rep", "left")
    out = rows.join(found.withColumnRenamed("v", "w"), F.col("v") == F.col("w"), "left")
    component = F.coalesce("component", "rep", "id")
    return out.select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"),
    )


def _unit(vectors: pd.Series, at: np.ndarray) -> np.ndarray:
    v = np.stack(vectors.iloc[at].to_numpy()).astype(float)
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node of
    ``links`` that isn't the smallest of its component.

    ``links`` has two columns of ids; direction, repeats and self-links don't
    matter, and a link with a null end is ignored.  Alternates two steps, each
    of which only groups and joins: link the larger neighbours of a node to its
    smallest neighbour, then link the smaller neighbours to the smallest.  The
    number of links never grows, and the links end as one star per component.
    Every step is checkpointed, so a lost executor costs one step at most.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = (
        links.where(a != b)
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
        .checkpoint()
    )
    seen = _digest(edges)
    while seen[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(
            edges.select("lo", "hi")
        )
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (
            both.where("v > u").join(least, "u").select(F.col("v").alias("hi"), F.col("m").alias("lo"))
        ).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = small.unionAll(least.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _digest(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
    return tuple(row)


def join_groups(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of i and j; ``root`` holds the smallest position."""
    while True:
        low = np.minimum(root[i], root[j])
        before = root.copy()
        np.minimum.at(root, root[i], low)
        np.minimum.at(root, root[j], low)
        while (root[root] != root).any():
            root[:] = root[root]
        if (before == root).all():
            return

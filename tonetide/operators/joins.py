"""Join helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it holds at most this many rows; larger
# lookups fall back to a shuffled join.
DEFAULT_BROADCAST_ROWS = 100_000


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys`` in which a null key matches a null key.

    Grouped results keep null as its own group, so lookups keyed by a group
    must match nulls too.  Spark plans ``<=>`` keys as ordinary hash keys,
    so the join can still be broadcast or shuffled by AQE as sizes demand.
    """
    aliases = {k: f"__key_{i}" for i, k in enumerate(keys)}
    r = right.select(
        *[F.col(k).alias(a) for k, a in aliases.items()],
        *[c for c in right.columns if c not in aliases],
    )
    cond = [left[k].eqNullSafe(r[a]) for k, a in aliases.items()]
    return left.join(r, cond, how).drop(*aliases.values())


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it is small.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the lookup turns out to be large; then the plain DataFrame is returned and
    Spark picks a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df

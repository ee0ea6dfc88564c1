"""Sentiment-score cleaning.

A NaN score would poison ``avg`` and compare greater than every number, so
every statistic works on the score with NaN turned into null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCORE = "afinn_score"


def clean_score(score: Column | str = SCORE) -> Column:
    """The score as a double with NaN mapped to null."""
    c = F.col(score) if isinstance(score, str) else score
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))

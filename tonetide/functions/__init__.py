"""Column-level functions: date parsing, score cleaning and tokenising."""

from tonetide.functions.dates import (
    date_by_prefix,
    date_by_ymd,
    hours_after_day_start,
    month_floor,
    month_label,
    publication_day,
)
from tonetide.functions.scores import clean_score
from tonetide.functions.text import WORD_PATTERN, words

__all__ = [
    "WORD_PATTERN",
    "clean_score",
    "date_by_prefix",
    "date_by_ymd",
    "hours_after_day_start",
    "month_floor",
    "month_label",
    "publication_day",
    "words",
]

"""Splitting article text into words.

A word is a maximal run of letters, combining marks, digits and underscores.
The run continues across one apostrophe (straight or curly) or period that
stands between two letters, and across one period, comma or apostrophe that
stands between two digits.  Everything else separates words, and text is
lower-cased first.  So ``Don't stop: the U.S. economy's well-known 3.5% rise``
gives ``don't stop the u.s economy's well known 3.5 rise``.

The pattern uses possessive quantifiers only: Java's regex engine then never
backtracks through a long run, so a 30,000-letter token costs one pass and no
stack depth.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for one word, as described in the module docstring.
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]++"
    r"(?:(?:(?<=\p{L})['’.](?=\p{L})|(?<=\p{N})[.,'’](?=\p{N}))[\p{L}\p{M}\p{N}_]++)*+"
)


def words(text: Column | str) -> Column:
    """Array of the lower-cased words of ``text``; null text gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(WORD_PATTERN), 0)

"""Parsing the raw publication-date text of the article feed.

The feed writes dates in many shapes.  Two parsing rules are offered, and
each returns a ``DateType`` column that is null whenever the text does not fit
the rule or names an impossible day:

* rule P (:func:`date_by_prefix`) reads a leading ``yyyy-M-d`` or ``yyyy/M/d``
  and ignores whatever follows, so ``2019-01-31 10:00:00`` is 2019-01-31;
* rule Y (:func:`date_by_ymd`) needs the whole text, surrounding white space
  aside, to be year, month and day with at most one non-digit between the
  parts, so ``20190105`` and ``2019.01.05`` parse but a trailing time does not.

Both are pure Spark expressions (regular expressions plus ``try_to_date``),
so they run inside whole-stage code generation and never throw under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rule P: four-digit year, '-' or '/', one- or two-digit month, '-' or '/',
# one- or two-digit day, at the start of the text.
PREFIX_DATE_PATTERN = r"^(\d{4})[-/](\d{1,2})[-/](\d{1,2})"

# Rule Y: the whole text (white space around it ignored) is year, month and
# day, each pair split by at most one non-digit character.
YMD_DATE_PATTERN = r"^\s*(\d{4})\D?(\d{1,2})\D?(\d{1,2})\s*$"

# Month-axis label, e.g. "Jan 2019".
MONTH_LABEL_FORMAT = "MMM yyyy"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_from_parts(text: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(text, pattern, i) for i in (1, 2, 3)]
    return F.when(
        text.rlike(pattern),
        F.try_to_date(F.concat_ws("-", *parts), "yyyy-M-d"),
    )


def date_by_prefix(text: Column | str) -> Column:
    """Rule P: the date at the start of the text; trailing text is ignored."""
    return _date_from_parts(_as_column(text), PREFIX_DATE_PATTERN)


def date_by_ymd(text: Column | str) -> Column:
    """Rule Y: the whole text is a year-month-day with lenient separators."""
    return _date_from_parts(_as_column(text), YMD_DATE_PATTERN)


def publication_day(text: Column | str) -> Column:
    """Rule P, falling back to rule Y when P gives nothing."""
    c = _as_column(text)
    return F.coalesce(date_by_prefix(c), date_by_ymd(c))


def month_floor(day: Column | str) -> Column:
    """First day of the month, as a date (``trunc`` keeps ``DateType``)."""
    return F.trunc(_as_column(day), "month")


def hours_after_day_start(ts: Column | str, day: Column | str) -> Column:
    """Whole hours from the start (UTC) of ``day`` to the timestamp ``ts``,
    negative when ``ts`` is earlier; null when either is null.  Both sides
    are counted from the epoch, so the session time zone plays no part."""
    seconds = F.unix_seconds(_as_column(ts)) - F.unix_date(_as_column(day)).cast("bigint") * 86_400
    return F.floor(seconds / 3_600).cast("bigint")


def month_label(month: Column | str) -> Column:
    """English axis label such as ``Jan 2019``."""
    return F.date_format(_as_column(month), MONTH_LABEL_FORMAT)

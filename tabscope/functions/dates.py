"""Recognising dates written as text.

A value counts as a date when it is ``yyyy-MM-dd``, ``dd/MM/yyyy`` or
``MM/dd/yyyy`` (day-first is tried before month-first), optionally followed
by a time of day.  Empty strings and words never parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date spellings, tried in this order.
ALL_DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "MM/dd/yyyy")

_DATE_PART = r"^\s*(\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4})"
_TIME_PART = r"([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\s*$"


def parse_date_text(c: Column, formats: tuple[str, ...] = ALL_DATE_FORMATS) -> Column:
    """Date parsed from text in one of ``formats``; null when it does not parse."""
    shaped = c.rlike(_DATE_PART + _TIME_PART)
    date_part = F.regexp_extract(c, _DATE_PART, 1)
    parsed = F.coalesce(*[F.try_to_date(date_part, fmt) for fmt in formats])
    return F.when(shaped, parsed)


def parse_timestamp_text(c: Column, formats: tuple[str, ...] = ALL_DATE_FORMATS) -> Column:
    """Timestamp at midnight UTC of :func:`parse_date_text`."""
    return parse_date_text(c, formats).cast("timestamp")


def date_parses(c: Column, formats: tuple[str, ...] = ALL_DATE_FORMATS) -> Column:
    return parse_date_text(c, formats).isNotNull()

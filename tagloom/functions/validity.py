"""Strict parsing of the text dates and times the order and behaviour systems deliver.

A value is valid only when it is written exactly in the expected pattern and
names a real calendar day (and time of day). Everything else parses to NULL
instead of raising, so bad rows can be counted and set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text → DATE, NULL unless it is exactly that form and a real date (year ≥ 1)."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    ok = c.rlike(DATE_PATTERN) & (F.substring(c, 1, 4) != "0000")
    return F.when(ok, parsed)


def strict_timestamp(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as UTC → TIMESTAMP, NULL unless exact and real.

    The zone is fixed inside the parsed text, so the instant does not depend
    on the session time zone; one strict parse validates the calendar fields.
    """
    c = _col(c)
    ok = c.rlike(TIME_PATTERN) & (F.substring(c, 1, 4) != "0000")
    return F.when(ok, F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def date_of_text(c: str | Column) -> Column:
    """UTC calendar date written in a ``yyyy-MM-dd HH:mm:ss`` text (the caller checks validity)."""
    return F.try_to_date(F.substring(_col(c), 1, 10), "yyyy-MM-dd")


def hour_of_text(c: str | Column) -> Column:
    """Hour written in a ``yyyy-MM-dd HH:mm:ss`` text (the caller checks validity)."""
    return F.substring(_col(c), 12, 2).cast("int")

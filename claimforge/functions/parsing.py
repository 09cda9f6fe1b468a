"""Column expressions that turn landed text into typed values.

Every parser is a plain Spark expression (regular-expression guard plus a
``try_*`` conversion), so typing stays inside whole-stage code generation and
an unreadable value becomes NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number: optional sign, digits, optional point with fraction, optional exponent.
AMOUNT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A calendar date YYYY-MM-DD, optionally followed by T or a space and anything.
DATE_PREFIX_PATTERN = r"(?s)^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$"
# Date, T or space, HH:MM:SS, optional fraction, optional Z (UTC).
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?$"
# Plain decimal integer, used when inferring column types.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Exact date, used when inferring column types.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters stripped from both ends of landed text.
WHITESPACE = " \t\n\r\x0b\x0c"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def parse_amount(c: Column | str) -> Column:
    """Text to double; anything but a plain decimal number gives NULL.

    ``'N/A'``, ``'$12.00'``, ``'1,234.50'`` and ``'77,00'`` are unreadable;
    ``'-0.00'`` stays minus zero.
    """
    s = strip_ws(c)
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast("double"))


def parse_date_prefix(c: Column | str) -> Column:
    """Text that starts with a valid ``YYYY-MM-DD`` gives that date, else NULL.

    Impossible calendar dates (``2024-02-31``) and other layouts
    (``2024/03/01``, ``01-03-2024``) give NULL.
    """
    s = strip_ws(c)
    return F.when(s.rlike(DATE_PREFIX_PATTERN), F.substring(s, 1, 10).try_cast("date"))


def parse_timestamp(c: Column | str) -> Column:
    """``YYYY-MM-DD[T ]HH:MM:SS[.fff][Z]`` read as UTC, else NULL."""
    s = strip_ws(c)
    # The guard fixes the layout; the cast (in the UTC session zone) rejects
    # impossible calendar values such as 2024-02-30 or hour 25.
    norm = F.translate(F.btrim(s, F.lit("Z")), "T", " ")
    return F.when(s.rlike(TIMESTAMP_PATTERN), norm.try_cast("timestamp"))


def utc_timestamp(value: dt.datetime) -> Column:
    """A timestamp literal for ``value`` read as UTC wall-clock time.

    Built field by field with an explicit zone, so neither the Python
    process's local zone nor the session zone can shift it.  Aware values
    are converted to UTC first.
    """
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    seconds = Decimal(value.second) + Decimal(value.microsecond) / Decimal(1_000_000)
    return F.make_timestamp(
        F.lit(value.year),
        F.lit(value.month),
        F.lit(value.day),
        F.lit(value.hour),
        F.lit(value.minute),
        F.lit(seconds).cast("decimal(16,6)"),
        F.lit("UTC"),
    )


def folder_date(path: Column | str) -> Column:
    """The load date named by an ``ingestion_YYYYMMDD`` folder in a path."""
    digits = F.regexp_extract(_col(path), r"ingestion_([0-9]{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def at_hour(d: Column | str, hour: int) -> Column:
    """Timestamp at ``hour``:00:00 UTC on date ``d``."""
    return F.to_timestamp(_col(d)) + F.make_interval(hours=F.lit(hour))


def month_start(d: Column | str) -> Column:
    """First day of the month holding date or timestamp ``d``."""
    return F.trunc(F.to_date(_col(d)), "month")


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days from timestamp ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(86_400_000_000.0)


def normalize_code(c: Column | str) -> Column:
    """Case- and space-insensitive form of a code (``' outpatient '`` is ``OUTPATIENT``)."""
    return F.upper(strip_ws(c))

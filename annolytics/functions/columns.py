"""Column expressions used across jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from annolytics.functions import patterns as P

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def trim_ws(c: str | Column) -> Column:
    """Trim space, tab, LF, CR and form feed from both ends (by default Spark's trim removes only spaces)."""
    return F.trim(_col(c), F.lit(P.WS_CHARS))


def is_blank(c: str | Column) -> Column:
    """True when a string is null or holds only white space."""
    c = _col(c)
    return c.isNull() | (trim_ws(c) == "")


# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_float(c: str | Column) -> Column:
    """Text to float: a trimmed decimal number, 'NaN' in any case, else null."""
    t = trim_ws(_col(c))
    return (
        F.when(F.lower(t) == "nan", F.lit(float("nan")).cast("float"))
        .when(t.rlike(DECIMAL), t.try_cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def hex8_bucket(value: Column, modulo: int = 100) -> Column:
    """The first 8 hex digits of md5(value) as an unsigned number, modulo ``modulo``."""
    return F.pmod(F.conv(F.substring(F.md5(value), 1, 8), 16, 10).cast("long"), F.lit(modulo)).cast("int")

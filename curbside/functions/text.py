"""Strict parsing of CSV text fields into typed values.

Each parser returns ``(ok, value)``-style expressions built from built-in
functions only, so conversion stays inside whole-stage code generation.  A
field that does not follow the rule yields NULL; callers decide whether that
means "drop", "NULL" or "quarantine".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer: optional sign and ASCII digits, optional surrounding white space.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
# A plain decimal: optional sign, digits with an optional fraction, or a bare
# fraction such as ".00"; optional surrounding white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
# The exact CSV date-time layout: yyyy-MM-dd HH:mm:ss.
CSV_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# The message date-time layouts: ISO-8601 with a T, or with a space.
MESSAGE_DATETIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text: Column | str) -> Column:
    """INT value of an integer text, else NULL ('161.0', ' ', 'N/A' give NULL)."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), F.trim(t).try_cast("int"))


def parse_decimal(text: Column | str) -> Column:
    """DOUBLE value of a plain decimal text, else NULL ('', '1,2', NULL)."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), F.trim(t).try_cast("double"))


def parse_datetime(text: Column | str, pattern: str = CSV_DATETIME_PATTERN) -> Column:
    """TIMESTAMP_NTZ of a text in the exact layout naming a real date-time.

    The layout is checked by ``pattern``; ``try_cast`` then rejects dates and
    times that do not exist (month 13, 30 February, hour 99).
    """
    t = _col(text)
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def parse_message_datetime(text: Column | str) -> Column:
    """Message date-time with a ``T`` or a space between date and time."""
    return parse_datetime(text, MESSAGE_DATETIME_PATTERN)


def is_blank_or_null(text: Column | str) -> Column:
    """True when a CSV field is missing (NULL) or empty ('')."""
    t = _col(text)
    return t.isNull() | (t == F.lit(""))

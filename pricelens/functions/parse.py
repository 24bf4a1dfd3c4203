"""Column expressions that read the raw listing text.

Every parse is total: text that does not have the accepted shape gives NULL
instead of an error, whatever the session's ANSI setting, and the shape test
is separate from the value so callers can tell "malformed" from "out of range".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text shapes, as Java regular expressions; \z allows no line break at the end.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"  # optional minus, digits, optional fraction
INTEGER_TEXT = r"^ *-?[0-9]+ *\z"  # optional minus, digits, surrounding spaces
DATE_TEXT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"  # yyyy-MM-dd, years 0001-9999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_text(c: Column | str) -> Column:
    """Price text with ASCII spaces removed (non-breaking spaces stay)."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_TEXT)


def decimal_value(text: Column) -> Column:
    """Value of decimal-shaped text as decimal(38,10); NULL if not decimal-shaped.

    Fraction digits beyond the tenth are dropped, as rounding to cents only looks
    at the third.  Where they alone lift a value above whole cents, its tenth digit
    becomes 1, so that it compares with limits as the whole text does.  Integer parts
    too long for 28 digits give NULL, which the range checks treat as out of range.
    """
    lifted = F.regexp_replace(text, r"^(-?[0-9]+\.[0-9]{2}0{7})0(?=[0-9]*[1-9])", "$11")
    head = F.regexp_extract(lifted, r"^(-?[0-9]+(\.[0-9]{0,10})?)", 1)
    return F.when(is_decimal_text(text), head.try_cast("decimal(38,10)"))


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def integer_value(c: Column | str) -> Column:
    """Value of integer-shaped text as bigint; NULL if malformed or beyond bigint."""
    c = _col(c)
    return F.when(is_integer_text(c), F.trim(c).try_cast("bigint"))


def is_date_text(c: Column | str) -> Column:
    """True for a real calendar date written yyyy-MM-dd."""
    return date_value(c).isNotNull()


def date_value(c: Column | str) -> Column:
    c = _col(c)
    # The shape test makes the cast strict: it rejects days that do not exist.
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def is_blank_or_null(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | (c == F.lit(""))

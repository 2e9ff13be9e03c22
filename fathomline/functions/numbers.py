"""Numeric parsing that never guesses: unparseable text becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_number(text: Column) -> Column:
    """Trimmed text to double when it is a plain decimal number; huge ones become infinite."""
    # Only digits, '.', 'e', 'E', '+' and '-' may appear; among such strings the
    # cast accepts exactly those matching DECIMAL_PATTERN. Looking for any other one is
    # far cheaper than that pattern. Letters (NaN, Infinity, 1d, n/a) never get through.
    return F.when(~text.rlike("[^0-9.eE+-]"), text.try_cast("double"))


def finite(value: Column) -> Column:
    """NaN and infinity become null, and -0.0 becomes 0.0."""
    # NaN and infinity are not below infinity, so they become null with the junk.
    # Adding 0.0 turns -0.0 into 0.0, the value equality and grouping already use.
    return F.when(F.abs(value) < F.lit(float("inf")), value + F.lit(0.0))


def parse_decimal(col: Column | str) -> Column:
    """Text to double: only plain decimal numbers parse; NaN, infinity and junk are null."""
    return finite(plain_number(trim_ws(col)))


def whole_int(value: Column) -> Column:
    """A parsed double as an int when it is whole and fits, else null (70.0 gives 70)."""
    fits = (value == F.floor(value)) & (value >= -2147483648.0) & (value <= 2147483647.0)
    return F.when(fits, value.cast("int"))

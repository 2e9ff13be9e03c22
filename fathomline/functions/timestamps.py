"""Strict ISO timestamp parsing to UTC instants, and the canonical Z form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws

# Date, optional time (T or space, HH:MM or HH:MM:SS with optional fraction), optional zone.
ISO_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(\.[0-9]+)?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)


def parse_utc_timestamp(col: Column | str) -> Column:
    """Parse text to a UTC timestamp; no zone means UTC, an offset is applied.

    Text that does not match the ISO pattern (time only, other separators) or
    names an impossible date or time gives null. Spark's own cast reads every
    accepted form once a zone directly after the date or after HH:MM gets its
    missing clock digits.
    """
    t = trim_ws(col)
    zone = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
    filled = F.regexp_replace(t, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})" + zone, "$1T00:00:00$2")
    filled = F.regexp_replace(filled, r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2})" + zone, "$1:00$2")
    return F.when(t.rlike(ISO_PATTERN), filled.try_cast("timestamp"))


def iso_z(ts: Column | str) -> Column:
    """A UTC instant as YYYY-MM-DDTHH:MM:SSZ (fraction dropped); null stays null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss'Z'")

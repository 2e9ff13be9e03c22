"""Text expressions: white-space trimming and header normalisation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as white space: ASCII controls
# \t \n \v \f \r, the separators 0x1C-0x1F, NEL 0x85 and all Unicode space separators.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
WHITESPACE_CLASS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\p{Z}]"


def trim_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs and Unicode included)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def standardize_text(col: Column | str) -> Column:
    """Empty text becomes null; anything else is trimmed (white space only gives '')."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None).cast("string")).otherwise(trim_ws(c))


def blank_to_null(col: Column | str) -> Column:
    """Trim, and turn text that is empty after trimming into null."""
    t = trim_ws(col)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def normalize_header(name: str) -> str:
    """Trim, lower-case, turn every other character into '_', collapse and strip '_'."""
    lowered = name.strip().lower()
    replaced = re.sub(r"[^0-9a-z_]", "_", lowered)
    return re.sub(r"_+", "_", replaced).strip("_")


def normalize_position_header(name: str) -> str:
    """Position files only replace spaces and hyphens, after trimming and lower-casing."""
    return re.sub(r"[ \-]", "_", name.strip().lower())


def normalized_names(names: list[str], rule=normalize_header) -> list[str]:
    """Normalise a list of header names and fail when two end up equal."""
    out = [rule(n) for n in names]
    seen: dict[str, str] = {}
    for raw, new in zip(names, out):
        if new in seen:
            raise ValueError(
                f"header names {seen[new]!r} and {raw!r} both normalise to {new!r}"
            )
        seen[new] = raw
    return out

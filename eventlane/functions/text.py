"""Text helpers built from Spark's own expressions, so they stay JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed base-10 integer with no spaces (leading zeros allowed).
SIGNED_INT_PATTERN = r"\A[+-]?[0-9]+\z"
# A base-10 integer with an optional minus sign only.
MINUS_INT_PATTERN = r"\A-?[0-9]+\z"
# A decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_spaces(line) -> Column:
    """Split at every U+0020 space the way a JVM ``String.split(" ")`` does.

    Leading and inner empty pieces are kept, trailing empty pieces dropped; an
    empty text gives one empty token and a text of only spaces gives none.
    Tabs and every other character stay inside the tokens.
    """
    line = _col(line)
    stripped = F.rtrim(line)
    return (F.when(line.isNull(), F.lit(None).cast("array<string>"))
            .when((F.length(line) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def trim_control(text) -> Column:
    """Remove every character with code point U+0020 or below from both ends."""
    return F.regexp_replace(_col(text), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def parse_int(text, pattern: str = SIGNED_INT_PATTERN, type_name: str = "int") -> Column:
    """Strict integer parse: null unless the whole text matches and fits the type."""
    text = _col(text)
    return F.when(text.rlike(pattern), text.try_cast(type_name))


def java_string_hash(text) -> Column:
    """``String.hashCode`` of the JVM: h = 31 * h + unit over UTF-16 code units.

    Computed with a fold over the UTF-16BE hex digits (four per code unit), so a
    character outside the Basic Multilingual Plane counts as two units.  The
    result is a signed 32-bit value as bigint.
    """
    hx = F.hex(F.encode(_col(text), "UTF-16BE"))
    groups = F.regexp_extract_all(hx, F.lit("[0-9A-F]{4}"), 0)
    units = F.transform(groups, lambda g: F.conv(g, 16, 10).cast("bigint"))
    unsigned = F.aggregate(units, F.lit(0).cast("bigint"),
                           lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)))
    return F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned)

"""Line cleaning and strict field parsing.

Log lines are schema-on-read: fields are addressed by position after a TAB
split.  Numbers must be an optional sign and ASCII digits that fit a signed
64-bit long; Spark's own cast is more lenient (it trims blanks and accepts
other forms), so every numeric field is guarded by a pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits, anchored at both ends of the text.
STRICT_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# The same, captured, after characters up to U+0020 at either end.
TRIMMED_INTEGER_PATTERN = r"\A[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: Column | str) -> Column:
    """Remove one trailing carriage return (the CR of a CRLF line)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def strip_bom(line: Column | str) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(_col(line), "\\A\ufeff", "")


def clean_line(line: Column | str, bom: bool = True) -> Column:
    """A stored line as text: one trailing CR removed and, optionally, a leading BOM."""
    c = strip_cr(line)
    return strip_bom(c) if bom else c


def trim_control(text: Column | str) -> Column:
    """Trim every character up to U+0020 from both ends (spaces and control characters)."""
    return F.regexp_replace(_col(text), r"\A[\x00-\x20]+|[\x00-\x20]+\z", "")


def fields(line: Column | str, sep: str = "\t") -> Column:
    """Split on every separator, keeping empty fields (trailing ones too)."""
    return F.split(_col(line), _quote(sep), -1)


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split line, NULL when the line is too short."""
    return F.get(parts, index)


def strict_long(text: Column | str) -> Column:
    """The text as a long when it is a sign plus ASCII digits inside the signed 64-bit range, else NULL.

    One anchored extract and one cast: the text is referenced once, so the
    optimizer never copies an expensive input expression into several places.
    A non-matching text extracts as ``""``, which casts to NULL, as does a
    number outside 64 bits.
    """
    return F.regexp_extract(_col(text), r"\A([+-]?[0-9]+)\z", 1).try_cast("bigint")


def is_strict_long(text: Column | str) -> Column:
    """True when :func:`strict_long` gives a value."""
    return strict_long(text).isNotNull()


def trimmed_strict_long(text: Column | str) -> Column:
    """:func:`strict_long` of the text trimmed of characters up to U+0020 at both ends."""
    return F.regexp_extract(_col(text), TRIMMED_INTEGER_PATTERN, 1).try_cast("bigint")


def _quote(sep: str) -> str:
    """Quote a literal separator for Spark's regex based split."""
    if len(sep) == 1 and sep not in r"\^$.|?*+()[]{}":
        return sep
    return r"\Q" + sep.replace(r"\E", r"\E\\E\Q") + r"\E"

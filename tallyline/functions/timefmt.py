"""Time formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.lines import _col

# The calendar repeats after 400 years.
_CYCLE_MS = 146_097 * 86_400_000
# The epoch as text: casting text to timestamp_ntz involves no time zone.
_EPOCH = "1970-01-01 00:00:00"


def floor_div(value: Column, by: int) -> Column:
    """Exact whole-number division, rounded down below zero too."""
    return F.call_function("div", value, F.lit(by)) - F.when(value % by < 0, 1).otherwise(0)


def utc_compact_time(epoch_ms: Column | str) -> Column:
    """Epoch milliseconds as UTC ``yyyyMMddHHmmss``; milliseconds are dropped.

    Every 64-bit instant has a form.  It is moved by whole calendar cycles into
    the years 1970 to 2369, formatted as a ``timestamp_ntz`` (a wall-clock value
    with no zone, so neither the session time zone nor daylight saving can shift
    it), and given its own year back.  Years have at least four digits and keep
    all they need; the year before year 1 is 0000, earlier ones are negative.
    """
    ms = _col(epoch_ms)
    inside = F.pmod(ms, F.lit(_CYCLE_MS))
    cycles = floor_div(ms, _CYCLE_MS)
    wall = F.timestamp_add("MILLISECOND", inside, F.lit(_EPOCH).cast("timestamp_ntz"))
    year = F.year(wall) + 400 * cycles
    digits = F.abs(year).cast("string")
    padded = F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)
    return F.concat(F.when(year < 0, "-").otherwise(""), padded, F.date_format(wall, "MMddHHmmss"))

"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from tallyline.functions.lines import (
    clean_line,
    field,
    fields,
    is_strict_long,
    strict_long,
    strip_bom,
    strip_cr,
    trim_control,
    trimmed_strict_long,
)
from tallyline.functions.timefmt import utc_compact_time
from tallyline.functions.tokens import (
    delimited_tokens,
    last_whitespace_token,
    whitespace_tokens,
)

__all__ = [
    "clean_line",
    "delimited_tokens",
    "field",
    "fields",
    "is_strict_long",
    "last_whitespace_token",
    "strict_long",
    "strip_bom",
    "strip_cr",
    "trim_control",
    "trimmed_strict_long",
    "utc_compact_time",
    "whitespace_tokens",
]

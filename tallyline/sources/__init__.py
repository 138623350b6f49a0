"""Readers: line tables, text files (with file tags, line numbers and byte
offsets), key/value lines, N-line batches, JDBC tables and generated rows."""

from tallyline.sources.files import (
    read_numbered_lines,
    read_tagged_lines,
    read_text_lines,
)
from tallyline.sources.generated import generated_lines
from tallyline.sources.tables import (
    key_value_lines,
    n_line_batches,
    read_line_table,
)

__all__ = [
    "generated_lines",
    "key_value_lines",
    "n_line_batches",
    "read_line_table",
    "read_numbered_lines",
    "read_tagged_lines",
    "read_text_lines",
]

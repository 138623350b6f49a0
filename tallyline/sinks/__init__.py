"""Writers: TSV and preformatted lines, custom record formats, compressed
text, key-routed folders, binary records and JDBC."""

from tallyline.sinks.binary import read_binary_records, write_binary_records

__all__ = [
    "read_binary_records",
    "write_binary_records",
]

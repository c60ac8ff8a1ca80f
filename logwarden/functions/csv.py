"""Column expressions for splitting CSV text into records and fields.

``from_csv`` requires a known schema and one record per value, but these files have varying
headers and line breaks inside quoted fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column | str) -> Column:
    """Split CSV text into non-empty record strings, starting with the header."""
    without_bom = F.regexp_replace(text, rf"\A{_BYTE_ORDER_MARK}", "")
    return F.regexp_extract_all(without_bom, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def cell_value(cell: Column) -> Column:
    """Return the unquoted field value, or null if it is empty."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(is_quoted, unquoted).otherwise(cell), F.lit(""))

"""String helpers for parsing CSV records and normalizing names."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'((?:"{_INSIDE_QUOTES}")?+[^,]*+),'
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields; a trailing comma adds an empty field."""
    quoted = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA))
    unquoted = F.transform(quoted, _unquote)
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def parse_header(record: Column) -> Column:
    """Parse a CSV header into column names, stripping any byte order mark."""
    return split_fields(F.regexp_replace(record, _BYTE_ORDER_MARK, ""))


def normalize_name(name: Column) -> Column:
    """Uppercase ASCII letters and trim and collapse spaces in a name or address; null if empty."""
    upper = F.translate(name, string.ascii_lowercase, string.ascii_uppercase)
    return F.nullif(F.trim(F.regexp_replace(upper, "  +", " ")), F.lit(""))


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

"""Parse and format CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, FloatType, NullType

# Cell values treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long quoted fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD_AND_COMMA = rf"((?:{_QUOTED})?+[^,]*+),"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Commas inside double quotes are not delimiters."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_AND_COMMA))
    return when(line.contains('"'), transform(fields, _unquote)).otherwise(
        split(line, ",")
    )


def field_count(line: Column) -> Column:
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(split_fields(line))).otherwise(comma_count + 1)


def join_fields(fields: Column) -> Column:
    """Join fields into a CSV line, quoting as needed. Inverse of ``split_fields``."""

    def quote(field: Column) -> Column:
        quoted = concat(lit('"'), replace(field, lit('"'), lit('""')), lit('"'))
        return when(field.rlike('[",]'), quoted).otherwise(field)

    return array_join(transform(fields, quote), ",")


def format_cell(value: Column, data_type: DataType) -> Column:
    """Serialize a value as a CSV cell: binary as hex, nested types as JSON, and floats losslessly."""
    if isinstance(data_type, BinaryType):
        return F.hex(value)
    if isinstance(data_type, FloatType):
        value = value.cast("double")
    return (
        value.cast("string")
        if isinstance(data_type, AtomicType | NullType)
        else to_json(value)
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, lit(2), length(field) - 2)
    unquoted = replace(inner, lit('""'), lit('"'))
    return when(field.rlike(rf"^{_QUOTED}\z"), unquoted).otherwise(field)


def is_present(cell: Column) -> Column:
    """Check that an unquoted cell is not a missing-value marker."""
    return ~cell.isin(*MISSING_MARKERS)

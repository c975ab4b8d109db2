"""Expressions for parsing numbers and checking for missing, finite and binary values."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nanvl,
    try_divide,
    when,
    xxhash64,
)

_NUMBER_PATTERN = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]++ *+\z"


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def as_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN or infinity, and null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Use before threshold comparisons, as Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def all_finite(names: Sequence[str]) -> Column:
    """Check whether all the given columns are finite. Never returns null.

    Keep this a plain conjunction. Spark tracks each conjunct of a filter as a separate constraint,
    but derives 2**n variants of a single opaque predicate on n columns once they are aliased.
    """
    checks = (
        f"{name} IS NOT NULL AND abs({name}) < double('inf')"
        for name in map(quoted, names)
    )
    return expr(" AND ".join(checks))


def is_binary(*names: str) -> Column:
    """Check whether all the given columns are 0 or 1. Rows with a null never pass this filter."""
    return all_of(col(name).isin(0, 1) for name in names)


def missing_cells(names: Sequence[str]) -> Column:
    """Count the null or NaN values per row across the given numeric columns."""
    flags = (f"int({quoted(name)} IS NULL OR isnan({quoted(name)}))" for name in names)
    return expr(" + ".join(flags) or "0")


def as_number(text: Column) -> Column:
    """Parse decimal or scientific notation as a double, returning null for any other input.

    A plain cast would also accept ``nan``, ``inf``, ``1d`` and hexadecimal notation.
    """
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a signed integer as ``data_type``, returning null if it is invalid or out of range."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum column expressions from left to right."""
    return reduce(operator.add, terms)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap an expensive ``withColumn`` expression so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot push
    a filter on a generator's output below the generator.
    """
    return explode(array(value))


def stable_id(*parts: Column | str) -> Column:
    """Hash the inputs into a non-negative ID that is deterministic across runs."""
    return xxhash64(*parts).bitwiseAND(2**63 - 1)

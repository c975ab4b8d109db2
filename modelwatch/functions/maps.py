"""Helpers for building and merging the map columns that store tags and metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    map_filter,
    map_zip_with,
    struct,
)


def map_of(entries: Mapping[str, object]) -> Column:
    """Build a map column with literal keys. Values may be expressions or literals."""
    return create_map(*(lit(item) for entry in entries.items() for item in entry))


def columns_as_map(names: Sequence[str]) -> Column:
    return map_of({name: col(name) for name in names})


def entries_as_columns(map_col: str, keys: Sequence[str]) -> list[Column]:
    return [col(map_col)[key].alias(key) for key in keys]


def struct_of(fields: Mapping[str, object]) -> Column:
    """Build a struct column from named expressions or literals."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def map_or_empty(map_col: Column) -> Column:
    return coalesce(map_col, create_map())


def merge_maps(base: Column, updates: Column) -> Column:
    """Upsert the non-null values of ``updates`` into ``base``. Null maps are treated as empty."""
    non_null_updates = map_filter(
        map_or_empty(updates), lambda _, value: value.isNotNull()
    )
    return map_zip_with(
        map_or_empty(base), non_null_updates, lambda _, old, new: coalesce(new, old)
    )

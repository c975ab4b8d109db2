"""Calendar period helpers for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit, make_dt_interval, weekday


def week_start(timestamp_col: str) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    day = col(timestamp_col).cast("date")
    return date_sub(day, weekday(day))


def with_week_start(df: DataFrame, timestamp_col: str = "txn_ts") -> DataFrame:
    """Drop rows with a null timestamp and add a ``week_start`` column."""
    return df.filter(col(timestamp_col).isNotNull()).withColumn(
        "week_start", week_start(timestamp_col)
    )


def window_start(timestamp_col: str, length_hours: int) -> Column:
    """Return the start of the timestamp's tumbling window, with windows aligned to midnight."""
    if length_hours < 1 or 24 % length_hours:
        raise ValueError(f"windows of {length_hours} hours do not divide a day")
    midnight = col(timestamp_col).cast("date").cast("timestamp_ntz")
    hour = F.hour(timestamp_col)
    return midnight + make_dt_interval(hours=hour - hour % length_hours)


def hours(count: int) -> Column:
    return make_dt_interval(hours=lit(count))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so it stays constant when a plan is re-evaluated."""
    return timestamp_ntz_literal(datetime.now(timezone.utc).replace(tzinfo=None))

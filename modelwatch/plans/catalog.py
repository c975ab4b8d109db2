"""Named query lookup for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from modelwatch.plans import (
    drift,
    governance,
    history,
    jobs,
    performance,
    quality,
    scoring,
    splits,
    storage,
    streams,
    uploads,
)
from modelwatch.sources.sinks import write_parquet

TOPICS = (
    quality,
    uploads,
    splits,
    storage,
    scoring,
    performance,
    drift,
    governance,
    history,
    jobs,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in inspect.getmembers(topic, inspect.isfunction)
        if query.__module__ == topic.__name__ and not name.startswith("_")
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on ``data_dir``, optionally writing the result to ``<output>/<name>``."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"no query named {name!r}; choose from {', '.join(sorted(queries))}"
        )
    result = queries[name](spark, data_dir)
    return write_parquet(result, output, name) if output else result

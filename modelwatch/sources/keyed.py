"""A Parquet table that supports atomic upserts from batch and streaming jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelwatch.filesystem import join_path, matches
from modelwatch.scaling.joins import unmaterialized_lookup_join

SNAPSHOT_EVERY = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table stored at ``path``, seeded from ``initial`` and upserted by ``key``.

    Each upsert writes only the changed keys to a ``revision=N`` directory, which is committed once
    Spark writes its ``_SUCCESS`` marker. Every ``SNAPSHOT_EVERY``-th revision is a full snapshot, which
    limits the number of revisions merged on read. Concurrent writers and null keys are not supported.
    Set ``hot_keys`` if the keys may be heavily skewed. The changed keys are then broadcast to avoid
    a shuffle or, if there are too many to broadcast, the joins are salted.
    """

    path: str
    key: Sequence[str]
    initial: DataFrame
    hot_keys: bool = False

    def revisions(self) -> list[int]:
        """Return the committed revision numbers in ascending order."""
        markers = matches(
            self.initial.sparkSession, join_path(self.path, "revision=*", "_SUCCESS")
        )
        return sorted(
            int(re.search(r"(\d+)/_SUCCESS$", marker)[1]) for marker in markers
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current state of the table, or its state prior to revision ``before``."""
        revisions = [
            revision
            for revision in self.revisions()
            if before is None or revision < before
        ]
        if not revisions:
            return self.initial
        snapshot, *deltas = revisions[
            (len(revisions) - 1) // SNAPSHOT_EVERY * SNAPSHOT_EVERY :
        ]
        snapshot_df = self._scan([snapshot]).drop("revision")
        if not deltas:
            return snapshot_df
        changes_df = self._scan(deltas)
        latest_revisions_df = changes_df.groupBy(*self.key).agg(
            F.max("revision").alias("revision")
        )
        return self._merge(
            snapshot_df, self._filter(changes_df, latest_revisions_df, "left_semi")
        )

    def upsert(self, rows: DataFrame, revision: int | None = None) -> None:
        """Atomically insert or replace all rows for each key in ``rows``.

        Streaming jobs pass the micro-batch ID as ``revision`` to make replays idempotent.
        """
        revisions = self.revisions()
        if revision is None:
            revision = revisions[-1] + 1 if revisions else 0
        elif revision in revisions:
            return
        elif revisions and revision < revisions[-1]:
            raise ValueError(f"{self.path} is already past revision {revision}")
        if len(revisions) % SNAPSHOT_EVERY == 0:
            rows = self._merge(self.read(), rows)
        cast_cols = [
            col(name).cast(data_type) for name, data_type in self.initial.dtypes
        ]
        writer = rows.select(*cast_cols).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(self._folder(revision))

    def _folder(self, revision: int) -> str:
        return join_path(self.path, f"revision={revision}")

    def _scan(self, revisions: Sequence[int]) -> DataFrame:
        reader = self.initial.sparkSession.read.schema(self.initial.schema)
        return reader.option("basePath", self.path).parquet(
            *map(self._folder, revisions)
        )

    def _merge(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        columns = self.initial.columns
        unchanged_df = self._filter(
            rows, changes_df.select(*self.key).distinct(), "left_anti"
        )
        return unchanged_df.select(*columns).union(changes_df.select(*columns))

    def _filter(self, rows: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
        if self.hot_keys:
            return unmaterialized_lookup_join(rows, keys_df, keys_df.columns, how)
        return rows.join(keys_df, keys_df.columns, how)

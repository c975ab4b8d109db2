"""Detect repeated passages incrementally across batches, indexing each batch only once.

The index is organized in levels, as in an LSM tree. A level is a table of pointers to distinct
segments, sorted by anchor key. Levels hold 1, 2, 4, ... batches, and two levels of equal size are
merged into one. After *n* batches, a new batch is therefore compared against at most log2(*n*) + 1
levels, and each pointer has been written at most that many times.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from modelwatch.filesystem import join_path, matches
from modelwatch.llm.corpus import materialize_with_cleanup, select_texts
from modelwatch.llm.repeated_spans import (
    encode_texts,
    deduplicate_segments,
    find_repeated_spans_at,
    locate_segments,
)
from modelwatch.scaling.joins import lookup_join
from modelwatch.scaling.scratch import scratch_scope

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<folder>.*/batch-(?P<number>\d+)-(?P<min_bytes>\d+)-\w+)/level/_SUCCESS"
)


@dataclass(frozen=True)
class PassageIndex:
    """An append-only index of texts and levels under ``path``. Supports one writer at a time.

    Each batch writes its ``texts``, ``spans`` and resulting ``level`` to a new directory, and is
    committed once that level is fully written. Nothing is overwritten or deleted, so an interrupted
    run leaves the index unchanged.
    """

    spark: SparkSession
    path: str
    min_bytes: int = 400

    def add(self, documents: DataFrame, batch_no: int | None = None) -> DataFrame:
        """Index a batch and return its ``repeated_spans``, matched against itself and all earlier batches.

        Earlier results are never updated, so a passage that occurred only once in its first batch
        stays unflagged there. Batches are numbered from 0, including empty ones. Replays are
        idempotent: passing the ``batch_no`` of an indexed batch, as a replayed micro-batch does,
        returns the stored spans without modifying the index.
        """
        batch_dirs = self._batches()
        batch_index = len(batch_dirs) if batch_no is None else batch_no
        if not 0 <= batch_index <= len(batch_dirs):
            raise ValueError(
                f"the next batch of {self.path} is {len(batch_dirs)}, not {batch_index}"
            )
        if batch_index < len(batch_dirs):
            return self._read("spans", [batch_dirs[batch_index]])

        output_dir = join_path(
            self.path, f"batch-{batch_index}-{self.min_bytes}-{uuid.uuid4().hex}"
        )
        with scratch_scope(self.spark):
            texts = self._write(
                encode_texts(select_texts(documents)), "texts", output_dir
            )
            segments = materialize_with_cleanup(locate_segments(texts, self.min_bytes))
            candidates, source_texts = (
                self._with_earlier(segments, texts, batch_dirs)
                if batch_dirs
                else (segments, texts)
            )
            spans = self._write(
                find_repeated_spans_at(
                    segments, candidates, source_texts, self.min_bytes
                ),
                "spans",
                output_dir,
            )

            level = materialize_with_cleanup(deduplicate_segments(segments))
            dirs_to_merge = [
                batch_dirs[i]
                for i in _level_ends(batch_index) - _level_ends(batch_index + 1)
            ]
            if dirs_to_merge:
                level = deduplicate_segments(
                    level.unionByName(self._read("level", dirs_to_merge))
                )
            self._write(level.orderBy("key", "digest"), "level", output_dir)
        return spans

    def levels(self) -> list[str]:
        """Return the directories of the active levels, largest first."""
        batch_dirs = self._batches()
        return [
            join_path(batch_dirs[i], "level")
            for i in sorted(_level_ends(len(batch_dirs)))
        ]

    def _with_earlier(
        self, segments: DataFrame, texts: DataFrame, batch_dirs: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Union a batch with the earlier segments that match its anchor keys, and with their source texts."""
        indexed_segments = self._read(
            "level", [batch_dirs[i] for i in _level_ends(len(batch_dirs))]
        )
        matched_segments = materialize_with_cleanup(
            lookup_join(
                indexed_segments,
                segments.select("key").distinct(),
                ["key"],
                "left_semi",
            )
        )
        text_keys = matched_segments.select("doc_id", "text_hash").distinct()
        earlier_texts = lookup_join(
            self._read("texts", batch_dirs), text_keys, text_keys.columns, "left_semi"
        )
        earlier_segments = matched_segments.withColumn(
            "last_start", matched_segments["start"]
        )
        return segments.unionByName(earlier_segments), texts.unionByName(earlier_texts)

    def _batches(self) -> list[str]:
        """Return the directories of the committed batches, ordered by batch number."""
        marker_paths = matches(
            self.spark, join_path(self.path, "batch-*", "level", "_SUCCESS")
        )
        committed = sorted(
            map(_SUCCESS_MARKER_PATTERN.fullmatch, marker_paths),
            key=lambda batch: int(batch["number"]),
        )
        if any(int(batch["min_bytes"]) != self.min_bytes for batch in committed):
            raise ValueError(
                f"{self.path} was built with min_bytes={committed[0]['min_bytes']}"
            )
        return [batch["folder"] for batch in committed]

    def _read(self, table: str, batch_dirs: list[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(join_path(batch_dir, table) for batch_dir in batch_dirs)
        )

    def _write(self, df: DataFrame, table: str, batch_dir: str) -> DataFrame:
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(join_path(batch_dir, table))
        return self._read(table, [batch_dir])


def _level_ends(n_batches: int) -> set[int]:
    """Return the last batch number of each level. There is one level per set bit of ``n_batches``."""
    return {
        (n_batches >> bit << bit) - 1
        for bit in range(n_batches.bit_length())
        if n_batches >> bit & 1
    }

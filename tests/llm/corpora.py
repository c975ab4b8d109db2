"""Small test corpora and helpers. All text, including the toxic examples, is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df, write_parquet_file

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "ver", "öd", "ça", "ing"]
VOCABULARY = [
    a + b + c for a in ["", *_SYLLABLES] for b in _SYLLABLES for c in _SYLLABLES
]

# Null and blank text, unusual characters, a duplicate row, a duplicate ID, and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\v\f\r "),
    (904, "one"),
    (905, "Ünï CODE \x00nul 語語 🙂 x\x1cy"),
    (906, "the same row twice"),
    (906, "the same row twice"),
    (907, "first text of one id"),
    (907, "Second TEXT of that id"),
    (None, "a row without an id"),
    (None, None),
    (-5, "w" * 5000),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "score",
    "key",
    "count",
    "size",
    "row",
    "label",
    "text_hash",
    "original",
    "position",
    "component_id",
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with up to three partitions and extra columns to test for name collisions."""
    return (
        make_df(spark, schema, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
        .coalesce(3)
    )


def write_corpus(directory: Path, rows: Iterable[tuple], *extra_columns: str) -> str:
    """Write ``(doc_id, text, *extra_columns)`` rows to ``documents.parquet`` and return its directory."""
    columns = zip(
        ("doc_id", "text", *extra_columns), map(list, zip(*rows)), strict=True
    )
    write_parquet_file(directory / "documents.parquet", dict(columns))
    return str(directory)


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def with_words_replaced(
    text: str, count: int, seed: int, replacements: list[str] = VOCABULARY
) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = rng.choice(replacements)
    return " ".join(words)


def insulting(seed: int, words: int) -> str:
    return with_words_replaced(
        prose(seed, words), 2 + words // 30, seed, ["Nitwit!", "dolt,", "clod", "oaf"]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest ID in its connected component, using naive relabelling."""
    roots = {node: node for node in node_ids}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        if min_root != max_root:
            roots = {
                node: min_root if root == max_root else root
                for node, root in roots.items()
            }
    return roots


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def shuffles_of_writes() -> Iterator[list[set[str]]]:
    """Capture the input columns of each planned shuffle for DataFrames written within the context."""
    shuffles = []
    original_init = DataFrameWriter.__init__

    def record_shuffles_and_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for columns in re.findall(r"\) Exchange\nInput (.*)", plan):
            shuffles.append(set(re.findall(r"(\w+)#", columns)))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", record_shuffles_and_init)
        yield shuffles

"""Per-file operations that run on executors: reading Parquet footers and copying files.

Files are opened through Arrow, which supports local paths, HDFS and the common object stores. A file
that cannot be opened is reported as ``UNREACHED``, and the caller falls back to Hadoop.
"""

from __future__ import annotations

import re
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkTypeError
from pyspark.sql.pandas.types import from_arrow_type

PARQUET = "parquet"
TEXT = "text"
UNREADABLE = "unreadable"
UNREACHED = "unreached"
# Type marker for nanosecond timestamps, which Spark can only read as integers.
NANOSECONDS = "nanoseconds"

FOOTER = pa.schema(
    {
        "kind": pa.string(),
        "names": pa.list_(pa.string()),
        "types": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "problem": pa.string(),
    }
)

# The Parquet magic bytes, and the first byte of the Thrift record that follows them.
_MAGIC, _THRIFT = b"PAR1", b"\x15"
# The signed types that Spark widens unsigned integers to.
_SIGNED = {
    "uint8": pa.int16(),
    "uint16": pa.int32(),
    "uint32": pa.int64(),
    "uint64": pa.decimal128(20, 0),
}


def read_footer(uri: str) -> dict:
    """Read a file's metadata as a ``FOOTER`` record, with Spark types serialized as JSON.

    The format is detected from the magic bytes, not the file name.
    """
    try:
        fs, path = _resolve_filesystem(uri)
        file = fs.open_input_file(path)
    except (pa.ArrowException, OSError):
        return {"kind": UNREACHED}
    with file:
        header = file.read(len(_MAGIC + _THRIFT))
        if not header.startswith(_MAGIC):
            return {"kind": TEXT}
        try:
            return _describe_parquet_file(
                pq.ParquetFile(file, coerce_int96_timestamp_unit="us")
            )
        except (pa.ArrowException, OSError, PySparkTypeError) as error:
            return (
                {"kind": UNREADABLE, "problem": str(error)}
                if header.endswith(_THRIFT)
                else {"kind": TEXT}
            )


def copy(source: str, target: str) -> bool:
    """Copy a file from one URI to another and return whether the copy succeeded."""
    try:
        (source_fs, source_path), (target_fs, target_path) = _resolve_filesystem(
            source
        ), _resolve_filesystem(target)
        target_fs.create_dir(target_path.rpartition("/")[0])
        with (
            source_fs.open_input_stream(source_path, compression=None) as input_stream,
            target_fs.open_output_stream(
                target_path, compression=None
            ) as output_stream,
        ):
            shutil.copyfileobj(input_stream, output_stream)
    except (pa.ArrowException, OSError):
        return False
    return True


def _describe_parquet_file(file: pq.ParquetFile) -> dict:
    names = file.schema_arrow.names
    if len({name.lower() for name in names}) < len(names):
        return {
            "kind": UNREADABLE,
            "problem": "two column names differ only in case, or not at all",
        }
    types = [_to_spark_type(arrow_type) for arrow_type in file.schema_arrow.types]
    return {
        "kind": PARQUET,
        "names": names,
        "types": types,
        "row_count": file.metadata.num_rows,
    }


def _to_spark_type(kind: pa.DataType) -> str:
    if pa.types.is_timestamp(kind):
        if kind.unit == "ns":
            return NANOSECONDS
        kind = pa.timestamp("us")
    return from_arrow_type(
        _SIGNED.get(str(kind), kind), prefer_timestamp_ntz=True
    ).json()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))

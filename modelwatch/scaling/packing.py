"""Serialize NumPy arrays to compressed bytes so each can be shuffled as a single binary value."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(records: np.ndarray) -> bytes:
    """Compress an array with zstd, splitting it into byte planes so small numbers compress well."""
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: bytes, kind: np.dtype | type) -> np.ndarray:
    byte_planes = pa.decompress(
        packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True
    )
    record_bytes = (
        np.frombuffer(byte_planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    )
    return np.ascontiguousarray(record_bytes).ravel().view(kind)

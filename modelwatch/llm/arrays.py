"""Utilities for converting a task's Arrow batches to NumPy arrays of bytes and word hashes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BATCH_BYTES = 2 * 1024**2

NON_SPACE_MASK = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
# ASCII letters and digits, and every byte of a multi-byte character.
ALPHANUMERIC_MASK = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class KeyIndex:
    """Hash index that maps distinct 64-bit keys to their positions.

    Most lookups take a single probe of a direct-mapped table, which is several times faster than a
    general-purpose hash table. Earlier keys take priority on collisions, so list frequent keys first.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._general = pd.Index(keys)
        self._keys = keys
        self._bits = len(keys).bit_length() + 1
        self._slots = np.zeros(2**self._bits, np.int32)
        self._slots[self._slot_of(keys)[::-1]] = np.arange(len(keys))[::-1]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the position of each key, or -1 if it is missing."""
        if len(self._keys) == 0:
            return np.full(len(keys), -1)
        positions = self._slots.take(self._slot_of(keys)).astype(np.intp)
        misses = np.flatnonzero(self._keys.take(positions) != keys)
        positions[misses] = self._general.get_indexer(keys[misses])
        return positions

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        slots >>= 64 - self._bits
        return slots.view(np.intp)


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each exceeds ``target_bytes`` of text by at most one row."""
    for batch in batches:
        _, offsets = byte_view(batch["text"])
        starts = np.flatnonzero(run_start_mask(offsets[:-1] // target_bytes))
        for start, count in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, count)
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Python workers outlive tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets plus the final end offset."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window starting at each position as a big-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def hash_words(
    texts: pa.Array, word_byte_mask: np.ndarray = NON_SPACE_MASK
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes in text order and the word count of each text.

    A word is a maximal run of bytes selected by ``word_byte_mask``.
    """
    data, offsets = byte_view(texts)
    in_word = word_byte_mask[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Hash each word in eight-byte chunks, mixing in each chunk's distance from the end of the word.
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * places(chunk_counts)
    remaining = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(np.uint64)
    chunks = uint64_windows(data)[np.repeat(starts, chunk_counts) + chunk_offsets] >> (
        64 - 8 * np.minimum(remaining, 8)
    )
    hashes = group_sums(mix64(chunks ^ mix64(remaining)), chunk_counts)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive groups of the given sizes."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum consecutive groups of the given sizes. Empty groups sum to 0."""
    sums = np.zeros(len(counts), values.dtype)
    sums[counts > 0] = np.add.reduceat(values, (np.cumsum(counts) - counts)[counts > 0])
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive groups of the given sizes."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), values
    )


def pack(records: np.ndarray) -> bytes:
    """Serialise an array with zstd, byte-shuffling it first so that small values compress well."""
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .T.tobytes()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(packed: bytes, dtype: np.dtype | type) -> np.ndarray:
    byte_planes = pa.decompress(
        packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True
    )
    record_bytes = (
        np.frombuffer(byte_planes, np.uint8).reshape(np.dtype(dtype).itemsize, -1).T
    )
    return np.ascontiguousarray(record_bytes).ravel().view(dtype)

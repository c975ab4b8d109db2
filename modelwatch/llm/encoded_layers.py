"""Recursive decoding of URL escapes, Unicode escapes, base64 and compressed data in a text.

Every decoded byte is mapped to its source code points, so that a match in a decoded layer can be
located or redacted in the original text.
"""

from __future__ import annotations

import base64
import bz2
import html
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

_URL_ESCAPE = r"%[0-9A-Fa-f]{2}"
# String literal escapes, HTML entities, and the UTF-8 bytes of full-width and invisible characters.
_UNICODE_ESCAPE = (
    r"\\x[0-9A-Fa-f]{2}|[\\%]u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\[\\/\x22\x27]"
    r"|&#[0-9]{1,7};|&#[Xx][0-9A-Fa-f]{1,6};|&(?:amp|quot|apos|equals|colon);"
    r"|\xEF\xBC[\x81-\xBF]|\xEF\xBD[\x80-\x9E]|\xE2\x80[\x8B-\x8D]|\xE2\x81\xA0|\xEF\xBB\xBF|\xC2\xAD"
)
_BASE64_RUN = r"[A-Za-z0-9+/_-]{16,}"
# MIME messages and PEM key files wrap base64 into lines of 60 characters or more.
_BASE64_LINES = rf"(?:[A-Za-z0-9+/]{{60,}}+\r?\n)+[A-Za-z0-9+/]*=?=?|{_BASE64_RUN}=?=?"
# The header signature of each compression format.
_MAGIC_BYTES = {
    "gzip": r"\x1F\x8B\x08",
    "zlib": r"\x78[\x01\x5E\x9C\xDA]",
    "bzip2": r"BZh[1-9]1AY&SY",
    "xz": r"\xFD7zXZ\x00",
}

# Matches the UTF-8 bytes of every text that contains an encoded layer.
ANY_ENCODING = "|".join(
    [_URL_ESCAPE, _UNICODE_ESCAPE, _BASE64_RUN, *_MAGIC_BYTES.values()]
)


@dataclass(frozen=True)
class Layer:
    """Decoded bytes, each byte's source code point range, and the decoded ``encodings``, outermost first."""

    content: bytes
    starts: np.ndarray
    ends: np.ndarray
    encodings: tuple[str, ...] = ()

    def span(self, start: int = 0, end: int = 0) -> tuple[int, int]:
        """Return the source code point range of a byte range, which defaults to the whole layer."""
        return int(self.starts[start]), int(self.ends[end - 1])

    def inner(
        self,
        encoding: str,
        content: bytes,
        first_offsets: np.ndarray | int,
        last_offsets: np.ndarray | int,
    ) -> Layer:
        """Create a child layer whose bytes map to ``first_offsets`` through ``last_offsets`` in this one."""
        starts, ends = (
            np.broadcast_to(bounds, len(content))
            for bounds in (self.starts[first_offsets], self.ends[last_offsets])
        )
        return Layer(content, starts, ends, (*self.encodings, encoding))

    def matches(self, pattern: str) -> Iterator[re.Match]:
        return re.finditer(pattern.encode(), self.content)


def decode_layers(text: bytes, byte_budget: int) -> Iterator[tuple[Layer, bool]]:
    """Yield the text and all nested layers, each with a flag for whether it was fully decoded.

    Decoding stops when no decoder produces a new layer. Layers are deduplicated by content and source
    span, which prevents cycles. ``byte_budget`` limits the total decoded bytes, and only input such as
    a decompression bomb exhausts it; later layers are yielded without being decoded further.
    """
    char_ends = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80, dtype=np.int32)
    stack = [iter([Layer(text, char_ends - 1, char_ends)])]
    seen = set()
    byte_budget += len(text)
    while stack:
        layer = next(stack[-1], None)
        if layer is None:
            stack.pop()
        elif (
            layer.content
            and (dedup_key := (xxh3_128_digest(layer.content), layer.span()))
            not in seen
        ):
            seen.add(dedup_key)
            byte_budget -= len(layer.content)
            yield layer, byte_budget >= 0
            if byte_budget >= 0:
                stack.append(_decode_inner_layers(layer, byte_budget + 1))


def _decode_inner_layers(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    yield from _decompress_streams(layer, max_bytes)
    yield from _decode_base64(layer)
    if any(layer.matches(_URL_ESCAPE)):
        yield _unescape_layer(layer, "url", _URL_ESCAPE, _decode_url_escape)
        # A plus is a space in form-encoded data but a literal elsewhere, so try both.
        yield _unescape_layer(layer, "url", rf"{_URL_ESCAPE}|\+", _decode_url_escape)
    if any(layer.matches(_UNICODE_ESCAPE)):
        yield _unescape_layer(layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_escape)


def _unescape_layer(
    layer: Layer, encoding: str, pattern: str, decode: Callable[[str], bytes]
) -> Layer:
    """Return the whole layer with its escapes decoded, since a secret may be only partially escaped."""
    offsets = np.arange(len(layer.content), dtype=np.int32)
    decoded_lengths = np.ones(len(offsets), np.uint8)
    last_offsets = offsets.copy()

    def replace(escape: re.Match) -> bytes:
        decoded, (start, end) = decode(escape[0].decode()), escape.span()
        decoded_lengths[start:end], decoded_lengths[start], last_offsets[start] = (
            0,
            len(decoded),
            end - 1,
        )
        return decoded

    content = re.sub(pattern.encode(), replace, layer.content)
    first_offsets = np.repeat(offsets, decoded_lengths)
    return layer.inner(encoding, content, first_offsets, last_offsets[first_offsets])


def _decode_url_escape(escape: str) -> bytes:
    return b" " if escape == "+" else bytes.fromhex(escape[1:])


def _decode_unicode_escape(form: str) -> bytes:
    if len(form) == 1:
        return (
            b""
            if unicodedata.category(form) == "Cf"
            else unicodedata.normalize("NFKC", form).encode()
        )
    if form[0] == "&":
        return html.unescape(form).encode()
    if form[1] == "x":
        return bytes.fromhex(form[2:])
    return (chr(int(form[2:], 16)) if form[2:] else form[1]).encode(errors="replace")


def _decode_base64(layer: Layer) -> Iterator[Layer]:
    """Decode each base64 match at all four alignments, since a path or word may directly precede it."""
    for match in layer.matches(_BASE64_LINES):
        encoded = np.frombuffer(match[0].rstrip(b"="), np.uint8)
        non_space_offsets = np.flatnonzero(encoded > ord(" "))
        for alignment in range(4):
            decoded_size = (len(non_space_offsets) - alignment) * 3 // 4
            digit_offsets = non_space_offsets[
                alignment : alignment + (4 * decoded_size + 2) // 3
            ]
            content = base64.urlsafe_b64decode(
                encoded[digit_offsets].tobytes() + b"=" * (-len(digit_offsets) % 4)
            )
            first_digits = np.arange(decoded_size) * 4 // 3
            last_offsets = digit_offsets[first_digits + 1]
            last_offsets[-1] += len(match[0]) - len(encoded)
            yield layer.inner(
                "base64",
                content,
                match.start() + digit_offsets[first_digits],
                match.start() + last_offsets,
            )


def _decompress_streams(layer: Layer, max_bytes: int) -> Iterator[Layer]:
    """Decompress up to ``max_bytes`` of each stream, even if truncated. Each byte maps to the whole stream."""
    for encoding, magic in _MAGIC_BYTES.items():
        for header in layer.matches(magic):
            decompressor_cls = {
                "bzip2": bz2.BZ2Decompressor,
                "xz": lzma.LZMADecompressor,
            }.get(encoding)
            decompressor = (
                decompressor_cls()
                if decompressor_cls
                else zlib.decompressobj(zlib.MAX_WBITS | 32)
            )
            try:
                content = decompressor.decompress(
                    memoryview(layer.content)[header.start() :], max_bytes
                )
            except (OSError, lzma.LZMAError, zlib.error):
                continue
            last_offset = len(layer.content) - len(decompressor.unused_data) - 1
            yield layer.inner(encoding, content, header.start(), last_offset)

"""Decode one layer of URL, Unicode, base64 or compressed encoding while tracking source offsets.

Binary content is stored as a string with one character per byte, so that every layer can be
searched and decoded in the same way.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

Span = tuple[int, int]

# Form encoding writes a space as "+". That is also a base64 digit, so it is decoded only next to a
# percent-encoded "=" or ":".
_URL_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})|\+(?P<space>(?=%3[ADad])|(?<=%3[ADad]\+))")

# Backslash, percent and HTML escapes of code points; full-width ASCII; zero-width characters.
_UNICODE_ESCAPE = re.compile(
    r"\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\U([0-9A-Fa-f]{8})|%u([0-9A-Fa-f]{4})"
    r"|&#[xX]([0-9A-Fa-f]{1,6});|&#(?P<decimal>[0-9]{1,7});|\\(?P<quoted>[\"'/])"
    r"|[\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}]"
    r"|[\N{ZERO WIDTH SPACE}-\N{ZERO WIDTH JOINER}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}]"
)
_FULL_WIDTH_SHIFT = 0xFEE0

# In binary content: UTF-8 sequences for those characters' blocks, and ASCII in UTF-16 or UTF-32.
_UTF8_BYTES = re.compile(r"[\xe2\xef][\x80-\xbf]{2}")
_WIDE_ASCII = re.compile(r"\x00(?:[\x20-\x7e]\x00{1,3}){10}")
_ZEROS = re.compile(r"\x00+")

# Standard or URL-safe base64, which may wrap after a line of 60 or more characters.
_BASE64_RUN = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
_LINE_BREAK = re.compile(r"\r?\n")
_READABLE = re.compile(rf"(?:[\x20-\x7e]\x00{{0,3}}|{_UTF8_BYTES.pattern}){{12}}")

# The magic bytes of each compression format, and its decompressor.
_COMPRESSED = re.compile(
    r"\x1f\x8b\x08(?P<gzip>)|x[\x01\x5e\x9c\xda](?P<zlib>)|BZh[1-9](?P<bzip2>)|\xfd7zXZ\x00(?P<xz>)"
)
_DECOMPRESSORS = {
    "gzip": partial(zlib.decompressobj, zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lzma.LZMADecompressor,
}
_FEED_BYTES = 256


@dataclass(frozen=True)
class DecodedLayer:
    """Decoded content, with a function that maps its spans back to the source text."""

    encoding: str
    text: str
    to_outer: Callable[[int, int], Span]


def _rewrite(
    encoding: str, text: str, pattern: re.Pattern, replace: Callable[[re.Match], str]
) -> DecodedLayer:
    """Replace every match with at most one character, tracking source offsets."""
    # Segment i starts at decoded_offsets[i] in the result, and corresponds to
    # text[source_offsets[i]:source_offsets[i + 1]].
    segments = []
    decoded_offsets = [0]
    source_offsets = [0]
    for match in pattern.finditer(text):
        literal = text[source_offsets[-1] : match.start()]
        for segment, end in ((literal, match.start()), (replace(match), match.end())):
            segments.append(segment)
            decoded_offsets.append(decoded_offsets[-1] + len(segment))
            source_offsets.append(end)

    def to_source(position: int) -> Span:
        segment_idx = bisect_right(decoded_offsets, position) - 1
        start = source_offsets[segment_idx] + position - decoded_offsets[segment_idx]
        return start, source_offsets[segment_idx + 1] if segment_idx % 2 else start + 1

    decoded = "".join(segments) + text[source_offsets[-1] :]
    return DecodedLayer(
        encoding,
        decoded,
        lambda start, end: (to_source(start)[0], to_source(end - 1)[1]),
    )


def _unescape(match: re.Match) -> str:
    if match.lastindex is None:
        ascii_code = ord(match[0]) - _FULL_WIDTH_SHIFT
        return chr(ascii_code) if ascii_code > 0x20 else ""
    if match.lastgroup == "space":
        return " "
    if match.lastgroup == "quoted":
        return match["quoted"]
    code = int(match[match.lastindex], 10 if match.lastgroup == "decimal" else 16)
    return (
        chr(code)
        if code < 0xD800 or 0xE000 <= code < 0x110000
        else "\N{REPLACEMENT CHARACTER}"
    )


def _base64_source_span(
    run: re.Match, digits: DecodedLayer, skipped: int, start: int, end: int
) -> Span:
    rel_start, rel_end = digits.to_outer(
        skipped + start // 3 * 4, skipped - (-end * 4 // 3)
    )
    return run.start() + rel_start, run.start() + rel_end


def _base64_layers(text: str) -> Iterator[DecodedLayer]:
    for run in _BASE64_RUN.finditer(text):
        digits = _rewrite("lines", run[0], _LINE_BREAK, lambda _: "")
        # The match may include an unrelated prefix, so try all four base64 alignments.
        for skipped in range(4):
            aligned = digits.text[skipped:]
            aligned = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            content = base64.urlsafe_b64decode(aligned + "==")
            to_outer = partial(_base64_source_span, run, digits, skipped)
            decoded = content.decode("latin-1")
            if _READABLE.search(decoded) or _COMPRESSED.search(decoded):
                yield DecodedLayer("base64", decoded, to_outer)


def _decompress(text: str, header: re.Match, max_chars: int) -> DecodedLayer:
    """Decompress a stream until it ends, fails or exceeds ``max_chars``, keeping partial output."""
    decompressor, content, end = (
        _DECOMPRESSORS[header.lastgroup](),
        bytearray(),
        header.start(),
    )
    while end < len(text) and not decompressor.eof and len(content) <= max_chars:
        chunk = text[end : end + _FEED_BYTES].encode("latin-1", "replace")
        try:
            content += decompressor.decompress(chunk, max_chars + 1 - len(content))
        except (zlib.error, lzma.LZMAError, OSError):
            break
        end += len(chunk) - len(decompressor.unused_data)
    return DecodedLayer(
        header.lastgroup, content.decode("latin-1"), lambda *_: (header.start(), end)
    )


def decode_layers(text: str, max_chars: int) -> Iterator[DecodedLayer]:
    """Yield every decoded layer, without recursing. Decompression stops just past ``max_chars``."""
    for encoding, pattern in (("url", _URL_ESCAPE), ("unicode", _UNICODE_ESCAPE)):
        if pattern.search(text):
            yield _rewrite(encoding, text, pattern, _unescape)
    if _UTF8_BYTES.search(text):
        yield _rewrite(
            "utf-8",
            text,
            _UTF8_BYTES,
            lambda match: match[0].encode("latin-1").decode(),
        )
    if _WIDE_ASCII.search(text):
        yield _rewrite("wide", text, _ZEROS, lambda _: "")
    yield from _base64_layers(text)
    decompressed = (
        _decompress(text, header, max_chars) for header in _COMPRESSED.finditer(text)
    )
    yield from (layer for layer in decompressed if layer.text)

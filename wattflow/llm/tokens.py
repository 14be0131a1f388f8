"""Words and word windows of whole text columns, as numpy arrays.

A task works on one `Words` table per bounded slice of an Arrow batch: every
word of every text, with a 64-bit hash computed from prefix sums over the
bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Bytes of words divided by white space.
BETWEEN_SPACES = ~_SPACE
#: Bytes of words made of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x30:0x3A] = True
ALPHANUMERIC[0x41:0x5B] = True
ALPHANUMERIC[0x61:0x7B] = True
ALPHANUMERIC[0x80:] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n (at least)."""
    known = _POWERS.get(base)
    if known is None or len(known[0]) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        inverse = pow(base, -1, 1 << 64)
        pair = []
        for b in (base, inverse):
            steps = np.full(size, b, np.uint64)
            steps[0] = 1
            pair.append(np.multiply.accumulate(steps))
        known = _POWERS[base] = (pair[0], pair[1])
    return known


def window_hashes(values: np.ndarray, starts: np.ndarray, length: np.ndarray | int, base: int = _WORD_BASE) -> np.ndarray:
    """Hash of values[start : start + length] for each start, from prefix sums."""
    up, down = _powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[starts + length] - sums[starts]) * down[starts])


@dataclass
class Words:
    """All words of a slice of texts, in order."""

    hashes: np.ndarray  # uint64 of each word
    starts: np.ndarray  # first byte of each word in `data`
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word; one more entry than texts
    data: np.ndarray  # the texts' bytes

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def window_starts(self, length: int) -> np.ndarray:
        """Every word from which `length` words of one text follow, itself included."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        at = np.arange(len(self.hashes))
        return at[at + length <= last]


def string_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and each value's offset; a null has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offs = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[offs[0] : offs[-1]] if data and len(column) else np.zeros(0, np.uint8)
    return raw, offs - offs[0]


def words(column: pa.Array, kind: np.ndarray = BETWEEN_SPACES, lower: bool = False) -> Words:
    """Words of each text: longest runs of the bytes in `kind`, A-Z lower-cased if asked."""
    raw, offsets = string_bytes(column)
    n = len(raw)
    inside = np.zeros(n + 1, bool)
    inside[:n] = kind[raw]
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    edges = offsets[1:-1]
    edges = edges[edges < n]
    begins[edges] = inside[edges]  # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    stops = inside[:n] & ~inside[1:]
    before = edges[edges > 0] - 1
    stops[before] = inside[before]
    ends = np.flatnonzero(stops) + 1
    values = (_LOWER[raw] if lower else raw).astype(np.uint64) + np.uint64(1)
    hashes = window_hashes(values, starts, ends - starts, _BYTE_BASE)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), raw)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each piece has about `most` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = string_bytes(batch.column(text))
        at = 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def joined(w: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words joined by one space."""
    keep_at = np.flatnonzero(keep)
    size = w.ends[keep_at] - w.starts[keep_at]
    out_ends = np.cumsum(size + 1)
    out = np.full(int(out_ends[-1]) if len(out_ends) else 0, 0x20, np.uint8)
    out_starts = out_ends - size - 1
    shift = np.repeat(w.starts[keep_at] - out_starts, size)
    inside = np.ones(len(out), bool)
    if len(out_ends):
        inside[out_ends - 1] = False
    at = np.flatnonzero(inside)
    out[at] = w.data[at + shift]
    kept_before = np.concatenate([[0], np.cumsum(keep)])[w.first]
    marks = np.concatenate([[0], out_ends])[kept_before]
    raw = out.tobytes()
    return pa.array([raw[a : max(a, b - 1)].decode("utf-8", "replace") for a, b in zip(marks[:-1], marks[1:])], pa.string())

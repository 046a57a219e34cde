"""Vectorised text helpers that run inside Spark tasks: bytes, words, rolling hashes.

A batch of texts is one byte array plus the offset at which each text starts.
Hashes are polynomials modulo 2**64 taken from prefix sums, so the hash of any
span costs two look-ups, followed by a mixing step that spreads the bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; about thirty times as much memory is in use.
PIECE_BYTES = 4 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}

#: True for the bytes 0x20 and 0x09 to 0x0D, which part words.
BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
#: Maps A-Z to a-z and leaves every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets between them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about `limit` bytes of text; a longer text gets its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def mix(values: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scramble of 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _power(base: int, count: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, kept for the next batch."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, 1 << 16), base, np.uint64)
        known[0] = 1
        _powers[base] = np.multiply.accumulate(known, out=known)
    return _powers[base][:count]


class Prefix:
    """Prefix sums that give the hash of any span of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray, base: int = _BYTE_BASE):
        self.inverse = pow(base, -1, 1 << 64)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _power(base, len(values)), out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span; spans of equal content have equal hashes wherever they lie."""
        content = self.sums[ends] - self.sums[starts]
        content *= _power(self.inverse, len(self.sums))[starts]
        return mix(content + (ends - starts).astype(np.uint64) * np.uint64(_WORD_BASE))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the window of `length` values at every start."""
        count = max(0, len(self.sums) - length)
        return mix((self.sums[length:] - self.sums[:count]) * _power(self.inverse, count))


def byte_prefix(data: np.ndarray) -> Prefix:
    return Prefix(data.astype(np.uint64) + np.uint64(1))


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values; a run ends where a text ends."""
    padded = np.zeros(len(inside) + 2, bool)
    padded[1:-1] = inside
    first = inside & ~padded[:-2]
    last = inside & ~padded[2:]
    borders = offsets[(offsets > 0) & (offsets < len(inside))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-blank bytes, and each text's first word's number."""
    starts, ends = runs(~BLANK[data], offsets)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return byte_prefix(data).spans(starts, ends)


def word_windows(hashes: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start (as a word number) and hash of every window of `length` words within one text."""
    if len(hashes) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    room = np.repeat(first[1:], np.diff(first))[: len(hashes) - length + 1]
    starts = np.flatnonzero(np.arange(len(room)) + length <= room)
    return starts, Prefix(hashes, _WORD_BASE).windows(length)[starts]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + length), one range after the other."""
    total = int(lengths.sum())
    shift = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) if total else starts[:0]
    return np.arange(total) + shift


def covered(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Which of `size` positions lie in a window of `length` at one of the distinct starts."""
    change = np.zeros(size + 1, np.int32)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def spans_column(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """For each text, its list of (start, end) spans, counted from the text's own beginning."""
    first = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    pairs = pa.StructArray.from_arrays([pa.array(starts - base), pa.array(ends - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pairs)


def pack(values: np.ndarray) -> bytes:
    """64-bit values byte plane by byte plane, in which form sorted values compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()

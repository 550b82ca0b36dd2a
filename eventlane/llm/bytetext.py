"""Whole texts as UTF-8 bytes: vectorised words, hashes and windows over Arrow batches.

Everything here works on one bounded piece of a partition at a time, so a task
needs a few hundred megabytes whatever the size of the table.  A single text
longer than the bound is a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 4 << 20
U64 = np.uint64
_RANDOM = np.random.default_rng(20240305)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
_BASE = U64(0x9E3779B97F4A7C15)
_INVERSE = U64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, U64), "down": np.ones(1, U64)}


def byte_class(outside: bytes) -> np.ndarray:
    """Lookup table that is true for every byte but those in ``outside``."""
    table = np.ones(256, bool)
    table[list(outside)] = False
    return table


#: Words are runs of anything but blanks, tabs and line ends.
SPACED_WORDS = byte_class(b"\x20\x09\x0a\x0b\x0c\x0d")


class Texts:
    """The texts of one piece, end to end in one buffer; null counts as empty."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        first, last = int(offsets[0]), int(offsets[-1])
        self.offsets = offsets - first
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)

    @classmethod
    def single(cls, data: np.ndarray) -> Texts:
        """One text, given as bytes."""
        texts = cls.__new__(cls)
        texts.data, texts.offsets = data, np.array([0, len(data)])
        return texts

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, inside: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and the position of each text's first
        word (one more entry than texts); words end where their text ends."""
        word = inside[self.data]
        before, after = np.zeros_like(word), np.zeros_like(word)
        before[1:], after[:-1] = word[:-1], word[1:]
        filled = self.offsets[:-1][np.diff(self.offsets) > 0]
        before[filled] = False
        after[filled[1:] - 1] = False
        starts = np.flatnonzero(word & ~before)
        return starts, np.flatnonzero(word & ~after) + 1, np.searchsorted(starts, self.offsets)


def _power(kind: str, size: int) -> np.ndarray:
    if len(_powers[kind]) < size:
        steps = np.full(1 << max(16, (size - 1).bit_length()), _BASE if kind == "up" else _INVERSE, U64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=U64)
    return _powers[kind][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> U64(32))) * U64(0xD6E8FEB86659FD93)
    return values ^ (values >> U64(32))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash, from which span_hashes takes any span's hash."""
    sums = np.zeros(len(data) + 1, U64)
    codes = _BYTE_CODES[data] if data.dtype == np.uint8 else data
    np.cumsum(codes * _power("up", len(data)), dtype=U64, out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span [start, end); equal spans have equal hashes."""
    down = _power("down", len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(U64))


def all_run_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` symbols, from the running hash; cheaper than
    span_hashes, and good for comparing runs of that size with each other."""
    out = (sums[size:] - sums[:-size]) * _power("down", len(sums))[: max(0, len(sums) - size)]
    out ^= out >> U64(32)
    out *= U64(0xD6E8FEB86659FD93)
    return out


def run_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive symbols."""
    out = np.zeros(max(0, len(symbols) - size + 1), U64)
    for k in range(size):
        out = out * _BASE + symbols[k : len(symbols) - size + 1 + k]
    return mix(out)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut Arrow batches into runs of whole rows with at most ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.cumsum(sizes), 0
        while start < len(sizes):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            part = batch.slice(start, stop - start)
            yield part, Texts(part.column(column))
            start = stop


def parts(texts: Texts, limit: int) -> Iterator[Texts]:
    """The texts as they are, or a single text of more than ``limit`` bytes in
    parts that end before white space, or else, in a word of that length, anywhere."""
    if len(texts) != 1 or len(texts.data) <= limit:
        yield texts
        return
    start, size = 0, len(texts.data)
    while start < size:
        stop = min(size, start + limit)
        blanks = np.flatnonzero(~SPACED_WORDS[texts.data[stop : stop + limit]])
        stop = stop + int(blanks[0]) if len(blanks) else min(size, stop + limit)
        yield Texts.single(texts.data[start:stop])
        start = stop

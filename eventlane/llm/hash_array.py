"""Sorted hash arrays: values by 64-bit key in three plain arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from eventlane.llm.bytetext import U64

_SPREAD = U64(0x9E3779B97F4A7C15)


@dataclass
class HashArray:
    """Values by 64-bit key, sorted by the key's hash; an index over the top
    bits of the hashes leaves a few neighbours to compare."""

    hashes: np.ndarray
    values: np.ndarray
    heads: np.ndarray
    shift: int
    longest: int

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> HashArray:
        hashes = keys.astype(U64) * _SPREAD
        order = np.argsort(hashes)
        hashes = hashes[order]
        bits = max(1, int(len(keys)).bit_length() + 1)
        heads = np.searchsorted(hashes, np.arange(1 << bits, dtype=U64) << U64(64 - bits)).astype(np.int32)
        longest = int(np.diff(np.r_[heads, len(hashes)]).max(initial=0))
        pad = np.full(longest + 1, hashes[-1] if len(hashes) else 0, U64)
        return cls(np.r_[hashes, pad], np.r_[values[order], np.full(longest + 1, values[order][-1] if len(values) else np.nan)].astype(np.float32), heads, 64 - bits, longest if len(keys) else 0)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Values of the keys, NaN for those that are not stored."""
        out = np.full(len(keys), np.nan, np.float32)
        hashes = keys * _SPREAD
        at, left = self.heads[hashes >> U64(self.shift)], None
        for _ in range(self.longest):
            hit = self.hashes[at] == hashes
            where = np.flatnonzero(hit)
            out[where if left is None else left[where]] = self.values[at[where]]
            miss = np.flatnonzero(~hit)
            left = miss if left is None else left[miss]
            if not len(left):
                break
            hashes, at = hashes[miss], at[miss] + 1
        return out

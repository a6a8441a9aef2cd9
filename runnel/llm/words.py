"""Words of many texts at once, as 64-bit hashes, and counts of such hashes sent between tasks.

Words are told apart by their hashes: among a hundred million different words the chance that
any two are mixed up is about one in four thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
_SPAN = 1 << 19  # bytes hashed at once; each takes some 50 bytes of memory meanwhile
_BASE = 0x9E3779B97F4A7C15
_UPPER = np.arange(256, dtype=np.uint8)
_UPPER[ord("A") : ord("Z") + 1] += 32


def mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` with every bit depending on all others, one to one."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


@lru_cache(maxsize=4)
def _longer_powers(base: int, bits: int) -> np.ndarray:
    factors = np.full(1 << bits, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _powers(base: int, size: int) -> np.ndarray:
    return _longer_powers(base, max(size - 1, _SPAN - 1).bit_length())[:size]


@dataclass
class Words:
    """Words in the order of the texts: their ``keys``, the number of their ``text``, and the
    bytes of ``data`` they take up."""

    keys: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    data: np.ndarray

    def piece(self, breaks: bytes) -> np.ndarray:
        """For each word the number of bytes from ``breaks`` before it: neighbours with the same
        number have none between them."""
        between = np.zeros(256, bool)
        between[list(breaks)] = True
        return np.searchsorted(np.flatnonzero(between[self.data]), self.start)

    def phrase(self, first: int, size: int) -> str:
        """``size`` words from number ``first``, joined by spaces."""
        return b" ".join(self.data[self.start[i] : self.stop[i]].tobytes() for i in range(first, first + size)).decode("utf-8", "replace")


def words(texts: pa.Array, separators: bytes = SPACES) -> Words:
    """The words between ``separators``, A-Z in lower case. Line feeds always separate; a null
    text has no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    length = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(texts)], pa.int64()), texts)
    data = _UPPER[np.frombuffer(pc.binary_join(whole, pa.scalar("\n", pa.large_string()))[0].as_buffer(), np.uint8)]
    inside = np.ones(256, bool)
    inside[list(separators + b"\n")] = False
    edges = np.flatnonzero(np.diff(inside[data], prepend=False, append=False))
    start, stop = edges[::2], edges[1::2]
    ends = np.cumsum(length + 1)
    keys = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(stop, start[first] + _SPAN, "right")), first + 1)
        base, size = start[first], int(stop[last - 1] - start[first])
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data[base : base + size].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size), out=sums[1:])
        low, high = start[first:last] - base, stop[first:last] - base
        keys[first:last] = (sums[high] - sums[low]) * _powers(pow(_BASE, -1, 1 << 64), size)[low]
        first = last
    return Words(mixed(keys), np.searchsorted(ends, start, "right"), start, stop, data)


def to_bytes(numbers: np.ndarray) -> bytes:
    """64-bit numbers with their first bytes together, then their second ones and so on, which
    compresses well when they are small or sorted."""
    return numbers.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T.tobytes()


def from_bytes(data: bytes, kind: type = np.uint64) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def in_slices(keys: np.ndarray, slices: int) -> Iterator[tuple[int, slice]]:
    """Parts of sorted ``keys`` by equal ranges of the hash, with the numbers of these ranges."""
    number = ((keys >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)).astype(np.int64)
    found, starts = np.unique(number, return_index=True)
    for i, start, stop in zip(found.tolist(), starts, [*starts[1:], len(keys)]):
        yield i, slice(start, stop)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in ascending order, each with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1])) if len(keys) else np.empty(0, np.int64)
    return keys[starts], np.add.reduceat(counts, starts) if len(keys) else counts

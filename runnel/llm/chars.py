"""Texts as arrays of characters, and hashed character n-grams over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_CHARS = 300_000


def chunks(texts: Sequence[str], size: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` characters together (one text at least)."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > size:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def joined(texts: Sequence[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each between ``gap`` zeros, and the start of each text.

    With a gap of n - 1 or more no n-gram touches two texts.
    """
    between = "\0" * gap
    codes = np.frombuffer((between + between.join(texts) + between).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    return codes, gap + np.cumsum(lengths + gap) - lengths - gap


def gram_buckets(codes: np.ndarray, sizes: Sequence[int], bits: int) -> Iterator[np.ndarray]:
    """For each size n in ascending order, the bucket of the n-gram that starts at each position."""
    rolling, n = codes, 1
    for size in sizes:
        while n < size:
            rolling = rolling[:-1] * np.uint32(0x01000193) + codes[n:]
            n += 1
        mixed = (rolling ^ (rolling >> np.uint32(15)) ^ np.uint32(size)) * np.uint32(0x9E3779B1)
        yield mixed >> np.uint32(32 - bits)

"""Linking many items inside one task without listing every linked pair."""

from __future__ import annotations

import numpy as np


class Forest:
    """Joins numbered items into groups and remembers one link per join.

    Links arrive as arrays. Whatever their number, at most ``size - 1`` of them are kept:
    a spanning forest, which connects the same items as all links together.
    """

    def __init__(self, size: int) -> None:
        self.top = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while a.size:
            a, b = self.top[a], self.top[b]
            apart = a != b
            a, b = a[apart], b[apart]
            if not a.size:
                return
            low, high = np.minimum(a, b), np.maximum(a, b)
            self.top[high] = low  # a repeated ``high`` keeps one link now, the others next time
            while True:
                higher = self.top[self.top]
                if np.array_equal(higher, self.top):
                    break
                self.top = higher

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Items that joined another one, with the item they are now grouped under."""
        joined = np.flatnonzero(self.top != np.arange(self.top.size))
        return joined, self.top[joined]

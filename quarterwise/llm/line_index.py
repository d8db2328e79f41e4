"""A minimal perfect hash over 64-bit keys, with compact arrays beside it.

Each level is a bit array twice the size of the keys left.  A key that no other
key meets at its bit is placed there; the rest go on to the next level.  The
number of set bits before a key's bit is its slot in the arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Odd multiplier that spreads a key anew on each level.
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = (keys ^ np.uint64(level * 0x632BE59BD9B4E019 & 0xFFFFFFFFFFFFFFFF)) * SPREAD
    mixed ^= mixed >> np.uint64(32)
    mixed *= SPREAD
    return (mixed >> np.uint64(20)) % np.uint64(size)


@dataclass
class PerfectHash:
    """Slots 0 to n-1 for n distinct keys; keys it was not built from get some slot or none."""

    levels: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, ranks, before, rest = [], [], 0, keys
        while len(rest):
            size = 2 * len(rest) + 1
            places = _places(rest, len(levels), size)
            alone = np.bincount(places.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            ranks.append(before + np.cumsum(alone, dtype=np.int64) - alone)
            before += int(alone.sum())
            rest = rest[~alone[places]]
        return cls(levels, ranks)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 where no level has a bit for it."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for k, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = _places(keys[left], k, len(bits))
            hit = bits[places]
            out[left[hit]] = ranks[places[hit]]
            left = left[~hit]
        return out

"""A tree as balanced parentheses, with the subtrees found by their excess.

A node opens before its children and closes after them.  The excess at a place is
the number of nodes still open.  A node closes where the excess first falls below
that at its opening; as it changes by one at a time, a block of the sequence holds
that place only if the target lies between the block's least and greatest excess.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    def __init__(self, opens: np.ndarray):
        """``opens`` is true for each opening, in order."""
        self.opens = opens
        excess = np.cumsum(np.where(opens, 1, -1))
        self.excess = np.pad(excess, (0, -len(excess) % BLOCK), mode="edge")
        blocks = self.excess.reshape(-1, BLOCK)
        self.least, self.greatest = blocks.min(axis=1), blocks.max(axis=1)
        leaves = np.append(opens[:-1] & ~opens[1:], False)
        self.leaves_before = np.concatenate([[0], np.cumsum(leaves)])

    def close(self, at: np.ndarray) -> np.ndarray:
        """Where each node that opens at ``at`` closes."""
        target, place = self.excess[at] - 1, at + 1
        # The rest of the own block, then whole blocks by their range, then the block that has it.
        left = np.flatnonzero((place % BLOCK > 0) & (self.excess[np.minimum(place, len(self.excess) - 1)] != target))
        while len(left):
            place[left] += 1
            left = left[place[left] % BLOCK > 0]
            left = left[self.excess[place[left]] != target[left]]
        done = place < len(self.excess)
        done[done] = self.excess[place[done]] == target[done]
        left = np.flatnonzero(~done)
        block = place // BLOCK
        searched = left
        while len(searched):
            inside = (self.least[block[searched]] <= target[searched]) & (target[searched] <= self.greatest[block[searched]])
            searched = searched[~inside]
            block[searched] += 1
        place[left] = block[left] * BLOCK
        while len(left):
            left = left[self.excess[place[left]] != target[left]]
            place[left] += 1
        return place

    def leaves(self, opened: np.ndarray, closed: np.ndarray) -> np.ndarray:
        """How many nodes without children lie between ``opened`` and ``closed``."""
        return self.leaves_before[closed] - self.leaves_before[opened]

"""Order suffixes of a byte array by deep-shallow sorting.

A multikey quicksort orders them by their first bytes, eight at a time. Where suffixes still agree at a
shallow depth, they mostly agree for long. Such groups are ordered by blind tries: all members are compared with one of
them, which gives the depth at which each branches off; only members that share a branch are compared again.
"""

from __future__ import annotations

import numpy as np

#: Bytes compared before groups go on to the tries; a multiple of eight.
SHALLOW = 16


def _bytes_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(data, length)[starts]


def _common_bytes(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """In how many of their first ``length`` bytes the suffixes in ``a`` and ``b`` agree."""
    out = np.empty(len(a), np.int64)
    for low in range(0, len(a), 1 << 17):
        part = slice(low, low + (1 << 17))
        differ = _bytes_at(data, a[part], length) != _bytes_at(data, b[part], length)
        out[part] = np.where(differ.any(1), differ.argmax(1), length)
    return out


def _tied(new: np.ndarray) -> np.ndarray:
    """Places in the order that belong to groups of two or more; ``new`` marks where groups begin."""
    return np.flatnonzero(~(new & np.r_[new[1:], True]))


def order_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes by their first ``length`` bytes, and where those differ from the one before.

    Each suffix has to have ``length`` bytes, and ``length`` has to exceed ``SHALLOW``.
    """
    order = np.arange(len(starts))
    new = np.zeros(len(starts), bool)
    new[:1] = True
    for depth in range(0, SHALLOW, 8):
        tied = _tied(new)
        group = np.cumsum(new)[tied]
        key = _bytes_at(data, starts[order[tied]] + depth, 8).copy().view(">u8").ravel().astype(np.uint64)
        by = np.lexsort((key, group)) if depth else np.argsort(key, kind="stable")
        order[tied] = order[tied][by]
        new[tied[1:]] |= np.diff(key[by]) != 0
    done = np.zeros(len(starts), bool)
    while True:
        tied = _tied(new)
        tied = tied[~done[tied]]
        if not len(tied):
            return order, new
        # The first member of each group is the leaf that all others are compared with.
        first = np.flatnonzero(new[tied])
        leaf = np.repeat(first, np.diff(np.r_[first, len(tied)]))
        own, other = starts[order[tied]], starts[order[tied]][leaf]
        branch = SHALLOW + _common_bytes(data, own + SHALLOW, other + SHALLOW, length - SHALLOW)
        equal = branch == length
        byte = np.where(equal, 0, data[np.minimum(own + branch, len(data) - 1)])
        side = np.where(equal, 0, np.where(byte < data[np.minimum(other + branch, len(data) - 1)], -1, 1))
        # Below the leaf, an earlier branch comes first; above it, a later one does.
        depth = -side * branch
        by = np.lexsort((byte, depth, side, leaf))
        order[tied] = order[tied][by]
        keys = np.stack([side, depth, byte])[:, by]
        new[tied[1:]] |= (np.diff(keys) != 0).any(0)
        done[tied] = equal[by]

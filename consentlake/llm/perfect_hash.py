"""Minimal perfect hash functions over distinct 64-bit keys.

Keys are hashed to a bit array with room to spare; those that are alone at their bit are
placed, the others go on to the next, smaller array. A key's number is the count of set
bits before its own, so n keys get the numbers 0 to n - 1, at about three bits a key.
"""

from __future__ import annotations

import numpy as np

from consentlake.llm.words import mix

ROOM = 1.5


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys ^ mix(np.array([level + 1], np.uint64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """The bit arrays for distinct keys (uint64)."""
    levels: list[np.ndarray] = []
    while len(keys):
        size = int(len(keys) * ROOM) + 1
        at = _positions(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def ranks(levels: list[np.ndarray]) -> list[np.ndarray]:
    """Per level, the number that each set bit stands for."""
    found, before = [], 0
    for level in levels:
        found.append(np.cumsum(level) - 1 + before)
        before += int(level.sum())
    return found


def look_up(levels: list[np.ndarray], numbers: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Each key's number; of a key that wasn't there, any number or -1."""
    result = np.full(len(keys), -1, np.int64)
    open_rows = np.arange(len(keys))
    for level, (bits, number) in enumerate(zip(levels, numbers, strict=True)):
        at = _positions(keys[open_rows], level, len(bits))
        found = bits[at]
        result[open_rows[found]] = number[at[found]]
        open_rows = open_rows[~found]
    return result

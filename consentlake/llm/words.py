"""Words, lines and n-grams of whole Arrow columns of text, found with numpy on UTF-8 bytes.

A word is a run of bytes of a given class. Classes that treat every non-ASCII byte
alike give the same words on bytes as on characters. Texts are worked off in blocks
of about one megabyte, so memory follows the longest text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTE = np.arange(256)
#: Bytes of words between white space.
NON_SPACE = (BYTE != 0x20) & ((BYTE < 0x09) | (BYTE > 0x0D))
#: Bytes of letters and digits; all of non-ASCII text counts.
ALPHANUMERIC = np.isin(BYTE, list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")) | (BYTE >= 0x80)
#: Bytes of lines.
NOT_NEWLINE = BYTE != 0x0A

#: A fixed random value per byte, and the same with A-Z valued as a-z.
EXACT = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, dtype=np.uint64)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]

_BASE = 0x9E3779B97F4A7C15
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def _power(base: int, count: int) -> np.ndarray:
    if len(_powers[base]) < count:
        factors = np.full(count, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64); one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass
class Block:
    """Consecutive texts: their first row, their bytes, and where each begins and ends."""

    row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, the marked bytes."""
        total = np.concatenate(([0], np.cumsum(marked, dtype=np.int64)))
        return np.diff(total[self.bounds])


@dataclass
class Words:
    """Words of a block: text they are in, first byte, byte after the last, and hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def blocks(texts: pa.Array, size: int = 1 << 20) -> Iterator[Block]:
    """Split a column of texts (null: empty) into blocks of about ``size`` bytes."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        stop = min(stop, len(texts))
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def find_words(block: Block, inside: np.ndarray, values: np.ndarray) -> Words:
    """Find the runs of bytes of class ``inside``; hashes follow the bytes' ``values``."""
    marked = inside[block.data]
    limit = np.zeros(len(marked) + 1, bool)
    limit[block.bounds] = True
    before = np.concatenate(([False], marked[:-1])) & ~limit[:-1]
    after = np.concatenate((marked[1:], [False])) & ~limit[1:]
    start = np.flatnonzero(marked & ~before)
    end = np.flatnonzero(marked & ~after) + 1
    size = len(marked) + 1
    total = np.zeros(size, np.uint64)
    np.cumsum(values[block.data] * _power(_BASE, size)[:-1], out=total[1:])
    hashed = mix((total[end] - total[start]) * _power(pow(_BASE, -1, 2**64), size)[start])
    return Words(np.searchsorted(block.bounds, start, "right") - 1, start, end, hashed)


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the n-grams that stay within one text, and their hashes."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashed = words.hash[:count].copy()
    for step in range(1, size):
        hashed *= np.uint64(0xD6E8FEB86659FD93)
        hashed += words.hash[step : count + step]
    at = np.flatnonzero(words.text[:count] == words.text[size - 1 :])
    return at, mix(hashed[at])


def repeated(texts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mark hashes found before in the same text, and those found again later."""
    keys = mix(hashes ^ mix(texts.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    earlier, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    later[order[:-1][same]] = True
    return earlier, later

"""Words of many texts at once, as arrays over their joined bytes.

A block of documents is one byte array with a line feed after each text. Words are given by where
they start and end in it, and compared by a 64-bit hash of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once. A longer document forms a block of its own.
BLOCK_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

#: Bytes that belong to words: lower-case letters, digits and every byte of a character beyond ASCII.
WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
#: Bytes of words that only white space parts.
VISIBLE_BYTES = np.ones(256, dtype=bool)
VISIBLE_BYTES[[0x20, *range(0x09, 0x0E)]] = False

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)


class Block:
    """The texts of some rows: ``data`` holds their bytes, text ``i`` from ``starts[i]`` to ``ends[i]``."""

    def __init__(self, texts: list[bytes]):
        sizes = np.fromiter((len(t) for t in texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1) - 1
        self.starts = self.ends - sizes
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)

    def __len__(self) -> int:
        return len(self.starts)

    def document(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each position."""
        return np.searchsorted(self.ends, positions)


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """Cut record batches into blocks of about ``size`` bytes of text; a null text is an empty one."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        first, held = 0, 0
        for i, text in enumerate(texts):
            if held and held + len(text) > size:
                yield batch.slice(first, i - first), Block(texts[first:i])
                first, held = i, 0
            held += len(text)
        if first < len(texts):
            yield batch.slice(first), Block(texts[first:])


def lowered(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_bounds(data: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words; ``inside`` says which byte values belong to them. A line feed never does."""
    held = np.zeros(len(data) + 2, dtype=np.int8)
    held[1:-1] = inside[data]
    change = np.diff(held)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each range, the same wherever the bytes stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_FACTOR, len(data)), out=sums[1:])
    total = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return mix(total + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words, whatever texts they are from."""
    n = max(0, len(words) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(_FACTOR) + words[i : i + n]
    return mix(out)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches that are sorted by ``key`` into tables that hold each of their keys in full."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(key)[-1]
        if batch.column(key)[0] == last:
            if held and held[-1].column(key)[-1] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch)
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cut = len(values) - int(np.argmax(values[::-1] != values[-1]))
        yield pa.Table.from_batches([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held)


def each_group(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """A table for each key of batches that are sorted by it, for groups that take much memory each."""
    for table in whole_groups(batches, key):
        values = table[key].to_numpy()
        bounds = np.r_[0, np.flatnonzero(np.diff(values)) + 1, len(values)]
        for low, high in zip(bounds[:-1], bounds[1:]):
            yield table.slice(low, high - low)


def gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each position on, as far as there are as many."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_FACTOR, len(data)), out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * _powers(_INVERSE, len(data) + 1)[:-length])

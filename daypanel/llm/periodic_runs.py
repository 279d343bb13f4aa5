"""Find stretches of a text that repeat the same words over and over, at whatever period.

Inside a run of period ``q`` every window of words has its twin ``q`` words further on, so both choose the same
minimizer: the word group with the least hash. At each of several scales, word groups of one length are
hashed and the least of each window is kept; equal ones that follow each other at a distance near the group's length
are the seeds. A seed is extended to both sides as far as the words stay equal at its distance. Scales
grow by half, so that some scale fits every period. Periods too short for this are scanned for directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daypanel.llm.tokens import VISIBLE_BYTES, Block, blocks, mix, range_hashes, word_bounds

#: A run has at least this many words, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Periods up to this are scanned for directly. Runs of longer ones reach the least number of words by their periods alone.
SHORT_PERIOD = 8

_FACTOR = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _FACTOR, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Words:
    """Words as numbers, with hashes of all their ranges. A number of its own parts each text from the next."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.powers = _powers(len(words) + 1)
        self.sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.powers[:-1], out=self.sums[1:])

    def equal(self, a: np.ndarray, distance: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` on are those ``distance`` further on."""
        b = a + distance
        return (self.sums[a + length] - self.sums[a]) * self.powers[distance] == self.sums[b + length] - self.sums[b]

    def extend(self, a: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-but-one ends of the stretch around ``a`` in which words equal those ``distance`` further on."""
        right = self._steps(lambda n: self.equal(a, distance, n), len(self.words) - a - distance)
        left = self._steps(lambda n: self.equal(a - n, distance, n), a)
        return a - left, a + right

    @staticmethod
    def _steps(agree, most: np.ndarray) -> np.ndarray:
        """The greatest number up to ``most`` for which ``agree`` holds; it does for all smaller ones."""
        low, high = np.zeros(len(most), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            holds = agree(middle)
            low, high = np.where(holds, middle, low), np.where(holds, high, middle - 1)
        return low


def _window_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each window of ``width`` values."""
    out, have = values, 1
    while have * 2 <= width:
        out = np.minimum(out[:-have], out[have:])
        have *= 2
    rest = width - have
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _short_runs(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Where words equal those ``period`` further on for long enough: first positions, and how many do."""
    same = np.zeros(max(0, len(words) - period) + 2, np.int8)
    same[1:-1] = words[:-period] == words[period:] if len(words) > period else 0
    change = np.diff(same)
    begin, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    long = end - begin + period >= max(LEAST_WORDS, LEAST_PERIODS * period)
    return begin[long], (end - begin)[long]


def _seeds(held: _Words, group: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Equal minimizers that follow each other ``shortest`` to ``group`` words apart: positions and distances.

    A run of a period in this range has at least three periods, so it holds a window of word groups and its twin whole. The
    groups are at least as long as the period, so none recurs in between.
    """
    if len(held.words) < 2 * group:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = len(held.words) - group + 1
    hashes = mix((held.sums[group:] - held.sums[:-group]) * held.powers[len(held.words) - np.arange(starts)])
    width = group // 3
    least = _window_least(hashes, width)
    chosen = np.zeros(starts, bool)
    for shift in range(width):
        chosen[shift : shift + len(least)] |= hashes[shift : shift + len(least)] == least
    at = np.flatnonzero(chosen)
    at = at[np.argsort(hashes[at], kind="stable")]
    distance = np.diff(at)
    fits = (np.diff(hashes[at].view(np.int64)) == 0) & (distance >= shortest) & (distance <= group)
    return at[:-1][fits], distance[fits]


def find_runs(words: np.ndarray, document: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word, length and period of all runs in the texts whose words are given one after the other.

    ``document`` numbers the text of each word, in ascending order. First words are counted within the text.
    """
    documents, first, sizes = np.unique(document, return_index=True, return_counts=True)
    found = [np.zeros((4, 0), np.int64)]
    # A word of its own after each text, so that nothing equal reaches across.
    ends = first + sizes + np.arange(len(first))
    values = np.empty(len(words) + len(first), np.uint64)
    text = np.repeat(np.arange(len(first)), sizes + 1)
    inner = np.ones(len(values), bool)
    inner[ends] = False
    values[inner] = words
    values[ends] = mix(np.arange(1, len(ends) + 1, dtype=np.uint64) * np.uint64(_FACTOR))
    starts = np.r_[0, ends[:-1] + 1][: len(ends)]

    def keep(begin: np.ndarray, matched: np.ndarray, period: np.ndarray) -> None:
        length = matched + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        owner = text[begin[long]]
        found.append(np.stack([documents[owner], begin[long] - starts[owner], length[long], period[long]]))

    for period in range(1, SHORT_PERIOD + 1):
        begin, matched = _short_runs(values, period)
        keep(begin, matched, np.full(len(begin), period))
    shortest = SHORT_PERIOD + 1
    while True:
        group = shortest * 3 // 2
        # Only texts that can hold three periods matter at this scale.
        long = sizes >= LEAST_PERIODS * shortest
        if not long.any():
            break
        if not long.all():
            stay = long[text]
            values = values[stay]
            documents, sizes = documents[long], sizes[long]
            text = np.repeat(np.arange(len(sizes)), sizes + 1)
            starts = np.cumsum(sizes + 1) - sizes - 1
        held = _Words(values)
        at, distance = _seeds(held, group, shortest)
        begin, end = held.extend(at, distance)
        if len(begin):
            begin, matched, distance = np.unique(np.stack([begin, end - begin, distance]), axis=1)
            keep(begin, matched, distance)
        shortest = group + 1
    runs = np.concatenate(found, axis=1)
    runs = runs[:, np.lexsort((runs[3], runs[2], runs[1], runs[0]))]
    # A run of three or more periods also repeats at multiples of its period, over the same words.
    new = np.r_[True, (np.diff(runs[:3]) != 0).any(0)][: runs.shape[1]]
    runs = runs[:, new]
    return tuple(runs[:, np.lexsort((runs[3], runs[1], runs[0]))])


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that any run holds after its first period."""
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[0] + runs[2], 1)
    np.add.at(edge, runs[0] + runs[1], -1)
    return b" ".join([w for w, covered in zip(words, np.cumsum(edge).tolist()) if not covered])


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in every text: ``doc_id``, ``n_words``, ``runs`` and ``collapsed``.

    Words are parted by white space. A run is a stretch of words that equal those one period further on, has at least
    ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods, and can't be made longer; its period is the smallest possible one.
    Runs may overlap. ``runs`` lists them by ``start`` (words from 0), then ``period``, with their ``length`` in words.
    ``collapsed`` is the text with each run cut to its first period, words parted by one space.

    Each row is handled by itself: repeated rows give repeated results, a null or empty text has no words and an empty
    ``collapsed``, and other columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            yield search_block(batch, block)

    def search_block(batch: pa.RecordBatch, block: Block) -> pa.RecordBatch:
        begin, end = word_bounds(block.data, VISIBLE_BYTES)
        document = block.document(begin)
        owner, start, length, period = find_runs(range_hashes(block.data, begin, end), document)
        first = np.searchsorted(owner, np.arange(len(block) + 1))
        collapsed = []
        for i in range(len(block)):
            words = block.data[block.starts[i] : block.ends[i]].tobytes().split()
            runs = np.stack([start, length, period])[:, first[i] : first[i + 1]]
            collapsed.append(_collapsed(words, runs) if runs.size else b" ".join(words))
        fields = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.bincount(document, minlength=len(block))),
                pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), fields),
                pa.array(collapsed, pa.binary()).cast(pa.string()),
            ],
            names=["doc_id", "n_words", "runs", "collapsed"],
        )

    schema = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(search, schema)

"""Remove passages that an earlier document holds already, byte by byte.

A suffix array over all texts would show every repeated string, but it can't be built in one place. So suffixes are
dealt out by content: a string of ``LENGTH`` bytes goes to the bucket of the least hash among its ``GRAM``-byte pieces.
Equal strings thus meet, and neighbouring strings mostly share a bucket and its bytes. Pieces that a
single document has can't take part in a repeat, and are left out first.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daypanel.llm.near_duplicates import node_id
from daypanel.llm.suffixes import order_suffixes
from daypanel.llm.tokens import Block, blocks, each_group, gram_hashes, mix, range_hashes

#: A string of this many bytes is removed if an earlier document has it.
LENGTH = 50
GRAM = 20
#: Bytes of text for which there is a bucket of suffixes, and one of hashes alone.
SUFFIX_BYTES, HASH_BYTES = 4 << 20, 32 << 20

#: Bytes of a hash that are sent. A bucket's hashes are few enough for these to tell them apart; should two be
#: equal by chance, only some needless suffixes are sorted.
HASH_WIDTH = 6

_SALT = np.uint64(0x9E3779B97F4A7C15)

#: A place in a text takes so many bits. The bits above hold a checksum of the text, which tells rows with the same id apart.
PLACE_BITS = 31


def _checks(block: Block) -> np.ndarray:
    return np.array([zlib.crc32(block.data[s:e]) >> 1 for s, e in zip(block.starts, block.ends)], np.int64).reshape(-1) << PLACE_BITS


def _next_prime(n: int) -> int:
    while any(n % d == 0 for d in range(2, math.isqrt(n) + 1)):
        n += 1
    return n


def stretches(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of positions whose strings have the same least hash: this hash, the text, the first position and how many."""
    n = len(block.data)
    valid = np.zeros(n + 1, np.int64)
    long = block.ends - block.starts >= LENGTH
    np.add.at(valid, block.starts[long], 1)
    np.add.at(valid, block.ends[long] - LENGTH + 1, -1)
    valid = np.cumsum(valid)[: max(0, n - LENGTH + 1)] > 0
    if not valid.any():
        return np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3
    least, width, pieces = gram_hashes(block.data, GRAM), 1, LENGTH - GRAM + 1
    while width * 2 <= pieces:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(valid)], least[pieces - width :][: len(valid)])
    new = valid & np.r_[True, (least[1:] != least[:-1]) | ~valid[:-1]]
    first = np.flatnonzero(new)
    ends = np.flatnonzero(np.r_[(new[1:] | ~valid[1:]) & valid[:-1], valid[-1]])
    return least[first], block.document(first), first, ends - first + 1


def _by_bucket(bucket: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(bucket, kind="stable")
    bounds = np.r_[np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0]), len(order)] if len(order) else []
    for low, high in pairwise(bounds):
        yield int(bucket[order[low]]), order[low:high]


def _packed(names: list[str], rows: list[tuple]) -> pa.RecordBatch:
    """A batch with a number first and arrays as bytes after it."""
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *[pa.array([x.tobytes() for x in c], pa.binary()) for c in columns[1:]]], names=names)


def _runs(owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted owners as each once and how often."""
    return np.unique(owner, return_counts=True)


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _short(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_WIDTH]


def _long(column: pa.ChunkedArray) -> np.ndarray:
    short = _unpacked(column, np.uint8).reshape(-1, HASH_WIDTH)
    return np.pad(short, ((0, 0), (0, 8 - HASH_WIDTH))).view("<u8").ravel()


def shared_hashes(docs: DataFrame, buckets: int, parts: int) -> DataFrame:
    """The least hashes of each document that another one has, too: ``part``, ``owner``, ``count`` and ``hash``.

    A row has those of many documents of a part: the ids, how many hashes each has, and the hashes in this order.

    Documents of one block find out at once which of their hashes they share. Of these only one document is sent to
    the hash's bucket, so that a passage in very many documents has a row there for each block. The others
    are dealt out evenly.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            nodes = batch.column("node").to_numpy()
            hashes, document, _, _ = stretches(block)
            order = np.lexsort((nodes[document], hashes))
            hashes, owner = hashes[order], nodes[document][order]
            once = np.r_[True, (np.diff(hashes) != 0) | (np.diff(owner) != 0)][: len(hashes)]
            hashes, owner = hashes[once], owner[once]
            first = np.r_[True, np.diff(hashes) != 0][: len(hashes)]
            known = ~(first & np.r_[first[1:], True][: len(first)])
            none, rows = np.zeros(0, np.int64), []
            by_owner = np.argsort(owner, kind="stable")
            at = by_owner[first[by_owner]]
            for b, part in _by_bucket((mix(hashes[at]) % np.uint64(buckets)).astype(np.int64)):
                rows.append((b, *_runs(owner[at[part]]), _short(hashes[at[part]]), none, none, none))
            at = by_owner[known[by_owner]]
            for b, part in _by_bucket((mix(owner[at].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)):
                rows.append((b, none, none, none, *_runs(owner[at[part]]), _short(hashes[at[part]])))
            yield _packed(names, rows)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "bucket"):
            owner, count, known, known_count = (_unpacked(table[c], np.int64) for c in ("owner", "count", "known", "known_count"))
            owner, hashes = np.repeat(owner, count), _long(table["hash"])
            order = np.argsort(hashes)
            first = np.r_[True, np.diff(hashes[order]) != 0][: len(order)]
            shared = order[~(first & np.r_[first[1:], True][: len(first)])]
            owner = np.concatenate([owner[shared], np.repeat(known, known_count)])
            order = np.argsort(owner, kind="stable")
            hashes = np.concatenate([hashes[shared], _long(table["known_hash"])])
            owner, hashes = owner[order], hashes[order]
            yield _packed(["part", "owner", "count", "hash"], [(part, *_runs(owner[at]), _short(hashes[at])) for part, at in _by_bucket(owner % parts)])

    names = ["bucket", "owner", "count", "hash", "known", "known_count", "known_hash"]
    sent = docs.select("node", "text").mapInArrow(send, ", ".join([f"{names[0]} bigint", *[f"{n} binary" for n in names[1:]]]))
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "part bigint, owner binary, count binary, hash binary")


def repeated_spans(docs: DataFrame, size: int, parts: int) -> DataFrame:
    """Byte ranges whose strings an earlier document has: ``part``, ``owner``, ``begins`` and ``ends``. They may overlap.

    A row has ranges of many documents of a part, sorted by id. ``docs`` is dealt into ``parts`` by the column ``part``,
    and ``size`` is the number of bytes of all texts.

    In a block, stretches with the same bytes are reduced to those of the earliest document; the later
    ones are repeats already. What is left meets in the buckets, where the suffixes are sorted.
    """
    buckets = size // SUFFIX_BYTES + 1
    shared = shared_hashes(docs, size // HASH_BYTES + 1, parts)

    def send(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = np.repeat(_unpacked(shared["owner"], np.uint64), _unpacked(shared["count"], np.int64))
        wanted = np.unique(mix(_long(shared["hash"]) + known * _SALT))
        out = [_packed(names, [])]
        for batch, block in blocks(iter(texts.to_batches())):
            nodes = batch.column("node").to_numpy()
            hashes, document, begin, count = stretches(block)
            sent = hashes & np.uint64(256**HASH_WIDTH - 1)
            chosen = np.isin(mix(sent + nodes[document].astype(np.uint64) * _SALT), wanted)
            out.append(_packed(names, sendable(block, nodes, hashes[chosen], document[chosen], begin[chosen], count[chosen])))
        return pa.Table.from_batches(out)

    def sendable(block, nodes, hashes, document, begin, count) -> list[tuple]:
        owner, length = nodes[document], count + LENGTH - 1
        content = range_hashes(block.data, begin, begin + length)
        order = np.lexsort((owner, content))
        group = np.flatnonzero(np.r_[True, np.diff(content[order]) != 0][: len(order)])
        earliest = np.empty(len(order), np.int64)
        earliest[order] = np.repeat(owner[order[group]], np.diff(np.r_[group, len(order)]))
        later = owner > earliest
        place = begin - block.starts[document] + _checks(block)[document]
        none = np.zeros(0, np.int64)
        out = []
        for b, at in _by_bucket((mix(hashes[~later]) % np.uint64(buckets)).astype(np.int64)):
            at = np.flatnonzero(~later)[at]
            taken = np.repeat(begin[at] - np.r_[0, np.cumsum(length[at])[:-1]], length[at]) + np.arange(length[at].sum())
            out.append((b, owner[at], place[at], count[at], block.data[taken], none, none, none))
        even = (mix(owner[later].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        for b, at in _by_bucket(even):
            at = np.flatnonzero(later)[at]
            out.append((b, none, none, none, none, owner[at], place[at], count[at]))
        return out

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in each_group(batches, "bucket"):
            owner, place, count, later, later_place, later_count = (_unpacked(table[c], np.int64) for c in names[1:4] + names[5:])
            data = _unpacked(table["data"], np.uint8)
            within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            length = count + LENGTH - 1
            starts = np.repeat(np.cumsum(length) - length, count) + within
            owner, place = np.repeat(owner, count), np.repeat(place, count) + within
            order, new = order_suffixes(data, starts, LENGTH)
            if len(order):
                group = np.flatnonzero(new)
                earliest = np.repeat(np.minimum.reduceat(owner[order], group), np.diff(np.r_[group, len(order)]))
                repeat = np.sort(order[owner[order] > earliest])
                owner, place = owner[repeat], place[repeat]
            # Neighbouring positions of a document become one range.
            first = np.flatnonzero(np.r_[True, (np.diff(owner) != 0) | (np.diff(place) != 1)][: len(owner)])
            last = np.r_[first[1:], len(owner)][: len(first)] - 1
            owner = np.concatenate([owner[first], later])
            begins = np.concatenate([place[first], later_place])
            ends = np.concatenate([place[last], later_place + later_count - 1]) + LENGTH
            yield _packed(["part", "owner", "begins", "ends"], [(part, owner[at], begins[at], ends[at]) for part, at in _by_bucket(owner % parts)])

    names = ["bucket", "owner", "place", "count", "data", "later_owner", "later_place", "later_count"]
    schema = ", ".join([f"{names[0]} bigint", *[f"{n} binary" for n in names[1:]]])
    sent = docs.groupBy("part").cogroup(shared.groupBy("part")).applyInArrow(send, schema)
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(sort, "part bigint, owner binary, begins binary, ends binary")


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Cut from every text what an earlier document has: ``doc_id``, ``n_bytes``, ``begins``, ``ends`` and ``kept``.

    A byte goes if it lies in a string of ``LENGTH`` UTF-8 bytes that also starts in a document with a smaller id. All texts are
    compared as given, not as left after other removals, and no string crosses from one document to the next.
    ``begins`` and ``ends`` are the removed runs in bytes, and ``kept`` the bytes that remain, which may part a character.

    A null or empty text stays empty. Rows without an id come after all others, in the order of a hash of their texts.
    Rows that share an id, repeated rows among them, don't remove anything from one another. An empty table gives no rows.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("node", node_id(F.col("doc_id"), F.col("text")))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Texts are dealt into parts once; both steps that need them and something found elsewhere use these.
    # Their number is a prime, so that ids with a common factor spread over all of them.
    parts = _next_prime(total // SUFFIX_BYTES + 1)
    rows = rows.withColumn("part", F.pmod("node", F.lit(parts)))

    def cut(texts: pa.Table, spans: pa.Table) -> pa.Table:
        owner, begin, end = (_unpacked(spans[c], np.int64) for c in ("owner", "begins", "ends"))
        order = np.argsort(owner, kind="stable")
        owner, begin, end = owner[order], begin[order], end[order]
        return pa.Table.from_batches([cut_block(*x, owner, begin, end) for x in blocks(iter(texts.to_batches()))], texts_cut)

    def cut_block(batch: pa.RecordBatch, block: Block, owner: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
        nodes = batch.column("node").to_numpy()
        low, high = np.searchsorted(owner, nodes), np.searchsorted(owner, nodes, "right")
        size = high - low
        at = np.repeat(low - (np.cumsum(size) - size), size) + np.arange(size.sum())
        start, length, check = (np.repeat(x, size) for x in (block.starts, block.ends - block.starts, _checks(block)))
        own = begin[at] >> PLACE_BITS << PLACE_BITS == check
        at, start, length, check = at[own], start[own], length[own], check[own]
        cover = np.zeros(len(block.data) + 1, np.int64)
        np.add.at(cover, start + np.minimum(begin[at] - check, length), 1)
        np.add.at(cover, start + np.minimum(end[at] - check, length), -1)
        removed = np.cumsum(cover)[:-1] > 0
        edge = np.diff(np.r_[0, removed.astype(np.int8), 0])
        begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        first = np.r_[np.searchsorted(begins, block.starts), len(begins)]
        offsets = pa.array(first.astype(np.int32))
        document = block.document(begins)
        return pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(block.ends - block.starts),
                pa.ListArray.from_arrays(offsets, pa.array(begins - block.starts[document])),
                pa.ListArray.from_arrays(offsets, pa.array(ends - block.starts[document])),
                pa.array([block.data[s:e][~removed[s:e]].tobytes() for s, e in zip(block.starts, block.ends)], pa.binary()),
            ],
            schema=texts_cut,
        )

    numbers = pa.list_(pa.int64())
    texts_cut = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("begins", numbers), ("ends", numbers), ("kept", pa.binary())])
    spans = repeated_spans(rows, total, parts)
    schema = "doc_id bigint, n_bytes bigint, begins array<bigint>, ends array<bigint>, kept binary"
    return rows.groupBy("part").cogroup(spans.groupBy("part")).applyInArrow(cut, schema)

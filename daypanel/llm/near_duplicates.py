"""Link documents whose word shingles overlap, with a forest of MinHash prefix tries.

A tree of the forest is a trie of the documents by a few MinHash values, kept as a sorted list. Documents first meet those that share
their whole path. Then the path is shortened step by step, and only documents that nothing connects yet are
compared, until similar pairs meet in some tree with the target recall. Short sketches stand for the texts here. What
they connect is then compared in full, so that every reported link is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daypanel.llm.common import row_key, stored
from daypanel.llm.components import connected_components, local_components
from daypanel.llm.tokens import WORD_BYTES, Block, blocks, lowered, mix, range_hashes, run_hashes, whole_groups, word_bounds

SHINGLE_WORDS = 5
#: Trees of the forest, and the MinHash values by which each orders the documents.
TREES, DEPTH = 20, 6
#: MinHash values of which a sketch holds a byte each.
SKETCH = 60
#: Rows of a group that are compared with one another at once.
MOST_TOGETHER = 1000
#: In a trie, all rows of up to this many under one prefix are compared.
FEW_TOGETHER = 64
#: Rows under one prefix that a task compares. More of them are cut into parts, and each two parts meet in a task of their own.
MOST_UNDER_PREFIX = 20_000
#: Sketch values that are compared at once.
COMPARED = 1 << 25
#: At most so many texts can have more than their reciprocal of all rows as copies; these are dealt into as many slices.
HOT_TEXTS, SLICES = 1000, 64
#: Bytes of text in a part of a large group.
PART_BYTES = 8 << 20

_FACTORS = np.random.default_rng(7).integers(1, 2**31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def prefix_length(similarity: float, recall: float) -> int:
    """How far paths are shortened: to the longest prefix by which pairs of this similarity meet in some tree with the given probability."""
    for length in range(DEPTH, 1, -1):
        if 1 - (1 - similarity**length) ** TREES >= recall:
            return length
    return 1


def least_agreement(similarity: float, recall: float) -> int:
    """In how many values of the sketch pairs of this similarity agree at least, with the given probability."""
    below = 0.0
    for agree in range(SKETCH + 1):
        below += math.comb(SKETCH, agree) * similarity**agree * (1 - similarity) ** (SKETCH - agree)
        if below > 1 - recall:
            return agree
    return SKETCH


def shingles(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all shingles, the texts that they are from, and a hash of each text's words.

    A text with fewer words than a shingle has all of them as its only one; a text without words has none.
    """
    data = lowered(block.data)
    starts, ends = word_bounds(data, WORD_BYTES)
    words, document = range_hashes(data, starts, ends), block.document(starts)
    runs = run_hashes(words, SHINGLE_WORDS)
    inside = document[: len(runs)] == document[SHINGLE_WORDS - 1 :][: len(runs)]
    found, owner = runs[inside], document[: len(runs)][inside]
    counts = np.bincount(document, minlength=len(block))
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - first[document]
    content = np.zeros(len(block), np.uint64)
    np.add.at(content, document, mix(words + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        found, owner = np.concatenate([found, content[short]]), np.concatenate([owner, short])
        order = np.argsort(owner, kind="stable")
        found, owner = found[order], owner[order]
    return found, owner, content


def signatures(docs: DataFrame) -> DataFrame:
    """Every row with ``n_bytes``, ``content`` (a hash of its words) and ``signature`` (MinHash values) instead of its text; the last two are null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            found, owner, content = shingles(block)
            texts, first = np.unique(owner, return_index=True)
            values = np.empty((len(texts), len(_FACTORS)), np.uint32)
            low = (found >> np.uint64(32)).astype(np.uint32)
            for i, factor in enumerate(_FACTORS if len(texts) else []):
                values[:, i] = np.minimum.reduceat((low ^ factor) * factor, first)
            signature: list[bytes | None] = [None] * len(block)
            for text, value in zip(texts, values):
                signature[text] = value.tobytes()
            wordless = np.ones(len(block), bool)
            wordless[texts] = False
            kept = [batch.column(c) for c in ("doc_id", "node", "key", "n_bytes")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(content.view(np.int64), mask=wordless), pa.array(signature, pa.binary())], names=names)

    names = ["doc_id", "node", "key", "n_bytes", "content", "signature"]
    rows = docs.select("doc_id", "node", "key", F.octet_length("text").cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(sign, "doc_id bigint, node bigint, key bigint, n_bytes bigint, content bigint, signature binary")


def _alike(a: np.ndarray, b: np.ndarray, least: int) -> np.ndarray:
    return (a == b).sum(-1, dtype=np.uint8) >= least


def _connect_many(sketches: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all similar ones, for rows in the order of their paths.

    Neighbours share the longest paths, so comparing each row with the next few mostly connects what belongs together. All rows outside the
    largest set found this way are then compared with every row.
    """
    n = len(sketches)
    near = [(i, i + shift) for shift in range(1, 9) for i in [np.flatnonzero(_alike(sketches[:-shift], sketches[shift:], least))]]
    a, b = (np.concatenate(x) for x in zip(*near))
    sets = local_components(n, a, b)
    others = np.flatnonzero(sets != np.bincount(sets).argmax())
    found = [(a, b)]
    step = max(1, COMPARED // (n * SKETCH))
    for low in range(0, len(others), step):
        rows = others[low : low + step]
        row, column = np.nonzero(_alike(sketches[rows, None], sketches, least))
        # One row of each set is enough to connect to it.
        _, once = np.unique(row * n + sets[column], return_index=True)
        found.append((rows[row[once]], column[once]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _similar_rows(keys: np.ndarray, sketches: np.ndarray, least: int) -> np.ndarray:
    """For each row, the first row of the same key that similar sketches connect it to. Rows are sorted by key and path."""
    a, b = [], []
    begins = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[begins, len(keys)])
    at, shift = np.flatnonzero(np.repeat(sizes <= FEW_TOGETHER, sizes)), 1
    while len(at):
        at = at[at + shift < len(keys)]
        at = at[keys[at] == keys[at + shift]]
        like = at[_alike(sketches[at], sketches[at + shift], least)]
        a.append(like)
        b.append(like + shift)
        shift += 1
    for begin, size in zip(begins[sizes > FEW_TOGETHER], sizes[sizes > FEW_TOGETHER]):
        x, y = _connect_many(sketches[begin : begin + size], least)
        a.append(x + begin)
        b.append(y + begin)
    return local_components(len(keys), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(keys))


def candidate_links(signed: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``a`` and ``b``: pairs of keys that connect all documents which share a prefix in some tree and have similar sketches."""
    # Trees and sketch may each miss half of what the recall allows.
    length, least = prefix_length(similarity, (1 + recall) / 2), least_agreement(similarity, (1 + recall) / 2)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, TREES, DEPTH)
            sketch = np.ascontiguousarray(values.reshape(len(values), -1)[:, :: TREES * DEPTH // SKETCH]).astype(np.uint8)
            sketch = pa.array([s.tobytes() for s in sketch], pa.binary())
            for tree in range(TREES):
                prefix = run_hashes(values[:, tree, :length].astype(np.uint64).ravel(), length)[::length] + np.uint64(tree)
                # Of the rest of the path, a byte of each value is enough to sort by.
                rest = pa.array([v.tobytes() for v in values[:, tree, length:].astype(np.uint8)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(mix(prefix).view(np.int64)), rest, batch.column("key"), sketch], names=["prefix", "path", "key", "sketch"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "prefix"):
            prefixes, keys = table["prefix"].to_numpy(), table["key"].to_numpy()
            sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(-1, SKETCH)
            like = _similar_rows(prefixes, sketches, least)
            linked = np.flatnonzero(keys != keys[like])
            yield pa.RecordBatch.from_pydict({"a": keys[linked], "b": keys[like[linked]]})

    planted = signed.select("key", "signature").mapInArrow(plant, "prefix bigint, path binary, key bigint, sketch binary")
    crowded = planted.groupBy("prefix").count().where(F.col("count") > MOST_UNDER_PREFIX)
    crowded = stored(crowded.select(F.col("prefix").alias("crowded"), F.ceil(F.col("count") * 2 / MOST_UNDER_PREFIX).alias("parts")), "crowded-prefixes")
    if not crowded.isEmpty():
        part = F.pmod(F.xxhash64("key"), "parts")
        pair = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda other: F.xxhash64("prefix", F.least(part, other), F.greatest(part, other))))
        split = planted.join(crowded, F.col("prefix") == F.col("crowded")).select(pair.alias("prefix"), "path", "key", "sketch")
        planted = planted.join(crowded, F.col("prefix") == F.col("crowded"), "left_anti").union(split)
    return planted.repartition("prefix").sortWithinPartitions("prefix", "path").mapInArrow(meet, "a bigint, b bigint").distinct()


def _overlaps(found: np.ndarray, owner: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each two of ``n`` texts share, and how many each has."""
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.r_[True, (np.diff(found) != 0) | (np.diff(owner) != 0)][: len(found)]
    found, owner = found[new], owner[new]
    sizes = np.bincount(owner, minlength=n)
    _, column, held = np.unique(found, return_inverse=True, return_counts=True)
    shared = held[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    both, width = np.zeros((n, n), np.float32), 4096
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        table = np.zeros((n, width), np.float32)
        table[owner[part], column[part] - low] = 1
        both += table @ table.T
    return both, sizes


def verified_links(docs: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """``key``, ``n_links`` and ``like``: how many similar documents each has in a part of its group, and one it is connected to.

    ``groups`` has the ``key``, ``n_bytes`` and ``component`` of each document. A group is cut into parts by its size, and each two
    parts meet in a task of their own. So no task holds more than two parts, and links are counted where they are found instead of
    being written out.
    """
    sizes = groups.groupBy("component").agg(F.greatest(F.ceil(F.sum("n_bytes") / PART_BYTES), F.ceil(F.count("*") / MOST_TOGETHER)).alias("parts"))
    large = sizes.where("parts > 1").withColumnRenamed("component", "large")
    members = groups.join(large, F.col("component") == F.col("large"), "left").select(
        F.col("key").alias("member"), "component", F.coalesce("parts", F.lit(1).cast("long")).alias("parts")
    )
    part, others = F.pmod(F.xxhash64("key"), "parts"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    # The members grow with the documents, so they are never sent to every task.
    dealt = (
        docs.join(members.hint("merge"), F.col("key") == F.col("member"))
        .select("key", "text", "component", part.alias("part"), F.explode(others).alias("other"))
        .select("key", "text", "part", F.xxhash64("component", F.least("part", "other"), F.greatest("part", "other")).alias("pair"), (F.col("part") == F.col("other")).alias("own"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "pair"):
            pairs = table["pair"].to_numpy()
            nodes, parts, own = table["key"].to_numpy(), table["part"].to_numpy(), table["own"].to_numpy()
            texts = table["text"].cast(pa.binary()).to_pylist()
            bounds = np.r_[np.flatnonzero(np.r_[True, np.diff(pairs) != 0]), len(pairs)]
            counts, like = np.zeros(len(pairs), np.int64), nodes.copy()
            for low, high in zip(bounds[:-1], bounds[1:]):
                found, owner, _ = shingles(Block(texts[low:high]))
                # A repeated row has its key again and counts once.
                once = np.zeros(high - low, bool)
                once[np.unique(nodes[low:high], return_index=True)[1]] = True
                both, sizes = _overlaps(found, owner, high - low)
                linked = both >= similarity * (sizes[:, None] + sizes - both) - 1e-6
                linked &= nodes[low:high, None] != nodes[low:high]
                # Documents of one part are compared where the part meets itself.
                linked &= own[low:high, None] | (parts[low:high, None] != parts[low:high])
                linked &= once & once[:, None]
                counts[low:high] = linked.sum(1)
                like[low:high] = nodes[low:high][local_components(high - low, *np.nonzero(linked))]
            yield pa.RecordBatch.from_pydict({"key": nodes, "n_links": counts, "like": like})

    return dealt.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "key bigint, n_links bigint, like bigint")


def node_id(doc_id: Column, text: Column) -> Column:
    """The document's id; a row without one gets a number from its text, above all usual ids."""
    return F.coalesce(doc_id, F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(2**62))


def near_duplicates(docs: DataFrame, similarity: float = 0.8, recall: float = 0.9999) -> DataFrame:
    """Classes of similar documents: ``doc_id``, ``class_id``, ``n_links``, ``n_copies``, ``key`` and ``class_key``, a row for each of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of five-word shingles is at least
    ``similarity``; links connect them to a class, which has the smallest id in it. ``n_links`` counts the other
    texts that a document is linked to, and ``n_copies`` the rows that have the same words, itself included. ``key`` tells rows
    with different ids or texts apart, and ``class_key`` is that of the one which gives its class the id.

    Documents without words are linked to nothing. Rows without an id take part with a number made from their text. Rows that
    share an id but not the text are documents of their own. Repeated rows are copies of one another. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), node_id(F.col("doc_id"), text).alias("node"), row_key(F.col("doc_id"), text).alias("key"))
    signed = stored(signatures(rows), "signatures")
    # Copies have the same signature; the one with the smallest id stands for all.
    copies = signed.where("content IS NOT NULL").groupBy("content").agg(
        F.min(F.struct("node", "key")).alias("first"), F.any_value("signature").alias("signature"), F.max("n_bytes").alias("n_bytes"), F.count("*").alias("n_copies")
    )
    copies = stored(copies.select("content", "first.*", "signature", "n_bytes", "n_copies"), "copies")
    groups = connected_components(candidate_links(copies, similarity, recall)).withColumnRenamed("node", "grouped")
    groups = stored(groups.join(copies.select("key", "n_bytes"), F.col("grouped") == F.col("key")).select("key", "n_bytes", "component"), "groups")
    links = stored(verified_links(rows, groups, similarity), "links")
    counted = links.groupBy(F.col("key").alias("linked")).agg(F.sum("n_links").alias("n_links"))
    members = connected_components(links.select(F.col("key").alias("a"), F.col("like").alias("b"))).withColumnRenamed("node", "linked")
    members = members.join(copies.select("node", "key"), F.col("linked") == F.col("key"))
    classes = members.groupBy("component").agg(F.min(F.struct("node", "key")).alias("class"))
    known = members.join(classes, "component").select(F.col("key").alias("member"), "class")
    result = (
        copies.join(known, F.col("key") == F.col("member"), "left")
        .join(counted, F.col("key") == F.col("linked"), "left")
        .select(F.col("content").alias("known_content"), F.coalesce("class", F.struct("node", "key")).alias("class"), "n_links", "n_copies")
    )
    # A text with very many copies has its result in several slices. There are few such texts, whatever the size of the table.
    most = signed.count() // HOT_TEXTS
    hot = F.broadcast(copies.where(F.col("n_copies") > most).select(F.col("content").alias("hot")))
    dealt = signed.join(hot, F.col("content") == F.col("hot"), "left").withColumn("slice", F.when(F.col("hot").isNotNull(), F.pmod(F.monotonically_increasing_id(), F.lit(SLICES))).otherwise(0))
    slices = F.when(F.col("n_copies") > most, F.sequence(F.lit(0), F.lit(SLICES - 1))).otherwise(F.array(F.lit(0)))
    result = result.withColumn("known_slice", F.explode(slices))
    return dealt.join(result, (F.col("content") == F.col("known_content")) & (F.col("slice") == F.col("known_slice")), "left").select(
        "doc_id",
        F.coalesce("class.node", "node").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
        "key",
        F.coalesce("class.key", "key").alias("class_key"),
    )

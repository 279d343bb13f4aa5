"""Find phrases whose words stand together far more often than their parts would by chance.

Most phrases of a corpus are rare, and counting them all would move more data than the corpus has. The first pass only finds out
which ones may be frequent. Hashes of all phrases are dealt into parts, and each part keeps a Misra-Gries
summary: a limited number of counters, all reduced together whenever there are too many. With more counters than the part's
phrases divided by the threshold, every frequent phrase keeps a positive counter. The second pass counts these exactly,
by their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daypanel.llm.common import stored
from daypanel.llm.tokens import Block, blocks, lowered, mix, range_hashes, run_hashes, word_bounds

#: Bytes of text whose phrases share a part.
PART_BYTES = 64 << 20
#: Most bits of the filter that the second pass gets, for any corpus. Phrases that pass it wrongly are counted, too, and then dropped.
FILTER_BITS = 1 << 29
#: Into how many slices the phrases of a group are cut where they meet its total.
SLICES = 256

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*map(ord, ".,;:!?"), *range(0x0A, 0x0E)]] = True
_WORD_BYTES = ~_BREAKS
_WORD_BYTES[[0x20, 0x09]] = False


class _Phrases:
    """The phrases of a block: for each number of words their hashes and first words. Hashes tell groups apart."""

    def __init__(self, block: Block, groups: np.ndarray):
        self.data = lowered(block.data)
        self.begin, self.end = word_bounds(self.data, _WORD_BYTES)
        self.group = groups[block.document(self.begin)]
        self._piece = np.cumsum(_BREAKS[self.data])[self.begin]
        self._words = range_hashes(self.data, self.begin, self.end)

    def of(self, size: int, salts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = run_hashes(self._words, size)
        first = np.flatnonzero(self._piece[: len(runs)] == self._piece[size - 1 :][: len(runs)])
        return mix(runs[first] ^ salts[self.group[first]]), first


def _grouped(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The groups of a batch, each row's number among them, and a hash of each."""
    coded = batch.column("group").dictionary_encode()
    names = coded.dictionary.to_pylist()
    block = Block([n.encode() for n in names])
    return names, coded.indices.to_numpy(), range_hashes(block.data, block.starts, block.ends)


def _part_and_key(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Each hash with its upper half replaced by its part; the lower half is the key that is sent there."""
    return ((hashes >> np.uint64(32)) % np.uint64(parts) << np.uint64(32)) | (hashes & np.uint64(0xFFFFFFFF))


class Summary:
    """A Misra-Gries summary: at most ``capacity`` counters stay after a reduction, and ``lost`` is the most that any count is short."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._waiting.append((keys, counts))
        self._size += len(keys)
        if self._size > 4 * self.capacity:
            self.reduce()

    def reduce(self) -> None:
        keys = np.concatenate([self.keys, *[k for k, _ in self._waiting]])
        counts = np.concatenate([self.counts, *[c for _, c in self._waiting]])
        self._waiting, self._size = [], 0
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.r_[True, np.diff(keys) != 0][: len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(first) > self.capacity:
            # Taking the next count from this many counters and more takes away as many phrases each time.
            spare = int(np.partition(self.counts, -self.capacity - 1)[-self.capacity - 1])
            self.lost += spare
            left = self.counts > spare
            self.keys, self.counts = self.keys[left], self.counts[left] - spare

    def possible(self, least: int) -> np.ndarray:
        """Keys that may have been added ``least`` times."""
        self.reduce()
        return self.keys[self.counts + self.lost >= least]


def possible_phrases(texts: DataFrame, least: int, longest: int, parts: int) -> DataFrame:
    """``part`` and ``keys``: the hashes of all phrases that may occur ``least`` times, with few others."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            _, groups, salts = _grouped(batch)
            phrases = _Phrases(block, groups)
            both = np.concatenate([_part_and_key(phrases.of(size, salts)[0], parts) for size in range(1, longest + 1)])
            both.sort()
            first = np.flatnonzero(np.r_[True, both[1:] != both[:-1]][: len(both)])
            count = np.diff(first, append=len(both)).astype(np.uint32)
            both = both[first]
            part, key = (both >> np.uint64(32)).astype(np.int64), both.astype(np.uint32)
            begins = np.flatnonzero(np.r_[True, part[1:] != part[:-1]][: len(part)])
            rows = []
            for low, high in zip(begins, np.r_[begins[1:], len(part)]):
                keys, counts = key[low:high], count[low:high]
                more = counts > 1
                rows.append((int(part[low]), int(counts.sum()), keys[~more].tobytes(), keys[more].tobytes(), counts[more].tobytes()))
            # A part first gets the number of phrases that are to come, which sets its capacity.
            masses = [(p, mass, None, None, None) for p, mass, *_ in rows]
            columns = list(zip(*masses, *[(p, None, *keys) for p, _, *keys in rows])) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, sent.types)], schema=sent)

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, mass, summary = None, 0, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if summary:
                        yield survivors(part, summary)
                    part, mass, summary = row["part"], 0, None
                if row["mass"] is not None:
                    mass += row["mass"]
                    continue
                summary = summary or Summary(mass // least + 1)
                once, more = np.frombuffer(row["once"], np.uint32), np.frombuffer(row["more"], np.uint32)
                summary.add(np.concatenate([once, more]), np.concatenate([np.ones(len(once), np.int64), np.frombuffer(row["counts"], np.uint32)]))
        if summary:
            yield survivors(part, summary)

    def survivors(part: int, summary: Summary) -> pa.RecordBatch:
        keys = summary.possible(least)
        return pa.RecordBatch.from_pydict({"part": [part], "n": [len(keys)], "keys": pa.array([keys.tobytes()], pa.binary())})

    sent = pa.schema([("part", pa.int64()), ("mass", pa.int64()), ("once", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())])
    dealt = texts.mapInArrow(send, "part bigint, mass bigint, once binary, more binary, counts binary")
    dealt = dealt.repartition("part").sortWithinPartitions("part", F.col("mass").isNull())
    return dealt.mapInArrow(summarise, "part bigint, n bigint, keys binary")


def phrase_filter(possible: DataFrame, parts: int) -> np.ndarray:
    """A row of bits for each part, in which those of its possible phrases are set. All rows have ``FILTER_BITS`` or less."""
    most = possible.agg(F.max("n")).first()[0] or 0
    width = max(8, min(1 << int(16 * most).bit_length(), FILTER_BITS // parts // 8 * 8))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                bits = np.zeros(width, np.uint8)
                bits[_bit(np.frombuffer(row["keys"], np.uint32), width)] = 1
                yield pa.RecordBatch.from_pydict({"part": [row["part"]], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    out = np.zeros((parts, width // 8), np.uint8)
    for row in possible.mapInArrow(set_bits, "part bigint, bits binary").toLocalIterator():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out


def _bit(key: np.ndarray, width: int) -> np.ndarray:
    return (mix(key.astype(np.uint64) + np.uint64(1)) % np.uint64(width)).astype(np.int64)


def phrase_counts(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """How often each phrase that occurs ``least`` times or more does: ``group``, ``size`` (words), ``phrase`` and ``count``.

    A row of size 0 has the number of all words of its group.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(total // PART_BYTES + 1, 4 * texts.sparkSession.sparkContext.defaultParallelism)
    possible = stored(possible_phrases(texts, least, longest, parts), "phrases")
    bits = texts.sparkSession.sparkContext.broadcast(phrase_filter(possible, parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in blocks(batches):
            names, groups, salts = _grouped(batch)
            phrases = _Phrases(block, groups)
            words = np.bincount(phrases.group, minlength=len(names))
            yield rows(names, np.arange(len(names)), 0, [b""] * len(names), words)
            for size in range(1, longest + 1):
                hashes, first = phrases.of(size, salts)
                both = _part_and_key(hashes, parts)
                part, bit = (both >> np.uint64(32)).astype(np.int64), _bit(both.astype(np.uint32), bits.value.shape[1] * 8)
                passed = (bits.value[part, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
                _, at, counts = np.unique(hashes[passed], return_index=True, return_counts=True)
                at = first[passed][at]
                text = phrases.data.tobytes()
                found = [b" ".join(text[b:e].split()) for b, e in zip(phrases.begin[at].tolist(), phrases.end[at + size - 1].tolist())]
                yield rows(names, phrases.group[at], size, found, counts)

    def rows(names: list[str], group: np.ndarray, size: int, found: list[bytes], counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()).take(pa.array(group)), pa.array(np.full(len(found), size, np.int32)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(counts.astype(np.int64))],
            names=["group", "size", "phrase", "count"],
        )

    counted = texts.mapInArrow(count, "group string, size int, phrase string, count bigint")
    return counted.groupBy("group", "size", "phrase").agg(F.sum("count").alias("count")).where((F.col("size") == 0) | (F.col("count") >= least))


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, group: Column, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each group by how much more often their words stand together than their parts would by chance.

    Texts are cut into pieces at ``. , ; : ! ?`` and line breaks, and pieces into words at spaces and tabs; A-Z are lower-cased. A
    phrase has 2 to ``longest`` words of one piece and occurs ``least`` times or more, overlapping places included (``a``). Cut in two, its
    parts occur ``l`` and ``r`` times, and ``n`` words in all give the score ``1000 * a * n / (l * r)``, rounded down. The
    cut with the lowest score counts, the earliest of several. Phrases that always stand inside the same longer one are left out.

    Returns ``group``, ``rank`` (by score, then ``a``, then the phrase), ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    Rows with a null group form the group ``und``. Null and empty texts have no words, repeated rows count each time, and an
    empty table gives no rows. Other columns are ignored.
    """
    texts = docs.select(F.coalesce(group, F.lit("und")).alias("group"), "text")
    counts = stored(phrase_counts(texts, least, longest), "phrase-counts")
    words = F.split("phrase", " ")
    phrases = counts.where("size >= 2").select("group", "phrase", words.alias("words"), "size", F.col("count").alias("a"))
    known = counts.where("size >= 1").select(F.col("group").alias("known_group"), F.col("phrase").alias("part"), F.col("count").alias("known"))

    def look_up(rows: DataFrame, part: str, name: str) -> DataFrame:
        found = rows.join(known, (F.col("group") == F.col("known_group")) & (F.col(part) == F.col("part")))
        return found.drop("known_group", "part").withColumnRenamed("known", name)

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumns({"left": _joined(F.col("words"), F.lit(1), F.col("k")), "right": _joined(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k"))})
    # Most phrases can be of one group, so each group's total is repeated for a number of slices.
    totals = counts.where("size = 0").select(F.col("group").alias("all_group"), F.col("count").alias("n"), F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("slice"))
    in_slice = (F.col("group") == F.col("all_group")) & (F.pmod(F.hash("phrase"), F.lit(SLICES)) == F.col("slice"))
    cuts = look_up(look_up(cuts, "left", "l"), "right", "r").join(totals, in_slice)
    # Products can pass 64 bits; decimals without a fraction hold them exactly.
    score = F.expr("(cast(1000 as decimal(4,0)) * cast(a as decimal(17,0)) * cast(n as decimal(17,0))) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cuts.withColumn("score", score).groupBy("group", "phrase").agg(F.min(F.struct("score", "k", "l", "r", "a", "n")).alias("cut"))
    # A phrase is never rarer than one that holds it, so only equal counts leave it out.
    inner = phrases.where("size >= 3").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.select(F.col("group").alias("held_group"), _joined(F.col("words"), F.col("start"), F.col("length")).alias("held"), F.col("a").alias("longer"))
    held = inner.groupBy("held_group", "held").agg(F.max("longer").alias("longer"))
    apart = scored.join(held, (F.col("group") == F.col("held_group")) & (F.col("phrase") == F.col("held")) & (F.col("longer") >= F.col("cut.a")), "left_anti")
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("group", "rank", "phrase", *[F.col(f"cut.{c}").alias(c) for c in ("a", "l", "r", "n", "score")])

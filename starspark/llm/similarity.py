"""Near-duplicate documents: an exact join on the Jaccard similarity of word-shingle sets, with PartEnum signatures.

The shingle domain is divided into parts. Two similar sets differ in few shingles, hence in few parts, and agree on the
others; each part's content is a signature, and a set needs only as many signatures as parts that may differ, and one
more. The rarest are taken, so that passages which many documents share bring nobody together. Sets of like size
(a band) use the same number of parts. Documents that share a signature are compared by a small sketch, which rules
out most pairs without fault, and then by their whole sets.

Groups of near copies are linked first, each document with one other; after that only pairs between different groups
are compared, so large groups need few comparisons and no link between groups is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.llm.components import connected_components
from starspark.llm.storage import stored
from starspark.session import table

SHINGLE_WORDS = 5
#: Least similarity in percent.
SIMILARITY = 75
#: A band reaches from a size to this many times that size.
BAND = 4
#: Parts for each shingle of the largest set of a band.
PARTS = 0.6
#: Shingles are counted by hash in this many counters; the counts only order the signatures.
COUNTERS = 1 << 15
#: Rounds in which every document is compared with one of another group, before all remaining pairs are.
ROUNDS = 3
#: Of the signatures that the same three or more nodes share, at most so many are kept; two nodes keep one.
KEPT_SIGNATURES = 8
#: Signatures of a node that tell whether a pair has met before; two nodes that share many share one of these.
FIRST_SIGNATURES = 32
#: Up to this many documents are fetched by a broadcast list of their ids (16 bytes each), more by a shuffle.
BROADCAST_ROWS = 1_000_000
#: Bytes of text that a task turns into shingles at once; its arrays take some 50 times as much memory.
SLICE_BYTES = 1 << 18
#: Longs of a sketch; each bit tells whether an odd number of shingles falls to it.
SKETCH = ("s0", "s1", "s2", "s3")

BLANKS = np.isin(np.arange(256), list(b"\t\n\x0b\x0c\r "))
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
WORD_FACTORS = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(SHINGLE_WORDS)]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class ShingleReader:
    """Turns texts into sorted arrays of distinct 64-bit shingles."""

    def __init__(self):
        self.size = 0

    def _grow(self, n: int) -> None:
        if n > self.size:
            self.size = max(n, 2 * SLICE_BYTES)
            self.up, self.down = powers(BASE, self.size), powers(pow(BASE, -1, 1 << 64), self.size)

    def words(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A hash for each word, by sums of its bytes' values times powers of a base; and where each word starts."""
        self._grow(len(data))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], BLANKS[data], [True])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * self.up[:len(data)])))
        return mixed((sums[ends] - sums[starts]) * self.down[starts]), starts

    def sets(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        start = 0
        while start < len(texts):
            end, size = start + 1, len(texts[start])
            while end < len(texts) and size + len(texts[end]) < SLICE_BYTES:
                size += len(texts[end])
                end += 1
            yield from self._slice(texts[start:end])
            start = end

    def _slice(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b"\n".join(texts).lower() + b"\n", np.uint8)
        words, starts = self.words(data)
        bounds = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
        n = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = mixed(sum((words[i:i + n] * f for i, f in enumerate(WORD_FACTORS)), np.zeros(n, np.uint64)))
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a:b - SHINGLE_WORDS + 1])
            else:  # a short text is one shingle, an empty one none
                few = sum((words[a + i:a + i + 1] * WORD_FACTORS[i] for i in range(b - a)), np.zeros(min(1, b - a),
                                                                                                     np.uint64))
                yield mixed(few + np.uint64(b - a))


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(20)).astype(np.int64) % COUNTERS


def set_key(shingles: np.ndarray) -> int | None:
    """Equal for equal sets; None for the empty one."""
    digest = hashlib.blake2b(shingles.tobytes(), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) if len(shingles) else None


def sketch(shingles: np.ndarray, bits: int = 64 * len(SKETCH)) -> np.ndarray:
    """Sketches of two sets differ in no more bits than the sets differ in shingles."""
    places = (shingles >> np.uint64(7)).astype(np.int64) & (bits - 1)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").view(np.int64)


def wide_sketch(shingles: np.ndarray) -> np.ndarray:
    """A sketch of one to two bits for each shingle, which tells large sets apart too."""
    return sketch(shingles, max(64, 1 << max(0, len(shingles) - 1).bit_length()))


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch["text"].cast(pa.binary()).to_pylist()]


def read_sets(docs: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """``doc_id, n_shingles, node`` and sketch of all documents, and the shingle counters. Equal sets are one node."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, counts = ShingleReader(), np.zeros(COUNTERS, np.int64)
        names = ["doc_id", "n_shingles", "node", "counter", *SKETCH, "wide"]
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, len(b), 1000)):
            sizes, keys, sketches, wide = [], [], [], []
            for shingles in reader.sets(texts_of(batch)):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                sketches.append(sketch(shingles))
                wide.append(wide_sketch(shingles))
                np.add.at(counts, counter(shingles), 1)
            columns = np.array(sketches, np.int64).reshape(-1, len(SKETCH)).T
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()),
                 pa.nulls(len(batch), pa.int64()), *map(pa.array, np.ascontiguousarray(columns)),
                 pa.array(wide, pa.list_(pa.int64()))], names)
        seen = np.flatnonzero(counts)
        none = pa.nulls(len(seen), pa.int64())
        yield pa.RecordBatch.from_arrays([none, pa.array(counts[seen]), none, pa.array(seen), *[none] * len(SKETCH),
                                          pa.nulls(len(seen), pa.list_(pa.int64()))], names)

    rows = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        read, ", ".join(f"{c} long" for c in ("doc_id", "n_shingles", "node", "counter", *SKETCH))
        + ", wide array<long>"), "shingle-sets")
    counts = np.zeros(COUNTERS, np.int64)
    for r in rows.where("counter is not null").groupBy("counter").agg(F.sum("n_shingles").alias("n")).collect():
        counts[r.counter] = r.n
    return rows.where("counter is null").drop("counter"), counts


def part_signatures(shingles: np.ndarray, parts: int | None, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signature of each part that is not empty, and how rare its rarest shingle is. None: each shingle is a part."""
    rarity = counts[counter(shingles)]
    if parts is None:
        return shingles, rarity
    part = (shingles >> np.uint64(33)).astype(np.int64) % parts
    order = np.argsort(part, kind="stable")
    first = np.flatnonzero(np.diff(part[order], prepend=-1))
    return (np.add.reduceat(mixed(shingles[order]), first), np.minimum.reduceat(rarity[order], first))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Signatures of which two sets share one at least if they are similar.

    A set uses the parts of its own band, and those of the next band if a similar set can be that large. If all its
    parts might differ from a similar set's, it also gives single shingles, as that set then does.
    """
    size, found = len(shingles), []
    largest = size * 100 // SIMILARITY
    band = int(np.searchsorted(BAND ** np.arange(1, 32, dtype=object), size, side="right")) if size else 0
    for level in range(band, band + 1 + (largest >= BAND ** (band + 1))):
        partner = min(largest, BAND ** (level + 1) - 1)
        differing = (size + partner) * (100 - SIMILARITY) // (100 + SIMILARITY)
        for kind, parts in ((0, int(PARTS * BAND ** (level + 1)) + 1), (1, None)):
            values, rarity = part_signatures(shingles, parts, counts)
            enough = len(values) > differing
            chosen = np.lexsort((values, rarity))[:differing + 1]
            found.append(mixed(values[chosen] + np.uint64(2 * level + kind + 1)))
            if enough:
                break
    return np.concatenate(found) if size else np.zeros(0, np.uint64)


def shared_signatures(docs: DataFrame, sets: DataFrame, counts: np.ndarray) -> DataFrame:
    """``signature, node``, with the node's size and sketch, for every signature that two different sets have.

    Near copies share many signatures. Those that the same nodes have tell nothing new, so few of them are kept.
    """
    counters = docs.sparkSession.sparkContext.broadcast(counts)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ShingleReader()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                signed, nodes = [np.zeros(0, np.uint64)], []
                for shingles in reader.sets(texts_of(batch.slice(start, 1000))):
                    if len(shingles):
                        signed.append(signatures(shingles, counters.value))
                        nodes.append(set_key(shingles))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(signed).view(np.int64)),
                     pa.array(np.repeat(np.array(nodes, np.int64), [len(s) for s in signed[1:]]))],
                    ["signature", "node"])

    group = Window.partitionBy("signature")
    shared = (docs.select("text").mapInArrow(sign, "signature long, node long")
              .withColumns({"_least": F.min("node").over(group), "_most": F.max("node").over(group)})
              .where("_least < _most").distinct()
              .withColumns({"_nodes": F.bit_xor(F.xxhash64("node")).over(group), "_n": F.count("*").over(group)})
              .select(F.xxhash64("_least", "_most", "_nodes", "_n", F.when(F.col("_n") > 2, F.pmod("signature", F.lit(
                  KEPT_SIGNATURES)))).alias("signature"), "node").distinct())
    nodes = sets.where("node is not null").groupBy("node").agg(
        F.first("n_shingles").alias("size"), *(F.first(c).alias(c) for c in SKETCH))
    return stored(shared.join(nodes, "node"), "signatures")


def sets_of(docs: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node, shingles`` of the given nodes, read from one document each."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = ShingleReader()
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                found = list(reader.sets(texts_of(part)))
                ends = np.cumsum([0, *map(len, found)])
                yield pa.RecordBatch.from_arrays(
                    [part["node"], pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                            pa.array(np.concatenate(found).view(np.int64)))],
                    ["node", "shingles"])

    wanted = stored(sets.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("doc_id")),
                    "wanted")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    return stored(docs.select("doc_id", "text").join(wanted, "doc_id").select("node", "text")
                  .mapInArrow(read, "node long, shingles array<long>"), "sets")


def similar(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= SIMILARITY * (F.size(a) + F.size(b) - common)


def verified(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a, b``) of nodes whose sets are similar. Whole sets are read only where wide sketches allow it."""
    wide = wide_sketches(sets)
    first, second = (wide.select(F.col("node").alias(c), F.col("n_shingles").alias(f"_n{c}"),
                                 F.col("wide").alias(f"_{c}")) for c in "ab")
    pairs = stored(pairs.join(first, "a").join(second, "b").where(
        few_differ(F.col("_a"), F.col("_b"), F.col("_na") + F.col("_nb"))).select("a", "b"), "pairs")
    shingles = sets_of(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("node")))
    first = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("_a"))
    second = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("_b"))
    return stored(pairs.join(first, "a").join(second, "b").where(similar(F.col("_a"), F.col("_b"))).select("a", "b"),
                  "similar")


def differing_bits(a: Column, b: Column) -> Column:
    """Of two wide sketches; the longer one, if any, is first folded to the length of the other."""
    def folded(x: Column, to: Column) -> Column:
        half = F.size(x) / 2
        return F.when(F.size(x) > F.size(to), F.zip_with(
            F.slice(x, F.lit(1), half.cast("int")), F.slice(x, half.cast("int") + 1, half.cast("int")),
            lambda p, q: p.bitwiseXOR(q))).otherwise(x)

    return F.aggregate(F.zip_with(folded(a, b), folded(b, a), lambda p, q: F.bit_count(p.bitwiseXOR(q))), F.lit(0),
                       lambda total, n: total + n)


def few_differ(a: Column, b: Column, sizes: Column) -> Column:
    """Whether wide sketches leave it open that two sets, of ``sizes`` shingles together, are similar."""
    return (100 + SIMILARITY) * differing_bits(a, b) <= (100 - SIMILARITY) * sizes


def sketch_bits(other: str) -> Column:
    return sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{other}{c}"))) for c in SKETCH), F.lit(0))


def may_be_similar(other: str) -> Column:
    """Whether size and sketch leave it open that the node is similar to that of the columns prefixed ``other``."""
    size, size_2 = F.col("size"), F.col(f"{other}size")
    return ((100 * F.least(size, size_2) >= SIMILARITY * F.greatest(size, size_2))
            & ((100 + SIMILARITY) * sketch_bits(other) <= (100 - SIMILARITY) * (size + size_2)))


def one_partner_each(grouped: DataFrame, turn: int) -> DataFrame:
    """For every node the node of another group with the nearest sketch, among one or two for each signature.

    Which nodes of a group stand for it changes with the signature and with ``turn``, so a node meets many of a large
    group and two large groups soon find a link between them.
    """
    ends = Window.partitionBy("signature")
    place = F.struct("component", F.xxhash64("node", "signature", F.lit(turn)).alias("turn"), "node", "size", *SKETCH)
    other = F.when(F.col("_low.component") != F.col("component"), F.col("_low")).otherwise(F.col("_high"))
    return (grouped.withColumns({"_low": F.min(place).over(ends), "_high": F.max(place).over(ends)})
            .withColumn("_other", other)
            .where((F.col("_other.component") != F.col("component")) & may_be_similar("_other."))
            .groupBy(F.col("node").alias("a"))
            .agg(F.min_by("_other.node", F.struct(sketch_bits("_other.").alias("bits"), "_other.node")).alias("b")))


def wide_sketches(sets: DataFrame) -> DataFrame:
    """``node, n_shingles, wide`` of every different set."""
    return sets.where("node is not null").select("node", "n_shingles", "wide").dropDuplicates(["node"])


def remaining_pairs(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs of nodes of different groups that share a signature and may be similar by their wide sketches."""
    return meetings(grouped, sets).distinct()


def meetings(grouped: DataFrame, sets: DataFrame) -> DataFrame:
    """The remaining pairs; some come out more than once.

    Small sketches cannot tell large sets apart, so with them alone nearly all large texts that share a passage are pairs.
    Nodes that share many signatures meet at the first of them, not at each. A pair repeats only if its first shared
    signature is beyond the ``FIRST_SIGNATURES`` smallest ones of a node; none is lost.
    """
    first = grouped.groupBy("node").agg(
        F.slice(F.array_sort(F.collect_set("signature")), 1, FIRST_SIGNATURES).alias("first"))
    nodes = grouped.join(wide_sketches(sets).select("node", "wide"), "node").join(first, "node")
    other = nodes.select(*(F.col(c).alias(f"_{c}") for c in nodes.columns))
    met = F.array_min(F.array_intersect("first", "_first")) < F.col("signature")
    return (nodes.join(other, (F.col("signature") == F.col("_signature"))
                       & (F.col("component") < F.col("_component")) & may_be_similar("_")
                       & few_differ(F.col("wide"), F.col("_wide"), F.col("size") + F.col("_size"))
                       & ~F.coalesce(met, F.lit(False)))
            .select(F.col("node").alias("a"), F.col("_node").alias("b")))


def with_components(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A text of fewer than five words is one shingle. NULL and empty texts, and texts of blanks, are linked with nothing.
    """
    sets, counts = read_sets(docs)
    shared = shared_signatures(docs, sets, counts)
    links, names = None, None
    for step in range(ROUNDS + 1):
        grouped = shared.withColumn("component", F.col("node")) if names is None else shared.join(
            names, "node", "left").withColumn("component", F.coalesce("component", "node"))
        pairs = remaining_pairs(grouped, sets) if step == ROUNDS else one_partner_each(grouped, step)
        found = verified(pairs, docs, sets)
        links = found if links is None else links.unionByName(found)
        names = connected_components(links)
    placed = sets.join(names, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest id. Others stay."""
    surplus = with_components(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of every document, by its smallest document id."""
    return with_components(table(spark, root, "documents"))

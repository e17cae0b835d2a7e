"""Repeated passages: bytes that a long string shared with an earlier document covers, found with merged BWTs.

Documents are packed into blocks, whose text stays in files; only what is known about it is shuffled. Every string of
``LENGTH`` bytes has an anchor, the least hash among the shorter grams in it, so equal strings have equal anchors.
Consecutive strings with one anchor are a piece of text. An anchor that occurs once can't hold a repeat, and where all
pieces of an anchor are equal, the earliest document with the piece has all its strings first. Only anchors with
different pieces are left; each different piece of those is sent once, and those of one anchor meet in one task.

A task sorts the suffixes of one shard of pieces at a time and keeps each shard's Burrows-Wheeler transform. The
transforms are then merged by refining their interleaving: every step sorts by two more leading bytes, by following the
transforms alone. After ``LENGTH`` bytes, suffixes of one interval of the merged order begin with the same string.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.llm.storage import file_system, new_folder, stored
from starspark.session import table

#: Bytes of a string that counts as repeated.
LENGTH = 50
#: Bytes of the grams whose least hash is a string's anchor.
GRAM = 24
#: Strings of one piece, at most.
PIECE = LENGTH - GRAM + 1
BLOCK_BYTES = 2 << 20
#: Bytes of pieces whose suffixes are sorted at once, and of those whose transforms are merged at once. Pieces of one
#: anchor are never divided, so a merge may be larger.
SHARD_BYTES = 1 << 18
MERGE_BYTES = 1 << 20
#: Stands for a NULL document id, which counts as smaller than all others.
NO_ID = -(1 << 63)

BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(30))


class Hasher:
    """Hashes of all substrings of given lengths, from sums of byte values times powers of a base."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            size = max(2 * len(data), 1 << 16)
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64)))
                                  for b in (np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], out=out[1:])
        return out

    def strings(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.down[starts])

    def grams(self, sums: np.ndarray, length: int) -> np.ndarray:
        n = max(0, len(sums) - length)
        return mixed((sums[length:] - sums[:n]) * self.down[:n])


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    n, reach = len(values) - width + 1, 1
    if n <= 0:
        return values[:0]
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[:n], values[width - reach:width - reach + n])


def pieces_of(hasher: Hasher, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each piece of a block: its start, the number of strings in it, its anchor and a hash of its bytes."""
    sums = hasher.sums(data)
    least = sliding_least(hasher.grams(sums, GRAM), PIECE)
    ends = np.cumsum(sizes)
    whole = np.ones(len(least) + 1, bool)
    whole[-1] = False
    for end in ends.tolist():  # strings may not cross documents
        whole[max(0, end - LENGTH + 1):end] = False
    fresh = np.append(True, least[1:] != least[:-1]) if len(least) else np.zeros(0, bool)
    fresh |= ~np.append(False, whole[:-1])[:len(least)]
    starts = np.flatnonzero(fresh & whole[:-1])
    edges = np.append(np.flatnonzero(fresh | ~whole[:-1]), len(least))
    lengths = edges[np.searchsorted(edges, starts, side="right")] - starts
    parts = -(-lengths // PIECE)  # periodic text may keep an anchor for long
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, lengths = np.repeat(starts, parts) + nth * PIECE, np.repeat(lengths, parts) - nth * PIECE
    lengths = np.minimum(lengths, PIECE)
    return starts, lengths, least[starts], hasher.strings(sums, starts, starts + lengths + LENGTH - 1)


class Block:
    """The text of a block and its pieces, cut down to those whose anchors occur elsewhere too."""

    def __init__(self, hasher: Hasher, row: dict, shares: int):
        store, path = file_system(row["path"])
        with store.open_input_file(path) as f:
            f.seek(row["place"])
            self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(f.read(row["length"])), np.uint8)
        self.doc_ids, self.sizes = np.array(row["doc_ids"], np.int64), np.array(row["sizes"], np.int64)
        self.ends, self.shares = np.cumsum(self.sizes), shares
        self.starts, self.lengths, self.anchors, self.pieces = pieces_of(hasher, self.data, self.sizes)

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Ids of the documents that hold the given bytes."""
        return self.doc_ids[np.searchsorted(self.ends, starts, side="right")]

    def different(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One piece for each of the ``hashes``, in order of its anchor's share; where shares end; each piece's place."""
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        share = (self.anchors[first] >> np.uint64(8)) % np.uint64(self.shares)
        order = np.argsort(share, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return first[order], np.searchsorted(share[order], np.arange(self.shares), side="right"), rank[place]

    def keep_shared(self, marks: list[dict] | None) -> None:
        """Leave out the pieces whose anchors neither other blocks nor other pieces of this block have."""
        first, _, place = self.different(self.anchors)
        shared = joined(marks, "bits", np.uint8).astype(bool) | (np.bincount(place, minlength=len(first)) > 1)
        keep = np.flatnonzero(shared[place])
        self.starts, self.lengths, self.anchors, self.pieces = (
            x[keep] for x in (self.starts, self.lengths, self.anchors, self.pieces))


def joined(answers: list[dict] | None, field: str, kind: type) -> np.ndarray:
    """The answers of all shares, one after the other."""
    return np.frombuffer(b"".join(a[field] for a in answers or []), kind)


def packed_blocks(docs: DataFrame) -> DataFrame:
    """``block, path, place, length, doc_ids, sizes``: documents packed together, their text compressed in files."""
    folder = new_folder(docs.sparkSession, "text-blocks")
    store, base = file_system(folder)
    store.create_dir(base, recursive=True)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        press, name, out, place = zstandard.ZstdCompressor(3), uuid.uuid4().hex, None, 0
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"].cast(pa.binary())):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or b"")
                size += len(texts[-1])
                if size >= BLOCK_BYTES or len(ids) >= 20_000:
                    out = out or store.open_output_stream(f"{base}/{name}", compression=None)
                    row, place = write_block(out, f"{folder}/{name}", place, press, ids, texts)
                    yield row
                    ids, texts, size = [], [], 0
        if ids:
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            row, _ = write_block(out, f"{folder}/{name}", place, press, ids, texts)
            out.close()
            yield row
        elif out:
            out.close()

    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
            .mapInArrow(pack, "path string, place long, length long, doc_ids array<long>, sizes array<long>")
            .withColumn("block", F.monotonically_increasing_id()))


def write_block(out, path: str, place: int, press: zstandard.ZstdCompressor, ids: list[int], texts: list[bytes]
                ) -> tuple[pa.RecordBatch, int]:
    """Append a block to a file; its row, and where the next block begins."""
    packed = press.compress(b"".join(texts))
    out.write(packed)
    row = {"path": path, "place": place, "length": len(packed), "doc_ids": ids, "sizes": [len(t) for t in texts]}
    return pa.RecordBatch.from_pylist([row]), place + len(packed)


def asked(blocks: DataFrame, shares: int, question: Callable[[Block, dict], tuple[dict[str, np.ndarray], np.ndarray]],
          fields: list[str], answer: Callable[..., dict[str, np.ndarray]], answers: list[str]) -> DataFrame:
    """``block, answers``: what the tasks that see one share of the anchors of all blocks say to each block.

    ``question`` gives a block's arrays and where each share ends in them, ``answer`` gets the arrays of one share from
    all blocks joined, and returns arrays of the same length.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row in batch.to_pylist():
                arrays, ends = question(Block(hasher, row, shares), row)
                cut = [pa.array([a.tobytes() for a in np.split(arrays[f], ends[:-1])], pa.binary()) for f in fields]
                yield pa.RecordBatch.from_arrays([pa.array([row["block"]] * shares, pa.int64()),
                                                  pa.array(range(shares), pa.int64()), *cut], ["block", "share", *fields])

    def reply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, parts = [], {f: [] for f in fields}
        for batch in batches:
            places += zip(batch["block"].to_pylist(), batch["share"].to_pylist())
            for f in fields:
                parts[f] += [np.frombuffer(a.as_py(), np.int64) for a in batch[f]]
        if places:
            ends = np.cumsum([len(a) for a in parts[fields[0]]])
            said = answer(*(np.concatenate(parts[f]) for f in fields))
            cut = [pa.array([a.tobytes() for a in np.split(said[f], ends[:-1])], pa.binary()) for f in answers]
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*places)), *cut], ["block", "share", *answers])

    columns = lambda names: "".join(f", {n} binary" for n in names)
    return (blocks.mapInArrow(ask, "block long, share long" + columns(fields)).where(F.length(fields[0]) > 0)
            .repartition(shares, "share").mapInArrow(reply, "block long, share long" + columns(answers))
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("share", *answers))).alias("answers")))


def with_marks(blocks: DataFrame, shares: int) -> DataFrame:
    """``blocks`` with ``marks``, which tell for each different anchor of a block whether other blocks have it."""
    def question(block: Block, row: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        first, ends, _ = block.different(block.anchors)
        return {"anchors": block.anchors[first]}, ends

    def answer(anchors: np.ndarray) -> dict[str, np.ndarray]:
        order = np.argsort(anchors)
        same = np.flatnonzero(anchors[order[1:]] == anchors[order[:-1]])
        shared = np.zeros(len(anchors), np.uint8)
        shared[order[same]] = shared[order[same + 1]] = 1
        return {"bits": shared}

    marks = asked(blocks, shares, question, ["anchors"], answer, ["bits"])
    return blocks.join(marks.withColumnRenamed("answers", "marks"), "block", "left")


def with_claims(blocks: DataFrame, shares: int) -> DataFrame:
    """``blocks`` with ``claims`` on each different piece that its marks leave: the smallest id of a document with the
    piece, and a state: 0 if its anchor has no other piece, else 1, or 2 in the block that is to send its text."""
    def question(block: Block, row: dict) -> tuple[dict[str, np.ndarray], np.ndarray]:
        block.keep_shared(row["marks"])
        first, ends, place = block.different(block.pieces)
        lowest = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(lowest, place, block.owners(block.starts))
        return {"anchors": block.anchors[first], "pieces": block.pieces[first], "lowest": lowest}, ends

    def answer(anchors: np.ndarray, pieces: np.ndarray, lowest: np.ndarray) -> dict[str, np.ndarray]:
        order = np.lexsort((pieces, anchors))
        anchors, pieces = anchors[order], pieces[order]
        new_anchor = np.append(True, anchors[1:] != anchors[:-1])
        new_piece = new_anchor | np.append(True, pieces[1:] != pieces[:-1])
        group = np.cumsum(new_anchor) - 1
        several = (np.bincount(group, weights=new_piece) > 1)[group]
        owner, state = np.empty(len(order), np.int64), np.empty(len(order), np.uint8)
        owner[order] = np.minimum.reduceat(lowest[order], np.flatnonzero(new_piece))[np.cumsum(new_piece) - 1]
        state[order] = np.where(several, 1 + new_piece, 0)
        return {"owner": owner, "state": state}

    claims = asked(blocks, shares, question, ["anchors", "pieces", "lowest"], answer, ["owner", "state"])
    return blocks.join(claims.withColumnRenamed("answers", "claims"), "block", "left")


def claimed(block: Block, row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner and state of every piece of a block that its marks leave, and the first piece of each kind."""
    block.keep_shared(row["marks"])
    first, _, place = block.different(block.pieces)
    return joined(row["claims"], "owner", np.int64)[place], joined(row["claims"], "state", np.uint8)[place], first


def varied_pieces(blocks: DataFrame, shares: int) -> DataFrame:
    """``block, start, piece`` of every piece whose anchor has different ones. One row for each different piece also has
    ``anchor``, ``text`` and ``lowest``, the smallest id of a document with it."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(hasher, row, shares)
                owner, state, first = claimed(block, row)
                sent = np.zeros(len(state), bool)
                sent[first] = state[first] == 2
                text, data = np.full(len(state), None, object), block.data.tobytes()
                for i in np.flatnonzero(sent).tolist():
                    text[i] = data[block.starts[i]:block.starts[i] + block.lengths[i] + LENGTH - 1]
                at = np.flatnonzero(state)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), row["block"])), pa.array(block.starts[at]),
                     pa.array(block.pieces[at].view(np.int64)), pa.array(block.anchors[at].view(np.int64), mask=~sent[at]),
                     pa.array(text[at], pa.binary()), pa.array(owner[at], mask=~sent[at])],
                    ["block", "start", "piece", "anchor", "text", "lowest"])

    return blocks.mapInArrow(read, "block long, start long, piece long, anchor long, text binary, lowest long")


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The starts of all rotations of ``data`` in order of their first 64 bytes."""
    n = len(data)
    ring = np.append(data, np.resize(data, 8))
    keys = np.zeros(n, np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | ring[i:i + n]
    for reach in (8, 16, 32, 64):
        order = np.argsort(keys)
        in_order = keys[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, in_order[1:] != in_order[:-1]), dtype=np.uint64)
        if reach < 64:
            keys = rank * np.uint64(n) + np.roll(rank, -reach)
    return order


def transform(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A shard's suffix order, the two bytes before each suffix, and the place of the suffix that begins with them."""
    order = suffix_order(data)
    before = data[order - 1]
    step = np.empty(len(data), np.int64)
    step[np.argsort(before, kind="stable")] = np.arange(len(data))
    return order, before + (before[step].astype(np.uint16) << np.uint16(8)), step[step].astype(np.int32)


def merged_intervals(shards: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the shards, in order of their first ``LENGTH`` bytes, and the number of each one's interval.

    A suffix is given by its start in the joined shards. Each shard is sorted once; merging only refines how their
    transforms interleave. A common prefix ends at the step that first parts two neighbours.
    """
    offsets = np.cumsum([0, *map(len, shards)])
    starts, symbols, steps = (np.concatenate(x) for x in zip(*(
        (order + o, before, step + np.int32(o)) for o, (order, before, step) in zip(offsets, map(transform, shards)))))
    merged, interval = np.arange(len(starts), dtype=np.int32), np.zeros(len(starts), np.int32)
    for _ in range(LENGTH // 2):
        before = symbols[merged]
        # The byte next to the suffix counts less than the one before it.
        turn = np.argsort(before, kind="stable")
        before, interval, merged = before[turn], interval[turn], steps[merged[turn]]
        parted = (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])
        interval[0] = 0
        np.cumsum(parted, out=interval[1:])
    return starts[merged], interval


def lowest_owners(texts: list[bytes], lowest: np.ndarray) -> tuple[np.ndarray, ...]:
    """For the strings of all pieces, the smallest id of a document with the string, in runs: piece, first, end, id."""
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    cuts = np.flatnonzero(np.diff(ends // SHARD_BYTES, prepend=0)[:-1]) + 1 if len(ends) > 1 else []
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts, interval = merged_intervals([s for s in np.split(data, ends[np.asarray(cuts, int) - 1]) if len(s)])
    piece = np.repeat(np.arange(len(texts)), sizes)
    left = np.repeat(ends, sizes) - np.arange(len(data))  # bytes up to the end of the piece
    owner = np.where(left >= LENGTH, lowest[piece], np.iinfo(np.int64).max)
    found = np.minimum.reduceat(owner[starts], np.flatnonzero(np.diff(interval, prepend=-1)))
    owner[starts] = found[interval]
    at = np.flatnonzero(left >= LENGTH)
    piece, owner = piece[at], owner[at]
    run = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])))
    first = at[run] - (ends - sizes)[piece[run]]
    return piece[run], first, first + np.diff(np.append(run, len(at))), owner[run]


def earliest_owners(pieces: DataFrame) -> DataFrame:
    """``piece, first, end, owner``: the smallest id of a document with each string of a piece, in runs of strings."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, texts, lowest, size, last = [], [], [], 0, None

        def owners() -> pa.RecordBatch:
            piece, first, end, owner = lowest_owners(texts, np.array(lowest, np.int64))
            return pa.RecordBatch.from_arrays([pa.array(np.array(names, np.int64)[piece]), *map(pa.array, (first, end, owner))],
                                              ["piece", "first", "end", "owner"])

        for batch in batches:
            for anchor, name, text, low in zip(*(batch[c].to_pylist() for c in ("anchor", "piece", "text", "lowest"))):
                if size >= MERGE_BYTES and anchor != last:
                    yield owners()
                    names, texts, lowest, size = [], [], [], 0
                names.append(name)
                texts.append(text)
                lowest.append(low)
                size, last = size + len(text), anchor
        if names:
            yield owners()

    return (pieces.where("text is not null").select("anchor", "piece", "text", "lowest").repartition("anchor")
            .sortWithinPartitions("anchor").mapInArrow(compare, "piece long, first long, end long, owner long"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` per row of ``docs``; ``kept`` holds the remaining bytes.

    A byte goes if a string of ``LENGTH`` bytes around it also occurs in a document with a smaller id. NULL texts are
    empty, rows with the same id take nothing from each other, and a NULL id counts as the smallest.
    """
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = stored(packed_blocks(docs), "blocks")
    blocks = stored(with_marks(blocks, shares), "marked-blocks")
    blocks = stored(with_claims(blocks, shares), "claimed-blocks")
    pieces = stored(varied_pieces(blocks, shares), "varied-pieces")
    spans = (pieces.select("block", "start", "piece").join(earliest_owners(pieces), "piece").groupBy("block")
             .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("start"),
                                          (F.col("start") + F.col("end")).alias("end"), "owner")).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            spans = batch["spans"]
            for i, row in enumerate(batch.drop_columns(["spans"]).to_pylist()):
                block = Block(hasher, row, shares)
                owner, state, _ = claimed(block, row)
                alike = np.flatnonzero(state == 0)
                found = [(block.starts[alike], (block.starts + block.lengths)[alike], owner[alike])]
                if spans[i].is_valid:
                    found.append(tuple(c.to_numpy() for c in spans[i].values.flatten()))
                start, end, owner = map(np.concatenate, zip(*found))
                taken = owner < block.owners(start)
                edges = (np.bincount(start[taken], minlength=len(block.data) + 1)
                         - np.bincount(end[taken] + LENGTH - 1, minlength=len(block.data) + 1))
                gone = np.cumsum(edges[:-1]) > 0
                rows = []
                for doc_id, size, end in zip(row["doc_ids"], row["sizes"], block.ends.tolist()):
                    out = gone[end - size:end]
                    rows.append((None if doc_id == NO_ID else doc_id, size, int(out.sum()),
                                 int(np.count_nonzero(np.diff(out.view(np.int8), prepend=0) == 1)),
                                 block.data[end - size:end][~out].tobytes()))
                names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                yield pa.RecordBatch.from_arrays([*map(pa.array, list(zip(*rows))[:4]), pa.array(
                    [r[4] for r in rows], pa.binary())], names)

    return blocks.join(spans, "block", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document repeat an earlier one, and a checksum of what remains."""
    return without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

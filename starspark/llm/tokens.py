"""Token-id files: frequency-ranked ids in byte-aligned variable-length code, with the control bytes kept apart.

Frequent tokens get small ranks, and a rank takes 1 to 4 data bytes. Four length codes share one control byte, so a
reader finds all values of a block by table lookup. A folder of token files holds one ``.tokens`` file per range of
document ids and ``ranks.npy``, the token id of each rank.

A file is a sequence of blocks. A block: three 64-bit integers (documents, tokens, data bytes), the document ids and the
token counts as 64-bit integers, the control bytes, the data bytes. All integers are little-endian.
"""

from __future__ import annotations

import io
import os
import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starspark.llm.storage import file_system, new_folder, stored
from starspark.session import table

END_ID = 2
BLOCK_TOKENS = 1 << 20
#: Words whose ids a worker remembers, about 100 MB. Frequent words come early: when there are more, so many of those
#: learned first stay.
REMEMBERED_WORDS, FIRST_WORDS = 500_000, 200_000
#: Stands for a NULL document id in files; it sorts first, as NULL does.
NO_ID = -(1 << 63)

#: A word that ends in a letter or digit, then ASCII punctuation but no apostrophe: the two are encoded apart anyway.
TAIL = re.compile(rb"(.*[a-z0-9])([!-&(-/:-@\[-`{-~]+)", re.DOTALL)

#: By control byte: the lengths of its four values.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.int64) + 1
#: By length: the bits of a four-byte read that belong to the value.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words.

    For tokenizers that drop white space and ignore case: no token then spans two words. Texts that may hold special
    tokens are encoded as a whole. As a broadcast value it is kept from task to task, so that a worker encodes a frequent
    word once, and its memory is free again when the worker turns to other work.
    """

    def __init__(self, definition: str):
        self.definition, self.known = definition, {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_str(self.definition)

    def ids(self, text: bytes) -> np.ndarray:
        if b"<|" in text:
            return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, np.uint32)
        words = text.lower().split()
        if new := set(words).difference(self.known):
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known = dict(islice(self.known.items(), FIRST_WORDS))
                new = set(words).difference(self.known)
            self._learn(new)
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)

    def _learn(self, words: set[bytes]) -> None:
        parts = {w: m.groups() for w in words if (m := TAIL.fullmatch(w))}
        whole = list({p for pair in parts.values() for p in pair if p not in self.known} | (words - parts.keys()))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in whole], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, np.uint32).tobytes()) for w, e in zip(whole, found))
        self.known.update((w, self.known[a] + self.known[b]) for w, (a, b) in parts.items())


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id, ids`` per row: the text's token ids and ``end_id``, compressed. NULL texts are empty."""
    with open(tokenizer_file, encoding="utf-8") as f:
        words = docs.sparkSession.sparkContext.broadcast(WordEncoder(f.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, pack, end = words.value.ids, zstandard.ZstdCompressor(1), np.array([end_id], np.uint32)
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, len(b), 1000)):
            texts = batch["text"].cast(pa.binary())
            packed = [pack.compress(planes(np.concatenate((ids(t.as_py() or b""), end)))) for t in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def planes(ids: np.ndarray) -> bytes:
    """First all lowest bytes, then all next ones, and so on: the upper ones compress to almost nothing."""
    return np.ascontiguousarray(ids.view(np.uint8).reshape(-1, 4).T).tobytes()


def unpacked(column: pa.Array) -> Iterator[np.ndarray]:
    unpack = zstandard.ZstdDecompressor()
    for packed in column:
        data = np.frombuffer(unpack.decompress(packed.as_py()), np.uint8)
        yield np.ascontiguousarray(data.reshape(4, -1).T).view(np.uint32).ravel()


def ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """All token ids that occur, most frequent first, ties by id. As long as the vocabulary at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, len(batch), 500):
                seen = np.bincount(np.concatenate(list(unpacked(batch["ids"][start:start + 500]))),
                                   minlength=len(total))
                seen[:len(total)] += total
                total = seen
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["id", "n"])

    counts = encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return np.array([r.id for r in counts.orderBy(F.desc("n"), "id").collect()], np.uint32)


def pack_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of a block."""
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF).astype(np.int64) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    controls = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return controls, ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]


def unpack_ranks(controls: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    lengths = LENGTHS[controls].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    padded = np.concatenate((data, np.zeros(3, np.uint8)))
    words = np.lib.stride_tricks.as_strided(padded, (len(data), 4), (1, 1))[starts]
    return np.ascontiguousarray(words).view(np.uint32).ravel() & MASKS[lengths]


def write_block(out, doc_ids: list[int], documents: list[np.ndarray], rank_of: np.ndarray) -> None:
    controls, data = pack_ranks(rank_of[np.concatenate(documents)])
    counts = np.array([len(d) for d in documents], np.int64)
    for part in (np.array([len(doc_ids), counts.sum(), len(data)], np.int64), np.array(doc_ids, np.int64), counts,
                 controls, data):
        out.write(part.tobytes())


def read_blocks(stream) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and the ranks of all documents, block by block."""
    take = lambda n, kind: np.frombuffer(stream.read(n * np.dtype(kind).itemsize), kind)
    while len(head := take(3, np.int64)):
        n_docs, n_tokens, n_data = head.tolist()
        doc_ids, counts = take(n_docs, np.int64), take(n_docs, np.int64)
        yield doc_ids, counts, unpack_ranks(take(-(-n_tokens // 4), np.uint8), take(n_data, np.uint8), n_tokens)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> DataFrame:
    """Write the token ids of ``docs`` (``doc_id, text``) in ascending order of ids; returns a row per file.

    The rows hold ``path``, ``first_id``, ``tokens`` and ``start``, the number of tokens in all files before. Documents
    are encoded once; only their compressed ids are sorted. Repeated rows stay repeated.
    """
    encoded = stored(encode_documents(docs, tokenizer_file, end_id), "token-ids")
    ids = ids_by_frequency(encoded)
    rank_of = np.zeros(int(ids.max(initial=0)) + 1, np.uint32)
    rank_of[ids] = np.arange(len(ids), dtype=np.uint32)
    store, base = file_system(folder)
    store.create_dir(base, recursive=True)
    with store.open_output_stream(f"{base}/ranks.npy") as out:
        np.save(buffer := io.BytesIO(), ids)
        out.write(buffer.getvalue())
    ranks = docs.sparkSession.sparkContext.broadcast(rank_of)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        out, name, first, total, doc_ids, documents, size = None, f"{uuid.uuid4().hex}.tokens", 0, 0, [], [], 0
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"].to_pylist(), unpacked(batch["ids"])):
                if out is None:
                    out, first = store.open_output_stream(f"{base}/{name}", compression=None), doc_id
                doc_ids.append(doc_id)
                documents.append(tokens)
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    write_block(out, doc_ids, documents, ranks.value)
                    total, doc_ids, documents, size = total + size, [], [], 0
        if out is not None:
            if documents:
                write_block(out, doc_ids, documents, ranks.value)
            out.close()
            yield pa.RecordBatch.from_pylist([{"path": f"{folder}/{name}", "first_id": first, "tokens": total + size}])

    files = stored(encoded.withColumn("doc_id", F.coalesce("doc_id", F.lit(NO_ID))).repartitionByRange("doc_id")
                   .sortWithinPartitions("doc_id").mapInArrow(write, "path string, first_id long, tokens long"),
                   "token-files")
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, its token ids as little-endian
    unsigned 32-bit integers. ``files`` has ``path`` and ``start``; they are read side by side."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                store, name = file_system(path)
                with store.open_input_stream(f"{name.rpartition('/')[0]}/ranks.npy") as f:
                    ids = np.load(io.BytesIO(f.read()))
                with store.open_input_stream(name, compression=None) as stream:
                    for doc_ids, counts, ranks in read_blocks(stream):
                        ends = np.cumsum(counts)
                        texts = np.split(ids[ranks], ends[:-1])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(start + ends - counts),
                             pa.array(counts), pa.array([t.tobytes() for t in texts], pa.binary())],
                            ["doc_id", "start", "n_tokens", "ids"])
                        start += int(ends[-1])

    return files.select("path", "start").repartition(max(1, files.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary")


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write ``docs`` to token files, read those back, and return each document's place, length and checksum."""
    files = write_token_files(docs, new_folder(docs.sparkSession, "tokens"), tokenizer_file)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token files of the tokenizer in ``TOKENIZER_DIR``: place, length and checksum of each."""
    return token_digests(table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"],
                                                                       "word_bpe_49k.json"))

"""Chat transcripts as marked training text with a loss mask.

Each turn becomes ``<|im_start|>ROLE``, a line break, the text, ``<|im_end|>`` and a line break. Control strings inside
roles and texts are broken up by an invisible character (U+2060), which is doubled where it occurs itself, so every
text can be read back exactly. A batch is assembled column-wise: the places of all segments are computed at once, and
their bytes are copied into one buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, BREAK, CLOSE = "<|im_start|>", "\n", "<|im_end|>\n"
#: Strings that tokenizers of chat models treat as control tokens.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
GUARD = "⁠"
TRAINED_ROLE = "assistant"
#: A conversation's turns are formatted side by side in parts of this many turn numbers.
PART_TURNS = 4096
SLICE_BYTES = 4 << 20

TURN = re.compile(rf"{re.escape(OPEN)}((?:[^\n{GUARD}]|{GUARD}.)*)\n(.*?){re.escape(CLOSE)}", re.DOTALL)
FORMATTED = "conv_id long, part long, piece int, text string, loss array<struct<start:long,length:long>>"


def escape(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts, GUARD, GUARD + GUARD)
    for control in CONTROL:
        texts = pc.replace_substring(texts, control, control[0] + GUARD + control[1:])
    return texts


def unescape(text: str) -> str:
    return re.sub(f"{GUARD}(.)", r"\1", text, flags=re.DOTALL) if GUARD in text else text


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each text starts and how long it is."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets[:-1], np.diff(offsets)


def assemble(conv_ids: pa.Array, parts: pa.Array, roles: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row per run of turns of the same conversation part: its text and the spans under the loss mask."""
    n, trained = len(conv_ids), np.asarray(pc.equal(roles, TRAINED_ROLE))
    roles, texts = pc.replace_substring(escape(roles), "\n", GUARD + "\n"), escape(texts)
    marks = np.frombuffer((OPEN + BREAK + CLOSE).encode(), np.uint8)
    (role_bytes, role_at, role_size), (bytes_, at, size) = text_buffer(roles), text_buffer(texts)
    source = np.concatenate((marks, role_bytes, bytes_))
    first = len(marks) + len(role_bytes)
    fixed = lambda value: np.full(n, value, np.int64)
    starts = np.stack((fixed(0), role_at + len(marks), fixed(len(OPEN)), at + first, fixed(len(OPEN) + 1)), 1).ravel()
    sizes = np.stack((fixed(len(OPEN)), role_size, fixed(1), size, fixed(len(CLOSE))), 1).ravel()
    ends = np.cumsum(sizes)
    scatter = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1])
    out = source[scatter]

    keys = np.stack((np.asarray(conv_ids.fill_null(-(1 << 63))), np.asarray(parts)))
    run = np.flatnonzero(np.concatenate(([True], (keys[:, 1:] != keys[:, :-1]).any(axis=0))))
    bounds = np.append(ends[4::5][np.append(run[1:], n) - 1], 0)
    offsets = np.concatenate(([0], bounds[:-1])).astype(np.int64)
    formatted = pa.LargeStringArray.from_buffers(len(run), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())

    text_chars = np.asarray(pc.utf8_length(texts), np.int64)
    head_chars = np.asarray(pc.utf8_length(roles), np.int64) + len(OPEN) + 1
    turn_ends = np.cumsum(head_chars + text_chars + len(CLOSE))
    piece = np.searchsorted(run, np.arange(n), side="right") - 1
    piece_starts = np.concatenate(([0], turn_ends))[run]
    begins = turn_ends - len(CLOSE) - text_chars - piece_starts[piece]
    spans = pa.StructArray.from_arrays([pa.array(begins[trained]), pa.array(text_chars[trained])], ["start", "length"])
    masks = pa.ListArray.from_arrays(pa.array(np.searchsorted(np.flatnonzero(trained), np.append(run, n)), pa.int32()),
                                     spans)
    at_run = pa.array(run)
    return pa.RecordBatch.from_arrays([conv_ids.take(at_run), parts.take(at_run), formatted, masks],
                                      ["conv_id", "part", "text", "loss"])


def format_conversations(turns: DataFrame) -> DataFrame:
    """Formatted text of ``turns`` (``conv_id, turn, role, text``), in the order of turns; ties go by role and text.

    A conversation is one row. One of many thousand turns or many megabytes is several: in the order of ``part`` and
    ``piece``, their texts make up the whole. ``loss`` holds the spans of characters, in the row's text, that the model
    learns to write: the assistant's. NULL roles and texts are empty; a NULL turn comes before turn 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = 0
        for batch in batches:
            size = np.cumsum(np.asarray(pc.binary_length(batch["text"]), np.int64)) // SLICE_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:]):
                if end > start:
                    rows = assemble(*(batch[c].slice(start, end - start) for c in ("conv_id", "part", "role", "text")))
                    yield pa.RecordBatch.from_arrays(
                        [rows["conv_id"], rows["part"], pa.array([piece] * len(rows), pa.int32()), rows["text"],
                         rows["loss"]], ["conv_id", "part", "piece", "text", "loss"])
                    piece += 1

    empty = F.lit("")
    return (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
            .withColumn("part", F.floor(F.coalesce("turn", F.lit(0)) / PART_TURNS))
            .repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(run, FORMATTED))


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted text."""
    return [(unescape(role), unescape(content)) for role, content in TURN.findall(text)]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read conversations back: turns and their digest, characters and digest under the loss mask, and total length.

    A digest needs a conversation's text in order, so its pieces pass through one task; they are read one by one and
    only the running digests are kept.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != current:
                    if state:
                        done.append(digest_row(current, state))
                    current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text, turns = row["text"], parse_turns(row["text"])
                learned = [unescape(text[s["start"]:s["start"] + s["length"]]) for s in row["loss"]]
                state[0] += len(turns)
                state[1].update("".join(f"{role}\n{content}\n" for role, content in turns).encode())
                state[2] += sum(map(len, learned))
                state[3].update("".join(learned).encode())
                state[4] += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if state:
            yield pa.RecordBatch.from_pylist([digest_row(current, state)], DIGESTS)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                              "formatted_chars long"))


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digest_row(conv_id: int | None, state: list) -> dict:
    return dict(zip(DIGESTS.names, (conv_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4])))

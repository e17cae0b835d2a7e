"""Removal of benchmark passages from training text.

The test items' word sequences go into one generalised suffix automaton. Training words are streamed through it; at
every word it knows the longest match that ends there, so every shared run of ``window`` words or more is found whole,
whatever its length and wherever it begins in the item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.session import table

#: Shortest shared run of words that counts; a shorter item counts only as a whole.
WINDOW = 10
#: Items are spread over automata of about this many characters each, which bounds the size of one broadcast.
AUTOMATON_CHARS = 1_000_000

#: A word in the text as it stands, before its capitals are lowered.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Byte table: A-Z become lower case; other ASCII characters than digits and letters become blanks.
NORMAL = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in bytes(range(256)).lower())


def words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


class ItemAutomaton:
    """All runs of words that occur in the items, with the items that hold each run of ``window`` words."""

    def __init__(self, items: list[tuple[int, bytes]], window: int = WINDOW):
        self.window, self.vocabulary = window, {}
        sequences = [(item, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words(text)])
                     for item, text in items]
        self._next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, sequence in sequences:
            state = 0
            for word in sequence:
                state = self._append(state, word)
        self._name_items(sequences)
        self.size = max(1, len(self.vocabulary))
        self.steps = {state * self.size + word: to for state, row in enumerate(self._next) for word, to in row.items()}
        self.shortest = min([window, *(len(s) for _, s in sequences if s)])
        del self._next

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self._next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _append(self, last: int, word: int) -> int:
        """The state of the run that ends with ``word`` after the run of state ``last``."""
        known = self._next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self._next[state]:
            self._next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self._next[state][word]
            fits = self.length[known] == self.length[state] + 1
            self.link[new] = known if fits else self._split(state, word, known)
        return new

    def _split(self, state: int, word: int, known: int) -> int:
        """Separate the shorter runs of ``known`` that also occur where its longer ones do not."""
        shorter = self._state(self.length[state] + 1, dict(self._next[known]), self.link[known])
        self.link[known] = shorter
        while state >= 0 and self._next[state].get(word) == known:
            self._next[state][word] = shorter
            state = self.link[state]
        return shorter

    def _name_items(self, sequences: list[tuple[int, list[int]]]) -> None:
        """``anchor``: the state of a run's last ``window`` words. ``holders``: its items. ``whole``: short items that
        end a run, with their lengths."""
        by_length = sorted(range(1, len(self.length)), key=self.length.__getitem__)
        self.anchor = [0] * len(self.length)
        for state in by_length:
            link = self.link[state]
            self.anchor[state] = self.anchor[link] if self.length[link] >= self.window else state
        holders, whole = defaultdict(set), defaultdict(set)
        for item, sequence in sequences:
            state = 0
            for n, word in enumerate(sequence, 1):
                state = self._next[state][word]
                if n >= self.window:
                    holders[self.anchor[state]].add(item)
            if 0 < len(sequence) < self.window:
                whole[state].add((len(sequence), item))
        for state in by_length:
            if ended := whole.get(self.link[state]):
                whole[state] |= ended
        self.holders, self.whole = dict(holders), {k: sorted(v) for k, v in whole.items() if v}

    def matches(self, text: bytes) -> tuple[int, list[list[int]], set[int]]:
        """Number of words, the merged spans of words that are hit, and the items hit."""
        found = words(text)
        ids = np.fromiter((self.vocabulary.get(w, -1) for w in found), np.int64, len(found))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], ids >= 0, [False])).astype(np.int8)))
        spans: list[list[int]] = []
        items: set[int] = set()
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start >= self.shortest:
                self._stream(ids[start:end].tolist(), start, spans, items)
        return len(found), spans, items

    def _stream(self, run: list[int], at: int, spans: list[list[int]], items: set[int]) -> None:
        steps, size, window, state, longest = self.steps, self.size, self.window, 0, 0
        anchors = set()
        for end, word in enumerate(run, at + 1):
            to = steps.get(state * size + word)
            while to is None:
                state = self.link[state]
                longest = self.length[state]
                to = steps.get(state * size + word)
            state, longest = to, longest + 1
            hit = 0
            if longest >= window:
                hit = longest
                anchors.add(self.anchor[state])
            if state in self.whole:
                for n, item in self.whole[state]:
                    if n <= longest:
                        hit = max(hit, n)
                        items.add(item)
            if hit:
                start = end - hit
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append([start, end])
        for anchor in anchors:
            items |= self.holders[anchor]


def automata(items: DataFrame, window: int = WINDOW) -> Iterator[ItemAutomaton]:
    """One automaton for each share of the items; ``items`` has ``item_id, text``. NULL texts have no words; items
    without an id are named -1. There is always one automaton, be it an empty one."""
    given = items.where("text is not null").select(F.coalesce("item_id", F.lit(-1)).alias("item_id"), "text")
    shares = max(1, -(-(given.agg(F.sum(F.length("text"))).first()[0] or 0) // AUTOMATON_CHARS))
    for share in range(shares):
        rows = given.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shares)) == share).collect()
        yield ItemAutomaton([(r.item_id, r.text.encode()) for r in rows], window)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of ``docs`` (``doc_id, text``): ``n_words``, the ``spans`` of words hit and the ``items`` they are from.

    A NULL text has no words. Repeated rows stay repeated. Spans of different automata may overlap.
    """
    span = "array<struct<start:long,end:long>>"
    hits = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(span).alias("spans"),
                       F.array().cast("array<long>").alias("items"))
    context = docs.sparkSession.sparkContext
    for automaton in automata(items, window):
        hits = hits.mapInArrow(_adding_hits(context.broadcast(automaton)), hits.schema)
    return hits.drop("text")


def _adding_hits(shared):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.matches(text or b"") for text in batch["text"].cast(pa.binary()).to_pylist()]
            spans = [old + [{"start": a, "end": b} for a, b in new]
                     for old, (_, new, _) in zip(batch["spans"].to_pylist(), found)]
            items = [old + sorted(new) for old, (_, _, new) in zip(batch["items"].to_pylist(), found)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text"], pa.array([n for n, _, _ in found], pa.int64()),
                 pa.array(spans, batch["spans"].type), pa.array(items, batch["items"].type)], batch.schema.names)
    return add


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.8) -> DataFrame:
    """``docs`` without benchmark passages: every hit span of words is cut from ``text``; other text stays as it is.

    A document goes as a whole if more than ``max_coverage`` of its words are hit. Texts without a hit, empty and NULL
    ones included, are unchanged, and so are all other columns.
    """
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(automaton) for automaton in automata(items, window)]
    return docs.mapInArrow(_cutting(shared, max_coverage), docs.schema)


def merged_matches(shares: list[ItemAutomaton], text: bytes) -> tuple[int, list[list[int]]]:
    """Number of words, and the merged spans of words that are hit by any share of the items."""
    found = [automaton.matches(text) for automaton in shares]
    merged: list[list[int]] = []
    for start, end in sorted(span for _, spans, _ in found for span in spans):
        if merged and merged[-1][1] >= start:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return found[0][0], merged


def _cutting(shared, max_coverage: float):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares = [one.value for one in shared]
        for batch in (b.slice(start, 1000) for b in batches for start in range(0, len(b), 1000)):
            at = batch.schema.get_field_index("text")
            texts, keep = batch.column(at).to_pylist(), []
            for i, text in enumerate(texts):
                total, spans = merged_matches(shares, (text or "").encode())
                keep.append(sum(b - a for a, b in spans) <= max_coverage * total)
                while spans and keep[-1]:  # what a cut joins may match again
                    texts[i] = without_words(texts[i], spans)
                    _, spans = merged_matches(shares, texts[i].encode())
            columns = batch.columns
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pa.array(keep, pa.bool_()))
    return cut


def without_words(text: str, spans: list[list[int]]) -> str:
    """``text`` without the given spans of words, each cut from its first word to the end of its last."""
    places, kept, done = [m.span() for m in WORD.finditer(text)], [], 0
    for start, end in spans:
        kept.append(text[done:places[start][0]])
        done = places[end - 1][1]
    return "".join([*kept, text[done:]])


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words lie in passages of benchmark items, and a digest of those items' ids."""
    hits = benchmark_hits(table(spark, root, "documents"), table(spark, root, "benchmark"))
    ids = F.array_sort(F.transform(F.array_distinct("items"), lambda item: item.cast("string")))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "spans", lambda s: F.sequence(s["start"], s["end"] - 1)))))
    return hits.select("doc_id", "n_words", covered.cast("long").alias("n_hit"),
                       F.size(ids).cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (covered > 0).alias("contaminated"))

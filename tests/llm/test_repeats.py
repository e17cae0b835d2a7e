"""Repeated passages against a plain search of every string."""

import random
import re

import numpy as np

from starspark.llm import repeats


def prose(n, seed):
    return "".join(random.Random(seed).choices("abcdefgh é\n", k=n))


def plain_cut(rows):
    """Per row: bytes, removed bytes, removed runs and what is left."""
    lowest = {}
    order = lambda doc_id: -1 if doc_id is None else doc_id
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - 49):
            lowest[data[i:i + 50]] = min(lowest.get(data[i:i + 50], 1 << 60), order(doc_id))
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if lowest[data[i:i + 50]] < order(doc_id):
                gone[i:i + 50] = b"\1" * 50
        out.append((doc_id, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))),
                    bytes(b for b, g in zip(data, gone) if not g)))
    return out


def assert_cut(spark, rows):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    key = lambda r: (r[0] is not None, r)
    assert sorted((tuple(r) for r in repeats.without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()), key=key) == sorted(plain_cut(rows), key=key)


def test_equals_a_plain_search(spark):
    passage, page = prose(120, 1), prose(900, 2)
    rows = [(i, prose(60, 10 + i) + passage[i:] + prose(30, 50 + i)) for i in range(25)]
    rows += [(40, page), (41, page), (41, page), (42, page[:400] + "!" + page[400:]), (43, page[:49]), (44, page[:50]),
             (30, page[100:160]), (45, " " * 500), (46, "x" + " " * 300), (47, "ab" * 100), (48, "ba" * 100),
             (49, None), (50, ""), (None, page[300:500]), (51, passage + passage), (-3, prose(20000, 3) + passage)]
    assert_cut(spark, rows)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0


def test_merged_transforms_sort_all_suffixes():
    rng = np.random.default_rng(4)
    shards = [rng.integers(97, 99, n).astype(np.uint8) for n in (1, 40, 150)] + [np.tile([97, 98, 98], 50).astype(np.uint8)]
    starts, interval = repeats.merged_intervals(shards)
    ring = [bytes(np.resize(np.roll(s, -i), 50)) for s in shards for i in range(len(s))]
    found = [ring[s] for s in starts]
    assert sorted(starts) == list(range(len(ring))) and found == sorted(ring)
    assert [a == b for a, b in zip(found, found[1:])] == (np.diff(interval) == 0).tolist()

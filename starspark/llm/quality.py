"""Text quality by compression: a text compresses better with a dictionary of its own kind.

Two zstandard dictionaries are built, from texts labelled good and from texts labelled bad. Each text is compressed with
both; the difference in size, relative to their sum, is turned into a probability by a logistic curve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.session import table

#: Labelled texts that are learned from, for each label, none longer than ``LEARNED_CHARS``.
LEARNED_PER_LABEL, LEARNED_CHARS = 1200, 100_000
DICTIONARY_BYTES = 400_000
LEVEL = 6
#: Long texts are compressed in pieces of this many bytes, else their own repetitions would outweigh the dictionaries.
PIECE_BYTES = 1024


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=data, write_content_size=False, write_checksum=False)


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    offset: float = 0.0

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def difference(self, text: str | None) -> float:
        """Size with the bad dictionary less that with the good one, relative to their sum: above 0 for good texts."""
        if self._compressors is None:
            self._compressors = compressor(self.good), compressor(self.bad)
        data = (text or "").encode()
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        good, bad = (sum(len(c.compress(p)) for p in pieces) for c in self._compressors)
        return (bad - good) / (bad + good) if pieces else 0.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -30, 30))))


def dictionary(texts: list[str]) -> bytes:
    """An equal share of every text, from its start, its end or between in turn, so that no long one fills it."""
    share = max(64, DICTIONARY_BYTES // max(1, len(texts)))
    data = [t.encode() for t in texts]
    places = [max(0, len(d) - share) * (i % 7) // 6 for i, d in enumerate(data)]
    return b"\n".join(d[at:at + share] for d, at in zip(data, places))[:DICTIONARY_BYTES] or b"\n" * 8


def fit(texts: list[str], labels: list[int]) -> QualityModel:
    """Dictionaries from every other text of each label, the logistic curve from the rest. With one label only, or
    none, every score is one half."""
    good, bad = ([t for t, x in zip(texts, labels) if x == label] for label in (1, 0))
    model = QualityModel(dictionary(good[::2]), dictionary(bad[::2]))
    x = np.array([model.difference(t) for t in good[1::2] + bad[1::2]])
    y = np.array([1.0] * len(good[1::2]) + [0.0] * len(bad[1::2]))
    if 0 < y.sum() < len(y):
        weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
        scale = x.std() or 1.0
        features, beta = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
        for _ in range(50):  # Newton steps
            p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
            slope = features.T @ (weight * (y - p)) - 1e-3 * beta
            bend = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
            beta += np.linalg.solve(bend, slope)
        model.slope, model.offset = float(beta[0] / scale), float(beta[1])
    return model


def train(labelled: DataFrame) -> QualityModel:
    """Learn from up to ``LEARNED_PER_LABEL`` texts for each ``quality``, picked by a hash of ``doc_id``.

    Rows without an id are left out; of texts with the same id and label, the smallest counts. The picked ids come first,
    so that no other text is shuffled.
    """
    order = Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where(F.col("quality").isin(0, 1) & (F.length("text") <= LEARNED_CHARS)
                           & F.col("doc_id").isNotNull())
    picked = (known.select("doc_id", "quality").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= LEARNED_PER_LABEL).collect())
    place = {(r.quality, r.doc_id): r._n for r in picked}
    texts = (known.where(F.col("doc_id").isin([r.doc_id for r in picked])).groupBy("quality", "doc_id")
             .agg(F.min("text").alias("text")).collect())
    rows = sorted((place[r.quality, r.doc_id], r.quality, r.text) for r in texts if (r.quality, r.doc_id) in place)
    return fit([text for _, _, text in rows], [quality for _, quality, _ in rows])


def assess(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Per row of ``docs`` its ``doc_id`` and ``score``: how likely its text is good. NULL texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([shared.value.score(t.as_py()) for t in batch["text"]], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """One document in three is kept from learning, so that accuracy can be measured on it."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labels of two thirds of them."""
    docs = table(spark, root, "documents")
    labels = table(spark, root, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    scored = assess(docs, train(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))

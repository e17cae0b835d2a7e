"""Language identification with a string kernel.

Two texts are alike by the share of character sequences of one to three bytes that occur in both. Landmark texts span
that kernel's space (Nyström), and a ridge regression for each language separates it from the rest. A batch of texts is
scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.session import table

UNKNOWN = "und"
#: Sequences are hashed into this many places.
PLACES = 1 << 13
#: Texts that are learned from, for each language, and how many of them serve as landmarks.
LEARNED_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 400, 32
#: Texts scored at once.
ROWS = 256
RIDGE = 1e-2


def presence(texts: list[str | None]) -> np.ndarray:
    """A row per text with 1 where it holds a sequence of the place. Case does not count."""
    out = np.zeros((len(texts), PLACES), np.float32)
    for row, text in zip(out, texts):
        code = np.frombuffer((text or "").lower().encode(), np.uint8).astype(np.uint32)
        row[code] = 1
        pair = code[:-1] << 8 | code[1:]
        for sequence in (pair, pair[:-1] << 8 | code[2:]):
            row[256 + (sequence * np.uint32(2654435761) >> np.uint32(8)) % np.uint32(PLACES - 256)] = 1
    return out


def scaled(features: np.ndarray) -> np.ndarray:
    """Rows of length 1, so that products of two rows lie between 0 and 1."""
    return features / np.sqrt(np.maximum(features.sum(axis=1, keepdims=True), 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # landmark texts x places
    weights: np.ndarray  # landmark texts x languages

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return scaled(presence(texts)) @ self.landmarks.T @ self.weights

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its score; ``und`` and 0 for a text that is NULL or has no letter."""
        languages, best = [], []
        for start in range(0, len(column), ROWS):
            texts = column.slice(start, ROWS).to_pylist()
            scores = self.scores(texts) if self.languages else np.full((len(texts), 1), 0.0)
            names = self.languages or [UNKNOWN]
            for text, row in zip(texts, scores):
                known = any(map(str.isalpha, text or ""))
                languages.append(names[int(row.argmax())] if known else UNKNOWN)
                best.append(float(np.clip(row.max(), 0, 1)) if known else 0.0)
        return languages, np.array(best, np.float64)


def fit(features: np.ndarray, labels: list[str]) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((0, PLACES), np.float32), np.zeros((0, 0), np.float32))
    features, labels = scaled(features), np.array(labels)
    landmarks = features[np.concatenate([np.flatnonzero(labels == x)[:LANDMARKS_PER_LANGUAGE] for x in languages])]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    mapped = features @ landmarks.T @ whiten
    targets = (labels[:, None] == np.array(languages)).astype(float)
    ridge = mapped.T @ mapped + RIDGE * len(labels) / len(languages) * np.eye(mapped.shape[1])
    return LanguageModel(languages, landmarks, (whiten @ np.linalg.solve(ridge, mapped.T @ targets)).astype(np.float32))


def train(labelled: DataFrame) -> LanguageModel:
    """Learn from up to ``LEARNED_PER_LANGUAGE`` texts of each ``lang``, picked by a hash of ``doc_id``.

    Rows with a NULL text or language are left out. Only the features of the picked texts reach the driver.
    """
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.packbits(presence([t.as_py()])[0] > 0).tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["lang"], pa.array(packed, pa.binary())], ["lang", "features"])

    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    known = labelled.where("text is not null and lang is not null")
    picked = (known.select("doc_id", "lang").withColumn("_n", F.row_number().over(order))
              .where(F.col("_n") <= LEARNED_PER_LANGUAGE).select("doc_id"))
    ids = [r.doc_id for r in picked.collect()]
    rows = (known.where(F.col("doc_id").isin(ids)).select("lang", "text")
            .mapInArrow(features, "lang string, features binary").collect())
    rows.sort()
    bits = np.frombuffer(b"".join(bytes(r.features) for r in rows), np.uint8).reshape(len(rows), PLACES // 8)
    return fit(np.unpackbits(bits, axis=1).astype(np.float32).reshape(-1, PLACES), [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the likeliest language as ``lang_pred`` and its ``score`` from 0 to 1.

    A text that is NULL or has no letter is ``und`` with score 0, and so is every text if nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = shared.value.predict(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(languages, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts whose language is ``und``; a NULL ``lang`` becomes the predicted one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(start, 4 * ROWS) for b in batches for start in range(0, len(b), 4 * ROWS)):
            languages = pa.array(shared.value.predict(batch["text"])[0], pa.string())
            at, columns = batch.schema.get_field_index("lang"), batch.columns
            columns[at] = pc.coalesce(columns[at], languages.cast(columns[at].type))
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema).filter(pc.not_equal(languages, UNKNOWN))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """One document in five is kept from learning, so that accuracy can be measured on it."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled four fifths of them."""
    docs = table(spark, root, "documents")
    found = identify(docs, train(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")

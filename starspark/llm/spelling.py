"""Spelling variants: rare words beside the frequent word that they differ from by one character.

Of two such words, the shorter one is divided into two chunks. One edit spoils at most one of them, so the longer word
has the other among its grams: the first at its own place, the second as many places later as the word is longer, one at
most. Words are joined on chunk, gram, place and length, and compared in full. A chunk is half as long as its word,
which keeps the words with a common chunk few.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starspark.llm.storage import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 7
LEAST_COUNT = 2
#: A form is at least this many times as frequent as the words that it stands for.
FORM_FACTOR = 10
#: Different words that a task counts before it sends them on.
COUNTED_WORDS = 500_000


def lowered(text: str) -> str:
    """``text`` with A-Z in lower case and all else as it is."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word of enough letters occurs in all of ``docs``. NULL texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def sums() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    counts.update(w for w in WORD.findall(lowered(text.as_py())) if len(w) >= LEAST_LENGTH)
                if len(counts) > COUNTED_WORDS:
                    yield sums()
                    counts.clear()
        yield sums()

    return (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_COUNT))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs of words that differ by one inserted, deleted or replaced character, both ways."""
    def gram(start: Column, size: Column, place: Column, length: Column) -> Column:
        return F.struct(F.substring("word", start + 1, size).alias("gram"), place.alias("place"), length.alias("length"))

    length = F.length("word")
    half = F.floor(length / 2).cast("int")
    chunks = words.select(F.col("word").alias("short"), F.explode(F.array(*(
        part for longer in (0, 1) for part in (gram(F.lit(0), half, F.lit(0), length + longer),
                                               gram(half, length - half, half + longer, length + longer))))).alias("at"))
    # All grams of the longer word that are as long as a chunk of a word of its length or one less.
    sizes = F.array(F.floor((length - 1) / 2).cast("int"), F.floor((length + 1) / 2).cast("int"))
    grams = words.select("word", length.alias("length"), F.explode(sizes).alias("size")).select(
        F.col("word").alias("long"), F.explode(F.transform(F.sequence(F.lit(0), F.col("length") - F.col("size")),
                                                           lambda p: gram(p, F.col("size"), p, F.col("length")))).alias("at"))
    longer = F.length("long") > F.length("short")
    pairs = (chunks.join(grams, "at").where((longer | (F.col("short") < F.col("long")))
                                            & (F.levenshtein("short", "long", 1) == 1)).select("short", "long").distinct())
    return pairs.select(F.explode(F.array(F.struct(F.col("short").alias("word"), F.col("long").alias("near")),
                                          F.struct(F.col("long").alias("word"), F.col("short").alias("near")))).alias("p")
                        ).select("p.*")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word that occurs often enough in ``docs``.

    ``form`` is the most frequent near word, ties to the first in code-point order, if it is frequent enough; ``root`` is
    the last form that forms lead to, or the word itself.
    """
    words = stored(word_counts(docs), "word-counts")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(
        (-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    form_n = -F.col("best.less")
    frequent = form_n >= FORM_FACTOR * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("best.form")).alias("form"), F.when(frequent, form_n).alias("form_n")), "word-forms")
    # Each step doubles how far the roots lie ahead; forms grow tenfold, so there are few steps.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        after = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = after.drop("moved")
        if after.where("moved").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Mixing sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis).

Every document draws an exponential key, divided by its quality weight; the smallest keys come first. A source's target
is met by whole passes over it and then by the documents with the smallest keys, until their sizes add up to the rest.
The cut is found in two steps, first among key ranges, then within the one range that holds it, so that no source is
ever sorted as a whole. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starspark.llm.storage import stored
from starspark.session import table

#: Key ranges per source: the exact sort takes about this fraction of a source.
RANGES = 4096
#: A mix takes no source more often than this.
MAX_EPOCHS = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """Exponential key with rate ``weight``; the same for the same id and seed. Weights that are not positive count
    as a millionth."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(uniform) / F.greatest(F.coalesce(weight, F.lit(1.0)), F.lit(1e-6))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Share the total of ``source_size`` by ``weight``, at most ``max_epochs`` times a source's size each.

    What a full source cannot take goes to the others by weight. ``sources`` has one row per source, so its windows
    run over that short list. Sources are filled in the order in which they reach their limit as the level rises.
    """
    limit = max_epochs * F.col("source_size").cast("double")
    order = Window.orderBy("_fills_at", "source")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = (sources
              .withColumn("_fills_at", limit / F.col("weight"))
              .withColumn("_level", (F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
                          / F.sum("weight").over(rest)))
    level = F.max(F.when(F.col("_fills_at") > F.col("_level"), F.col("_level"))).over(everything)
    return (levels.withColumn("_final", level)
            .withColumn("target", F.when(F.col("_fills_at") <= F.col("_level"), limit)
                        .otherwise(F.least(limit, F.col("weight") * F.col("_final"))))
            .drop("_fills_at", "_level", "_final"))


def sampling_cuts(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: the whole passes over it, and up to which key the last, partial pass goes.

    ``measured`` has ``source, doc_id, size, key``; ``targets`` has ``source, source_size, target``. Of the
    documents that the partial pass leaves out, the one whose size comes closest to what is still missing closes the
    gap, if taking it brings the source nearer to its target.
    """
    ranges = (measured.groupBy("source", key_range("key").alias("_range")).agg(F.sum("size").alias("_in_range")))
    plan = (targets
            .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                        .otherwise(0).cast("int"))
            .withColumn("_rest", F.col("target") - F.col("epochs") * F.col("source_size"))
            .withColumnRenamed("source", "_source"))
    upto = Window.partitionBy("source").orderBy("_range")
    cut_range = (ranges.withColumn("_through", F.sum("_in_range").over(upto))
                 .join(plan, F.col("source").eqNullSafe(F.col("_source")))
                 .where(F.col("_through") >= F.col("_rest"))
                 .groupBy("_source", "source_size", "target", "epochs", "_rest")
                 .agg(F.min(F.struct("_range", (F.col("_through") - F.col("_in_range")).alias("before"))).alias("_at")))
    cut_range = cut_range.select("_source", "_rest", F.col("_at._range").alias("cut_range"), "_at.before",
                                 "source_size", "target", "epochs")
    by_key = Window.partitionBy("source").orderBy("key", "doc_id")
    last = (measured
            .join(cut_range, F.col("source").eqNullSafe(F.col("_source")) & (key_range("key") == F.col("cut_range")))
            .withColumn("_through", F.col("before") + F.sum("size").over(by_key))
            .where(F.col("_through") <= F.col("_rest"))
            .groupBy(F.col("source").alias("_last_source"))
            .agg(F.max(F.struct("key", "doc_id")).alias("cut"), F.max("_through").alias("reached")))
    cuts = (cut_range.join(last, F.col("_source").eqNullSafe(F.col("_last_source")), "left")
            .select(F.col("_source").alias("cut_source"), "source_size", "target", "epochs", "cut_range", "cut",
                    (F.col("_rest") - F.coalesce("reached", "before")).alias("gap")))
    gap = F.abs(F.col("gap") - F.col("size"))
    closing = (measured.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")))
               .where(~before_cut("key", "doc_id") & (gap < F.col("gap")))
               .groupBy(F.col("source").alias("_closed"))
               .agg(F.min_by(F.struct("key", "doc_id"), F.struct(gap, "key", "doc_id")).alias("closing")))
    return cuts.join(closing, F.col("cut_source").eqNullSafe(F.col("_closed")), "left").drop("_closed", "gap")


def key_range(key: str) -> Column:
    return F.floor((1 - F.exp(-F.col(key))) * RANGES).cast("int")


def before_cut(key: str, doc_id: str) -> Column:
    return (key_range(key) < F.col("cut_range")) | (
        (key_range(key) == F.col("cut_range")) & F.coalesce(drawn(key, doc_id) <= F.col("cut"), F.lit(False)))


def drawn(key: str, doc_id: str) -> Column:
    return F.struct(F.col(key).alias("key"), F.col(doc_id).alias("doc_id"))


def copies(key: str, doc_id: str) -> Column:
    """How often the mix takes a document, from its key and its source's row of ``sampling_cuts``."""
    partial = before_cut(key, doc_id) | F.coalesce(drawn(key, doc_id) == F.col("closing"), F.lit(False))
    return F.col("epochs") + F.when(partial, 1).otherwise(0)


def draws(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``doc_id, source``, its ``size`` in words and its ``key``.

    The quality weight is 1 where the mean word length is that of prose (up to 10 characters), else a quarter.
    """
    weight = F.when(F.length("doc.text") <= 11 * F.col("size"), 1.0).otherwise(0.25)
    return (docs.select(F.struct("*").alias("doc"))
            .select("doc", "doc.doc_id", "doc.source", word_count(F.col("doc.text")).alias("size"))
            .withColumn("key", sampling_key(F.col("doc_id"), weight, seed)))


def mix_plan(measured: DataFrame, shares: tuple[float, ...]) -> DataFrame:
    """``sampling_cuts`` for sources that get the weights of ``shares`` in turn, in code-point order with NULL last."""
    sources = measured.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(shares)
    targets = source_targets(sources.withColumn("weight", F.get(F.array(*map(F.lit, shares)), turn)))
    return stored(sampling_cuts(measured, targets), "mix-plan")


def with_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    """``drawn`` with its source's ``source_size`` and ``target``, and the ``copies`` that the mix takes of each row."""
    return (drawn.join(plan, F.col("source").eqNullSafe(F.col("cut_source")), "left")
            .withColumn("copies", copies("key", "doc_id")))


def mix(docs: DataFrame, shares: tuple[float, ...] = (5.0, 2.0, 1.0), seed: int = 17) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, with its columns unchanged.

    NULL texts have size 0. Equal ids share one key, so repeated rows are taken together. No documents give no rows.
    """
    measured = stored(draws(docs.select("doc_id", "source", "text"), seed).drop("doc"), "mix-sizes")
    taken = with_copies(draws(docs, seed), mix_plan(measured, shares)).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of each document, beside its size, its source's size and its source's target."""
    docs = table(spark, root, "documents").select("doc_id", "source", "text")
    measured = stored(draws(docs).drop("doc"), "mix-sizes")
    return with_copies(measured, mix_plan(measured, (5.0, 2.0, 1.0))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")

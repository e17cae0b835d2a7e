"""Structured Streaming jobs: insert-only line loads, running daily sales and a running medal tally.

Each job reads a folder of Parquet files as a stream, keeps its progress and state in a checkpoint on the shared
checkpoint folder, and runs with an ``availableNow`` trigger, so a restart resumes where the previous run stopped and
replayed batches change nothing.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starspark.session import ROCKSDB, STATE_STORE, table_path, warehouse_dir
from starspark.sources.writers import load_replace, path_exists, read_current


# Layout version of the stream state and targets; bumped when a job's stateful plan changes, because a checkpoint
# cannot be resumed by a different plan.
STATE_VERSION = "v3"

# At most this many batches take in what has arrived. Every batch compares with the whole target or stores it anew, so
# batches of a fixed size would make the work grow with the square of the input.
BATCHES = 8


def _tag(source: str) -> str:
    return f"{STATE_VERSION}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"


def stream_checkpoint(spark: SparkSession, name: str, source: str) -> str:
    """A stable checkpoint folder per (job, source): under ``spark.checkpoint.dir`` when set, else the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse_dir(spark)}/_checkpoints"
    return f"{root.rstrip('/')}/streams/{name}-{_tag(source)}"


def _target(spark: SparkSession, name: str, source: str) -> str:
    return table_path(spark, "streams", f"{name}-{_tag(source)}")


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files landing in the folder ``source``, oldest first.

    A batch takes ``files_per_batch`` files, or one of ``BATCHES`` equal shares of the folder if that is more.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        share = math.ceil(len(spark.read.schema(schema).parquet(source).inputFiles()) / BATCHES)
        reader = reader.option("maxFilesPerTrigger", max(files_per_batch, share))
    return reader.parquet(source)


def _run(spark: SparkSession, query_builder, checkpoint: str) -> None:
    # Stream state grows with all keys ever seen, so it is kept off the JVM heap whatever the session says.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)
    if q.exception():
        raise q.exception()


def order_lines_stream_load(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Append streamed order lines to the line table, each ``salesorderdetailid`` once; returns the table.

    A batch adds only keys that the table does not hold yet, and of the table only the keys are read for that. Each
    batch's rows are written to their own ``batch_id`` folder with overwrite, and that folder is left out of the
    comparison, so a batch replayed after a failure rewrites the same rows instead of adding or losing any.
    """
    key = "salesorderdetailid"
    target = _target(spark, "order_lines", source)
    columns = [f.name for f in schema.fields]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates([key])
        if path_exists(spark, target):
            stored = StructType([schema[key]]).add("batch_id", "long")
            loaded = (batch.sparkSession.read.schema(stored).parquet(target)
                      .where(F.col("batch_id") != batch_id).select(F.col(key).alias("_loaded")))
            new = new.join(loaded, F.col(key).eqNullSafe(F.col("_loaded")), "left_anti")
        new.select(*columns).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    stream = read_stream(spark, source, schema, files_per_batch)
    _run(spark, stream.writeStream.foreachBatch(load_batch), stream_checkpoint(spark, "order_lines", source))
    if not path_exists(spark, target):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(target).select(*columns)


def _write_state(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        load_replace(batch, target)
    return write


def daily_sales_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Running daily order counts and subtotals; a late row still updates its own day.

    Orders are de-duplicated on ``salesorderid`` in the stream state, and the per-day aggregate has no watermark,
    so a row arriving after later days is never dropped. Each batch stores the complete result as a
    new version, so readers never meet half a result.
    """
    target = _target(spark, "daily_sales", source)
    stream = read_stream(spark, source, schema, files_per_batch)
    orders = stream.dropDuplicates(["salesorderid"])
    daily = orders.groupBy(F.to_date("orderdate").alias("order_date")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("subtotal").cast("decimal(29,4)").alias("subtotal"),
        F.sum("totaldue").cast("decimal(29,4)").alias("totaldue"))
    _run(spark, daily.writeStream.outputMode("complete").foreachBatch(_write_state(target)),
         stream_checkpoint(spark, "daily_sales", source))
    return read_current(spark, target)


def medal_tally_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Running medal counts per reported country and medal type, every row counted (the export has no id)."""
    target = _target(spark, "medal_tally", source)
    stream = read_stream(spark, source, schema, files_per_batch)
    tally = stream.groupBy("country_name", "medal_type").agg(F.count(F.lit(1)).alias("medals"))
    _run(spark, tally.writeStream.outputMode("complete").foreachBatch(_write_state(target)),
         stream_checkpoint(spark, "medal_tally", source))
    return read_current(spark, target)


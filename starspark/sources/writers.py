"""Sinks: replacing, appending and insert-only loads, sorted copies and single-file CSV exports."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starspark.operators.keys import sort_columns
from starspark.session import reliable_checkpoint


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system (works for any Hadoop URI)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest complete version of the table at ``path``; None if there is none yet."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((str(f.getPath().getParent().toString()) for f in found), default=None)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of the table at ``path``."""
    return spark.read.parquet(current_version(spark, path))


def load_replace(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` (schema and contents) and return it read back.

    Each load writes a new version in its own folder, which counts once it is complete. Results that still read an
    earlier version keep working, and a stop leaves the earlier version in force. Old versions are left to the owner
    of the warehouse to remove.
    """
    target = f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return df.sparkSession.read.parquet(target)


def load_append(df: DataFrame, path: str) -> DataFrame:
    """Append rows aligned by column name to the target's schema; the target is created when missing."""
    spark = df.sparkSession
    version = current_version(spark, path)
    if version:
        target_schema = spark.read.parquet(version).schema
        aligned = df.select(*[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target_schema.fields])
        aligned.write.mode("append").parquet(version)
        return spark.read.parquet(version)
    return load_replace(df, path)


def load_incremental(df: DataFrame, path: str, keys: Sequence[str]) -> tuple[DataFrame, int]:
    """Append only rows whose ``keys`` are not yet in the target; a rerun appends nothing.

    Returns the target read back and the number of rows appended. The new rows are checkpointed before the append so
    the anti join against the target is not re-evaluated while the target changes.
    """
    spark = df.sparkSession
    fresh = df.dropDuplicates(list(keys))
    version = current_version(spark, path)
    if version:
        existing = spark.read.parquet(version).select(*keys).distinct()
        fresh = fresh.join(existing, list(keys), "left_anti").select(*df.columns)
        fresh = reliable_checkpoint(fresh)
        added = fresh.count()
        if added:
            fresh.write.mode("append").parquet(version)
        return spark.read.parquet(version), added
    loaded = load_replace(fresh, path)
    return loaded, loaded.count()


def write_sorted(df: DataFrame, path: str, order: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Write a copy range-partitioned and sorted on ``order``: files follow one another in key order, each sorted,
    which also gives tight Parquet min/max statistics for skipping. Reading the files in name order returns rows
    in order."""
    sort = sort_columns(order)
    ranged = df.repartitionByRange(num_partitions, *sort) if num_partitions else df.repartitionByRange(*sort)
    return load_replace(ranged.sortWithinPartitions(*sort), path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> DataFrame:
    """Export as comma-separated text with a header and no index column."""
    df.write.mode("overwrite").option("header", header).option("nullValue", "").csv(path)
    return df


def append_with_keys(df: DataFrame, path: str, order: Sequence[str], key: str) -> DataFrame:
    """Append rows to a keyed table, numbering them after the target's current largest key (gap-free within the
    append, in ``order``). Assumes a single writer, as a database sequence would serialise writers."""
    from starspark.operators.keys import surrogate_keys

    spark = df.sparkSession
    version = current_version(spark, path)
    last = spark.read.parquet(version).agg(F.max(key)).first()[0] if version else None
    return load_append(surrogate_keys(df, order, key, start=(last or 0) + 1), path)

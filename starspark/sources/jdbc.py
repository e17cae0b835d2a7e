"""Extract tables or queries from a relational database over JDBC, split into parallel key ranges."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_extract(spark: SparkSession, url: str, query: str, partition_column: str | None = None,
                 lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
                 properties: Mapping[str, str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """Run ``query`` (a table name or a parenthesised subquery with an alias) and return its rows.

    With a partition column and bounds, Spark issues ``num_partitions`` range queries in parallel; credentials
    come from ``properties`` supplied by the caller.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is not None:
        return spark.read.jdbc(url, query, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, query, properties=props)


def jdbc_load(df: DataFrame, url: str, table: str, mode: str = "append", properties: Mapping[str, str] | None = None,
              batch_size: int = 10000) -> None:
    """Write rows to a database table in batches (``append`` or ``overwrite``)."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)

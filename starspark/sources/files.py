"""Delimited-file sources read into declared types, with rejected rows kept aside rather than lost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | str, header: bool = True, sep: str = ",",
                   encoding: str = "UTF-8", strict: bool = True) -> DataFrame:
    """Read delimited text by a declared schema, binding fields by position (header text is ignored).

    Empty fields are NULL (Spark's reader reads a quoted empty field as NULL too), and quotes are doubled as in
    RFC 4180.
    With ``strict`` a value that does not parse to its declared type fails the read.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("multiLine", False)
            .option("enforceSchema", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = "\t", encoding: str = "UTF-8",
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Headerless delimited files bound by position; ``columns`` optionally reorders or subsets the result."""
    df = read_csv_typed(spark, path, schema, header=False, sep=sep, encoding=encoding)
    return df.select(*columns) if columns else df


def write_delimited(df: DataFrame, path: str, header: bool, sep: str = ",") -> None:
    """Write delimited text that ``read_csv_typed`` reads back value for value (NULL as an empty field)."""
    (df.write.mode("overwrite").option("header", header).option("sep", sep).option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))


def split_rejects(df: DataFrame, required: Sequence[str], empty_is_null: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(kept, rejected) rows: a row is rejected when a required field is NULL (or empty, for listed columns)."""
    missing = F.lit(False)
    for c in required:
        cond = F.col(c).isNull()
        if c in empty_is_null:
            cond = cond | (F.col(c).cast("string") == "")
        missing = missing | cond
    flagged = df.withColumn("_ss_reject", missing)
    return (flagged.where(~F.col("_ss_reject")).drop("_ss_reject"),
            flagged.where(F.col("_ss_reject")).drop("_ss_reject"))


def stage_tables(spark: SparkSession, inputs: Mapping[str, str], schemas: Mapping[str, StructType],
                 required: Mapping[str, Sequence[str]], target_root: str, header: bool = True, sep: str = ",",
                 empty_is_null: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Load each delimited input by its declared schema, quarantine rows missing required fields under their table
    name (``_quarantine/table_name=<name>``), write the typed tables, and return per table the rows loaded and
    rejected. The tables are independent, so their jobs are submitted together."""
    from concurrent.futures import ThreadPoolExecutor

    empty_is_null = dict(empty_is_null or {})

    def stage(name: str) -> tuple[str, int, int]:
        typed = read_csv_typed(spark, inputs[name], schemas[name], header=header, sep=sep)
        kept, rejected = split_rejects(typed, required.get(name, ()), empty_is_null.get(name, ()))
        kept.write.mode("overwrite").parquet(f"{target_root}/{name}")
        rejected.select(F.to_json(F.struct(*rejected.columns)).alias("row")).write.mode("overwrite").parquet(
            f"{target_root}/_quarantine/table_name={name}")
        loaded = spark.read.parquet(f"{target_root}/{name}").count()
        rejects = spark.read.parquet(f"{target_root}/_quarantine/table_name={name}").count()
        return name, loaded, rejects

    with ThreadPoolExecutor(max_workers=max(1, len(inputs))) as pool:
        counts = list(pool.map(stage, inputs))
    return spark.createDataFrame(counts, "table_name string, rows_loaded bigint, rows_rejected bigint")

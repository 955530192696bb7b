"""Batch sinks: tables, quarantines, text reports, archives and CSV tables.

Every sink writes with Spark's file committers, so a failed or retried task
leaves no partial output, and gives each output its own folder: readers of
one folder never pick up another job's files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Set rejected rows aside, with their reason, as JSON lines one can read by eye."""
    rejected.write.mode("overwrite").json(path)


def write_split(loaded: DataFrame, path: str) -> None:
    """Write a loader's output once, split into ``outcome=trades`` and ``outcome=quarantine`` folders."""
    outcome = F.when(F.col("reject_reason").isNull(), F.lit("trades")).otherwise(F.lit("quarantine"))
    loaded.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(path)


def write_text(lines: DataFrame, path: str, mode: str = "overwrite", column: str = "line") -> None:
    """Write one text line per row; the folder holds nothing but the lines."""
    lines.select(F.col(column).alias("value")).write.mode(mode).text(path)


def write_csv_table(df: DataFrame, path: str, schema: T.StructType | None = None, mode: str = "append") -> None:
    """Append rows to a headerless CSV table, narrowed to its declared ``schema`` if given."""
    out = df
    if schema is not None:
        out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    out.write.mode(mode).option("header", "false").csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headerless CSV table back with its declared schema."""
    return spark.read.schema(schema).option("header", "false").csv(path)


# Marker of a null field in staged CSV tables, so that an empty text field
# reads back as empty text rather than as null.
CSV_NULL = "\\N"


def write_staged_csv(staged: DataFrame, path: str, mode: str = "append") -> None:
    """Append staged rows to a CSV table; quotes are doubled and nulls marked, so text reads back unchanged."""
    staged.write.mode(mode).option("header", "false").option("escape", '"').option("nullValue", CSV_NULL).options(ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def read_staged_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read a CSV table written by :func:`write_staged_csv`, sub-folders included, with its declared schema.

    Only a line feed ends a row, so a carriage return in a text stays there.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .option("multiLine", "true")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .csv(path)
    )


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )

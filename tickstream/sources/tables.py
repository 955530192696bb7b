"""Readers for the three raw inputs of the trade feed, each with its declared schema.

Schemas are fixed, never inferred: a file with a column of another type fails
at read time instead of silently changing a report. Only the listed columns
are requested, so Parquet scans prune everything else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Lines of day-first trade text files, one row per line.
TICK_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# Records of a sharded record stream: payload bytes plus the stream's metadata.
TICK_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("shard_id", T.StringType()),
        T.StructField("sequence_number", T.StringType()),
        T.StructField("arrival_time", T.TimestampType()),
        T.StructField("partition_key", T.StringType()),
        T.StructField("data", T.BinaryType()),
    ]
)

# The staged trade table of one instrument: time still as text.
STAGED_TICKS_SCHEMA = T.StructType(
    [
        T.StructField("trade_ts", T.StringType()),
        T.StructField("trade_value", T.FloatType()),
        T.StructField("trade_volume", T.IntegerType()),
    ]
)

# The exchange's trading hours, one row per trading day.
TRADING_HOURS_SCHEMA = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("open_time", T.TimestampType()),
        T.StructField("close_time", T.TimestampType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    Parquet splits at row groups, so a table written as one large row group
    is read by a single task, and parsing its text would then run on one
    core. Only in that case are rows dealt round-robin to every core before
    parsing; a table of many files or row groups, the normal case at scale,
    is left as it is and costs no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_tick_lines(spark: SparkSession, path: str) -> DataFrame:
    """Trade file lines stored as a table of (file_path, line_no, value)."""
    return spread(spark.read.schema(TICK_LINES_SCHEMA).parquet(path))


def read_tick_records(spark: SparkSession, path: str) -> DataFrame:
    """Stream records stored as a table of the envelope columns and payload bytes."""
    return spread(spark.read.schema(TICK_RECORDS_SCHEMA).parquet(path))


def read_staged_ticks(spark: SparkSession, path: str) -> DataFrame:
    """The staged trade table read back with its declared schema."""
    return spread(spark.read.schema(STAGED_TICKS_SCHEMA).parquet(path))


def read_trading_hours(spark: SparkSession, path: str) -> DataFrame:
    """The exchange's trading hours with their declared schema."""
    return spark.read.schema(TRADING_HOURS_SCHEMA).parquet(path)

"""Readers of raw trade text files.

Spark's text source yields lines without their position in the file. The
line number is recovered from the order Spark reads a file in: splits by
their start offset, lines within a split in file order. Numbers are
assigned split by split (a running count over one row per split), so no
task has to hold a whole file, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_trade_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as (file_path, line_no, value), numbered from 1."""
    raw = spark.read.option("recursiveFileLookup", "true").text(path, lineSep="\n")
    lines = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_order"),
        "value",
    )
    inside = Window.partitionBy("file_path", "_split").orderBy("_order")
    numbered = lines.withColumn("_pos", F.row_number().over(inside))
    sizes = lines.groupBy("file_path", "_split").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("file_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("file_path", "_split", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return numbered.join(offsets, ["file_path", "_split"]).select(
        F.regexp_replace("file_path", "^file:", "").alias("file_path"),
        (F.col("_offset") + F.col("_pos")).cast("long").alias("line_no"),
        "value",
    )

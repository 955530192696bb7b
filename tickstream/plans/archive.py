"""An archive of trades as text that each run replaces, and its way back to typed trades.

Every run writes a version of its own, which Spark moves into place as a whole, and readers take the newest: they see the old archive or the new
one, never a mixture. Earlier versions stay on disk until their owner clears them away.
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import text as X
from tickstream.plans.file_job import archive_lines
from tickstream.streaming import stored as ST

# date, time, symbol, price and volume. Only the symbol may hold commas.
LINE = r"(?s)^([^,]*),([^,]*),(.*),([^,]*),([^,]*)$"


def replace_archive(trades: DataFrame, path: str) -> None:
    """Archive trades (symbol, ts, price, volume) in ``path``, in place of what it held."""
    lines = archive_lines(trades).select(F.lit("trades").alias("archive"), F.col("line").alias("value"))
    if lines.isEmpty():
        # A version needs a file to be seen: no trades are one empty line.
        lines = trades.sparkSession.createDataFrame([("trades", "")], lines.schema)
    ST.write_piece(lines, path, time.time_ns() // 1000, "archive", fmt="text")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Lines (``value``) of the newest archive in ``path``."""
    files = spark.read.text(path).inputFiles()
    newest = max(int(re.search(r"/batch=(\d+)/", x)[1]) for x in files)
    return spark.read.text(f"{path}/archive=trades/batch={newest}", lineSep="\n").where("value <> ''")


def restore_trades(spark: SparkSession, path: str) -> DataFrame:
    """symbol, ts, price and volume of every line of the newest archive, as often as it is there.

    A symbol may hold anything but a line feed.
    """
    date, clock, symbol, price, volume = (F.regexp_extract("value", LINE, k) for k in range(1, 6))
    return read_archive(spark, path).select(
        symbol.alias("symbol"),
        F.to_timestamp(F.concat_ws(" ", date, clock), X.REPORT_TIME).alias("ts"),
        price.cast("double").alias("price"),
        volume.cast("int").alias("volume"),
    )

"""The SQL job: named views over typed trades and their 10-second statistics.

The views are plain Spark SQL over a DataFrame registered by name, so the
same statements serve a batch table and a watermarked stream (where a
preview of ``window_stats`` shows each window once it closes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import bars as B
from tickstream.operators import ingest as I

STATS_SIZE = "10 seconds"
LIVE_DELAY_SECONDS = 5


def live_trades(records: DataFrame, size: str = STATS_SIZE) -> DataFrame:
    """Valid trades of a record stream for the ``trades`` view: copies dropped, the event time kept.

    The watermark trails the newest trade by a window and LIVE_DELAY_SECONDS, so a trade can only be dropped as late when its window
    closed that long before.
    """
    trades = I.valid_trades(I.parse_records(records))
    delayed = trades.withWatermark("trade_ts", f"{size} {LIVE_DELAY_SECONDS} seconds")
    return delayed.dropDuplicates(["shard_id", "sequence_number", "trade_ts"])


def register_trade_views(spark: SparkSession, valid_trades: DataFrame, size: str = STATS_SIZE) -> None:
    """Register ``trades`` (symbol, trade_ts, price, volume) and ``window_stats``, replacing old ones.

    ``window_stats`` holds the statistics per instrument and window of the ``trades`` view. Over a stream (see :func:`live_trades`), selecting from it gives
    each window once, when it closes.
    """
    valid_trades.select("symbol", "trade_ts", "price", "volume").createOrReplaceTempView("trades")
    trades = spark.sql("SELECT * FROM trades").withColumn("w", F.window("trade_ts", size))
    B.bars(trades, size, B.stats_measures(), window_col="w").createOrReplaceTempView("window_stats")


def preview_stream(spark: SparkSession, name: str, rows: DataFrame, checkpoint: str):
    """Start an in-memory preview of a streaming view: ``SELECT * FROM <name>`` shows rows so far.

    For looking at a stream while it runs, as one would with ``SELECT *`` on
    a stream table; the rows live in the driver's memory, so keep previews
    to closed windows of bounded streams.
    """
    return (
        rows.writeStream.format("memory")
        .queryName(name)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .start()
    )

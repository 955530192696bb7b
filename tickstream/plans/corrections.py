"""Correcting stored window totals for trades that came after their window had closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.operators import bars as B
from tickstream.operators import quality as Q
from tickstream.streaming import stored as ST

TOTALS = T.StructType().add("symbol", "string").add("window_start", "timestamp").add("window_end", "timestamp")
TOTALS = TOTALS.add("sum_price", "double").add("sum_volume", "long")


def on_time_and_complete_totals(trades: DataFrame, size: str = "5 minutes", delay_seconds: int = 5) -> DataFrame:
    """Totals per symbol and window over the trades that came in time, and over all, with the number of late ones.

    A trade is late if a record that arrived before it is ``delay_seconds`` or more past the end of its window. On-time sums without a trade are null
    (price) and 0 (volume).
    """
    seen = Q.with_newest_seen(trades).withColumn("w", F.window("trade_ts", size))
    closed = F.col("w.end") + F.make_dt_interval(secs=F.lit(delay_seconds))
    late = F.coalesce(F.col("max_seen") >= closed, F.lit(False))
    seen = seen.withColumn("late", late)
    volume = F.col("volume").cast("long")
    measures = [
        F.count_if("late").alias("late_trades"),
        F.count_if(~F.col("late")).alias("on_time_trades"),
        B.exact_sum(F.when(~F.col("late"), F.col("price"))).alias("on_time_sum_price"),
        B.exact_sum("price").alias("sum_price"),
        F.coalesce(F.sum(F.when(~F.col("late"), volume)), F.lit(0)).alias("on_time_sum_volume"),
        F.sum(volume).alias("sum_volume"),
    ]
    return B.bars(seen, size, measures, window_col="w")


def store_on_time_totals(totals: DataFrame, path: str) -> None:
    """Store what a stream with a watermark has written: windows with a trade in time."""
    rows = totals.where("on_time_trades > 0").select(
        *TOTALS.names[:3], F.col("on_time_sum_price").alias("sum_price"), F.col("on_time_sum_volume").alias("sum_volume")
    )
    ST.write_piece(rows.withColumn("day", ST.day_of("window_start")), path, 0, "day")


def correct_totals(spark: SparkSession, path: str, corrections: DataFrame, batch_id: int) -> None:
    """Write corrected totals over the stored ones; other windows stay as they are, and days without a correction are not touched.

    ``corrections``: the columns of TOTALS. A window that is not stored yet is added.
    """
    new = corrections.select(*TOTALS.names, ST.day_of("window_start").alias("day"))
    days = ST.periods_in(new, "day")
    held = ST.newest(ST.read_parts(spark, path, TOTALS, "day", days), "day", besides=batch_id)
    kept = held.drop("batch").join(new, ["symbol", "window_start"], "left_anti")
    ST.write_piece(kept.unionByName(new), path, batch_id, "day")


def read_totals(spark: SparkSession, path: str) -> DataFrame:
    """The stored totals as they stand now."""
    return ST.newest(ST.read_parts(spark, path, TOTALS, "day"), "day").select(*TOTALS.names)

"""Hours of a stream's output that are final, and statistics that are stored only then.

An hour is finished once the stream has come far enough past its end. What decides this is a small record that each
micro-batch leaves for the next: the newest time seen and the hours that are still open. So the cost of a batch does not grow with the history.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.operators import bars as B
from tickstream.operators import ingest as I
from tickstream.session import shuffle_parts
from tickstream.streaming import stored as ST

STATISTICS_SIZE = "10 seconds"
#: How far past an hour's end a trade must be: 5 seconds for late trades and a minute for the commit.
FINISH_SECONDS = 65

PROGRESS = "newest long, open map<string, long>"
MARKS = T.StructType().add("hour_start", "timestamp").add("windows", "long").add("total_trade_volume", "long")
TRADES = ["shard_id", "sequence_number", "symbol", "trade_ts", "price", "volume", "hour"]


def hours_in(rows: DataFrame, start: str, newest: Column) -> tuple[dict[str, int], int | None]:
    """The hours that a batch touches by column ``start``, each with its end, and the batch's newest time (in microseconds)."""
    end = F.unix_micros(F.date_trunc("hour", start) + F.expr("INTERVAL 1 HOUR"))
    found = rows.groupBy(ST.hour_of(start).alias("hour"), end.alias("end")).agg(F.max(F.unix_micros(newest)).alias("newest")).collect()
    return {r["hour"]: r["end"] for r in found}, max((r["newest"] for r in found), default=None)


def finish_hours(
    spark: SparkSession, path: str, batch_id: int, hours: dict[str, int], newest: int | None, seconds: int
) -> tuple[dict[str, int], set[str]]:
    """Hours that a batch finishes, and those of its own that an earlier batch had finished.

    ``hours`` and ``newest`` are as from :func:`hours_in`. An hour is finished once the newest time is ``seconds`` past its end. A batch that runs again
    gets the same answer, as it starts from what the one before it left in ``path``.
    """
    last, still_open = None, {}
    if batch_id > 0:
        last, still_open = spark.read.schema(PROGRESS).parquet(os.path.join(path, f"batch={batch_id - 1}")).first()

    def finished(by: int | None) -> set[str]:
        return {hour for hour, end in (hours | still_open).items() if by is not None and end + seconds * 1_000_000 <= by}

    earlier = finished(last)
    latest = max((x for x in (last, newest) if x is not None), default=None)
    held = {hour: end for hour, end in (hours | still_open).items() if hour not in earlier}
    done = {hour: end for hour, end in held.items() if hour in finished(latest)}
    rest = {hour: end for hour, end in held.items() if hour not in done}
    spark.createDataFrame([(latest, rest)], PROGRESS).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))
    return done, earlier


def statistics_of(trades: DataFrame) -> DataFrame:
    """10-second statistics of stored trades, copies included, each record counted once.

    Copies share their instrument and window. Dealt out by these, trades are shuffled once and added up where they lie.
    """
    windows = trades.withColumn("w", F.window("trade_ts", STATISTICS_SIZE))
    return B.bars(I.distinct_by_key(windows, shuffle_parts(trades), "symbol", "w"), STATISTICS_SIZE, B.stats_measures(), window_col="w")


def store_finished_statistics(records: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add a batch of records; store the 10-second statistics of every hour that it finishes, then mark the hour.

    In ``out_dir``: ``trades`` by hour, ``statistics`` and ``marks`` of finished hours, ``progress``. Copies of a record share their trade time and so
    their hour, where they count once. Trades of an hour that an earlier batch finished are left out.
    """
    spark = records.sparkSession
    trades = I.valid_trades(I.parse_records(records)).withColumn("hour", ST.hour_of("trade_ts")).select(*TRADES).persist()
    try:
        hours, newest = hours_in(trades, "trade_ts", F.col("trade_ts"))
        done, earlier = finish_hours(spark, os.path.join(out_dir, "progress"), batch_id, hours, newest, FINISH_SECONDS)
        ST.write_piece(trades.where(~F.col("hour").isin(list(earlier))), os.path.join(out_dir, "trades"), batch_id, "hour")
    finally:
        trades.unpersist()
    if not done:
        return
    held = ST.read_parts(spark, os.path.join(out_dir, "trades"), trades.schema, "hour", list(done)).drop("batch")
    statistics = statistics_of(held).withColumn("hour", ST.hour_of("window_start"))
    path = os.path.join(out_dir, "statistics")
    ST.write_piece(statistics, path, batch_id, "hour")
    hour_start = F.date_trunc("hour", F.min("window_start")).alias("hour_start")
    counts = [F.count("*").alias("windows"), F.sum("total_trade_volume").alias("total_trade_volume")]
    marks = ST.read_parts(spark, path, statistics.schema, "hour", list(done)).groupBy("hour").agg(hour_start, *counts)
    ST.write_piece(marks, os.path.join(out_dir, "marks"), batch_id, "hour")


def finished_hours(spark: SparkSession, out_dir: str) -> DataFrame:
    """hour_start, windows and total_trade_volume of each finished hour that has a trade."""
    return ST.read_parts(spark, os.path.join(out_dir, "marks"), MARKS, "hour").select(*MARKS.names)


def finished_statistics(spark: SparkSession, out_dir: str) -> DataFrame:
    """The statistics of all finished hours."""
    rows = spark.read.option("basePath", os.path.join(out_dir, "statistics")).parquet(os.path.join(out_dir, "statistics"))
    marks = ST.read_parts(spark, os.path.join(out_dir, "marks"), MARKS, "hour").select("hour")
    return rows.withColumn("hour", F.col("hour").cast("string")).join(marks, "hour", "left_semi").drop("hour", "batch")

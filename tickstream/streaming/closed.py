"""Windows of a stream that are handed on once, when they close, each with the bar before it.

What a stream must remember lies in tables that each micro-batch leaves for the next: the trades of windows that are still open, in which copies
of records are found, and each instrument's last bar. Both are worked on as whole tables, so no record costs a lookup of its own and no
instrument a call of its own. A batch that runs again after a failure replaces its tables, so a restart neither loses nor repeats a window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators import ingest as I
from tickstream.session import shuffle_parts

LIMIT = "closed_until long"
TRADES = ["shard_id", "sequence_number", "symbol", "trade_ts", "price", "volume"]


def piece(path: str, batch_id: int) -> str:
    """Folder of what a batch leaves in ``path``."""
    return os.path.join(path, f"batch={batch_id}")


def closed_trades(trades: DataFrame, batch_id: int, path: str, size: str, delay: str) -> DataFrame:
    """Trades of the windows that a batch closes, each record once, with their window ``w``.

    Copies of a record share its instrument and window. Dealt out by these, trades are added up to bars where they lie.
    A window closes once the newest trade is ``delay`` past its end. Trades that come later are left out, and so are copies of those that counted.
    In ``path``: the ``trades`` of windows that were open before each batch, and the ``limits`` up to which windows are closed after it.
    """
    spark = trades.sparkSession
    trades_dir, limits_dir = os.path.join(path, "trades"), os.path.join(path, "limits")
    rows, before = trades.select(*TRADES), None
    if batch_id > 0:
        before = spark.read.schema(LIMIT).parquet(piece(limits_dir, batch_id - 1)).first()[0]
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(piece(trades_dir, batch_id - 1)))
    if before is not None:
        still_open = F.col("w.end") > F.timestamp_micros(F.lit(before))
        rows = rows.withColumn("w", F.window("trade_ts", size)).where(still_open).drop("w")
    rows.write.mode("overwrite").option("compression", "zstd").parquet(piece(trades_dir, batch_id))

    held = spark.read.schema(rows.schema).parquet(piece(trades_dir, batch_id))
    newest = held.agg(F.unix_micros(F.max("trade_ts") - F.expr(f"INTERVAL {delay}"))).first()[0]
    until = max((x for x in (before, newest) if x is not None), default=None)
    spark.createDataFrame([(until,)], LIMIT).coalesce(1).write.mode("overwrite").parquet(piece(limits_dir, batch_id))
    closed = held.withColumn("w", F.window("trade_ts", size)).where(F.col("w.end") <= F.timestamp_micros(F.lit(until).cast("long")))
    return I.distinct_by_key(closed, shuffle_parts(held), "symbol", "w")


@contextmanager
def with_previous(bars: DataFrame, batch_id: int, path: str, cols: Sequence[str], keys: Sequence[str] = ("symbol",)) -> Iterator[DataFrame]:
    """A batch of closed bars with ``prev_<c>`` for each of ``cols``: the value on the key's bar before, however old.

    Each key's last bar is kept in ``path``, also over restarts.
    """
    spark = bars.sparkSession
    kept = [*keys, "window_start", *cols]
    rows = bars.withColumn("is_new", F.lit(True))
    if batch_id > 0:
        last = spark.read.schema(bars.select(*kept).schema).parquet(piece(path, batch_id - 1))
        rows = rows.unionByName(last.withColumn("is_new", F.lit(False)), allowMissingColumns=True)
    order = Window.partitionBy(*keys).orderBy("window_start")
    previous = [F.lag(c).over(order).alias(f"prev_{c}") for c in cols]
    linked = rows.select("*", *previous, F.lead("is_new").over(order).isNull().alias("is_last")).persist()
    try:
        linked.where("is_last").select(*kept).write.mode("overwrite").parquet(piece(path, batch_id))
        yield linked.where("is_new").drop("is_new", "is_last")
    finally:
        linked.unpersist()

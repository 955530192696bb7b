"""Reports of a stream in which no trade is too late.

Each micro-batch adds its trades to stored 1-minute bars, from which longer bars add up exactly, and writes anew the report rows
of the days that they change: days with new trades, and the next day of an instrument whose last bar changed, as its first bar is compared
with that one. A stream in order only ever rewrites the current day. Only bars are read back, never trades.

In ``out_dir``: ``bars`` are added to; ``ends`` (each instrument's last bars of a day), ``reports`` and ``text`` are revised, see
:mod:`tickstream.streaming.stored`. A repeated batch replaces its own pieces, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.operators import bars as B
from tickstream.operators import changes as C
from tickstream.operators import render as R
from tickstream.session import shuffle_parts
from tickstream.streaming import stored as ST

CHANGE_SIZE = "1 minute"
ALERT_SIZE = "5 minutes"
ALERT_THRESHOLD = 5.0
#: Batch number of trades from before the stream; those of the stream begin at 0.
HISTORY = -1
REPORT_ROWS = T.StructType().add("symbol", "string").add("window_start", "timestamp").add("line", "string")


def carried_previous(rows: DataFrame, ends: DataFrame, keys: Sequence[str], cols: Sequence[str], order: str = "window_start") -> DataFrame:
    """Add ``prev_<c>`` to whole days of rows: from the row before, or for a day's first from ``carry_<c>`` of ``ends``."""
    inner = Window.partitionBy(*keys, "day").orderBy(order)
    joined = rows.join(ends.select(*keys, "day", *(f"carry_{c}" for c in cols)), [*keys, "day"], "left")
    first = F.row_number().over(inner) == 1
    previous = [F.when(first, F.col(f"carry_{c}")).otherwise(F.lag(c).over(inner)).alias(f"prev_{c}") for c in cols]
    return joined.select(*rows.columns, *previous)


def revise_ends(
    spark: SparkSession, path: str, ends: DataFrame, batch_id: int, touched: Sequence[str], keys: Sequence[str], changed: DataFrame | None = None
) -> tuple[DataFrame, list[str]]:
    """Store the last values of the touched days; return every day's ``carry_<c>`` and the days whose rows change.

    ``ends``: keys, day and values, one row per key and day. ``changed`` names the keys and days with new rows, if not all of ``ends``.
    """
    cols = [c for c in ends.columns if c not in (*keys, "day")]
    ST.write_piece(ends, path, batch_id, "day")
    held = ST.newest(ST.read_parts(spark, path, ends.schema, "day"), "day")
    across = Window.partitionBy(*keys).orderBy("day") if keys else Window.orderBy("day")
    linked = held.select(*keys, "day", *(F.lag(c).over(across).alias(f"carry_{c}") for c in cols), F.lead("day").over(across).alias("next_day"))
    new = linked.where(F.col("day").isin(list(touched)))
    if changed is not None:
        new = new.join(changed, [*keys, "day"], "left_semi")
    later = {r[0] for r in new.where("next_day IS NOT NULL").select("next_day").distinct().collect()}
    return linked.drop("next_day"), sorted(later | set(touched))


# ---------------------------------------------------------------- bars that add up


def minute_bars(trades: DataFrame, time_col: str) -> DataFrame:
    """1-minute bars with all that the reports need, in a form that adds up.

    Trades are dealt out by time, so that the bars of a day can be stored without another shuffle.
    """
    price, time = F.col("price"), F.col(time_col)
    order = F.when(price.isNotNull(), F.struct((-price).alias("p"), time.alias("t")))
    measures = [
        *B.change_measures(time_col),
        F.when(F.max("price") > 0, F.min_by(time, order)).alias("peak_ts"),
        *B.sum_parts("price"),
        B.long_sum("volume").alias("sum_volume"),
    ]
    windows = trades.select("symbol", time_col, "price", "volume", F.window(time_col, CHANGE_SIZE).alias("w"))
    dealt = windows.repartitionByRange(shuffle_parts(trades), "w", "symbol")
    return B.bars(dealt, CHANGE_SIZE, measures, window_col="w").withColumn("day", ST.day_of("window_start"))


def add_up(bars: DataFrame, size: str) -> DataFrame:
    """Bars of ``size`` from the pieces of shorter ones."""
    peak = F.when(F.col("peak_ts").isNotNull(), F.struct((-F.col("max_price")).alias("p"), F.col("peak_ts").alias("t")))
    grouped = bars.groupBy("symbol", "day", F.window("window_start", size).alias("w")).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(F.max(c).alias(c) for c in ("max_price", "max_volume")),
        *(F.min(c).alias(c) for c in ("min_price", "min_volume")),
        F.min(peak)["t"].alias("peak_ts"),
        *B.added_parts(),
        F.sum("sum_volume").alias("sum_volume"),
    )
    names = [c for c in grouped.columns if c not in ("symbol", "day", "w")]
    return grouped.select("symbol", "day", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), *names)


def whole_days(bars: DataFrame) -> DataFrame:
    """1-minute bars from their pieces. All that is made of them, day by day, needs no other shuffle, and can be stored where it lies."""
    return add_up(bars.repartitionByRange(shuffle_parts(bars), "day", "symbol"), CHANGE_SIZE)


def day_ends(bars: DataFrame, dealt: bool = False) -> DataFrame:
    """What each instrument's next day is compared with: its last minute and last 5 minutes of a day. Bars may be ``dealt`` out by both already."""
    bars = bars.select("symbol", "day", "window_start", "max_price", "max_volume")
    minutes = (bars if dealt else bars.repartition("symbol", "day")).groupBy("symbol", "day", "window_start").agg(
        F.max("max_price").alias("max_price"), F.max("max_volume").alias("max_volume")
    )
    last = [F.max_by(c, "window_start").alias(c) for c in ("max_price", "max_volume")]
    fives = minutes.withColumn("w", F.window("window_start", ALERT_SIZE)).groupBy("symbol", "day", "w").agg(*last, F.max("max_price").alias("five_max_price"))
    return fives.groupBy("symbol", "day").agg(*(F.max_by(c, F.col("w.start")).alias(c) for c in ("max_price", "max_volume", "five_max_price")))


def _report_lines(minutes: DataFrame, ends: DataFrame) -> DataFrame:
    """Report lines of whole days of 1-minute bars; what these days carry over (``ends``) is one row per instrument and day."""
    fives = add_up(minutes, ALERT_SIZE)
    renamed = F.broadcast(ends.withColumnRenamed("carry_five_max_price", "carry_peak"))
    change = R.change_report_lines(C.add_changes(carried_previous(minutes, renamed, ["symbol"], ["max_price", "max_volume"])))
    peaks = carried_previous(fives.withColumn("peak", F.col("max_price")), renamed, ["symbol"], ["peak"])
    alerts = R.price_alerts_lines_one(C.fire_price_alerts(peaks.withColumnRenamed("prev_peak", "prev_max_price"), ALERT_THRESHOLD))
    totals = R.totals_lines(fives.withColumn("sum_price", B.parts_total()))
    reports = {"change": change, "alert_previous": alerts, "totals": totals}
    union = None
    for name, rows in reports.items():
        part = rows.select(F.lit(name).alias("report"), "symbol", "window_start", "line")
        union = part if union is None else union.unionByName(part)
    return union.withColumn("day", ST.day_of("window_start"))


@contextmanager
def _added(
    trades: DataFrame, batch_id: int, out_dir: str, time_col: str, release: Callable[[], None] | None = None
) -> Iterator[tuple[DataFrame, list[str], DataFrame, list[str]] | None]:
    """Add trades to the stored bars; nothing if there are none.

    Yields all 1-minute bars of the days with new trades and these days, then what each day carries over from the one before and the days whose
    report rows change. Bars of this batch are not read back; only those that other batches have stored for the same days are.
    """
    spark, bars_dir = trades.sparkSession, os.path.join(out_dir, "bars")
    with ExitStack() as held:
        with ST.kept(minute_bars(trades, time_col)) as new:
            touched = ST.periods_in(new, "day")
            if release:
                release()
            if not touched:
                yield None
                return
            ST.write_piece(new, bars_dir, batch_id, "day", dealt=True)
            before = ST.read_parts(spark, bars_dir, new.schema, "day", touched).where(F.col("batch") != batch_id).drop("batch")
            minutes = held.enter_context(ST.kept(whole_days(before.unionByName(new))))
            changed = new.select("symbol", "day").distinct()
            ends = day_ends(minutes, dealt=True)
            carried, days = revise_ends(spark, os.path.join(out_dir, "ends"), ends, batch_id, touched, ["symbol"], changed)
        yield minutes, touched, carried, days


def load_history(trades: DataFrame, out_dir: str, time_col: str = "ts") -> None:
    """Store the bars of trades from before a stream starts, so that its first bars are compared with them.

    Call it before the first start; again, with the same trades, it changes nothing. It writes no report rows.
    """
    with _added(trades, HISTORY, out_dir, time_col):
        pass


def revise_reports(
    trades: DataFrame, batch_id: int, out_dir: str, time_col: str = "ts", release: Callable[[], None] | None = None
) -> None:
    """Add a batch of trades to the bars of ``out_dir`` and write the report rows that they change anew.

    ``trades``: symbol, price, volume and ``time_col``; each trade must come in one batch only. Reports: the 1-minute change report, the 5-minute price
    alert and 5-minute totals. ``release`` is called once the trades have been read, so that a caller need not keep them any longer.
    """
    spark, rows_dir = trades.sparkSession, os.path.join(out_dir, "reports")
    with _added(trades, batch_id, out_dir, time_col, release) as added:
        if added is None:
            return
        minutes, touched, carried, days = added
        with ST.kept(carried.where(F.col("day").isin(days))) as ends:
            ST.write_piece(_report_lines(minutes, ends), rows_dir, batch_id, "day", within=["report"], dealt=True)
            later = [day for day in days if day not in touched]
            if later:
                # Days without new trades, whose first bars are now compared with other ones.
                stored = ST.read_parts(spark, os.path.join(out_dir, "bars"), minutes.schema, "day", later)
                with ST.kept(whole_days(stored)) as rest:
                    ST.write_piece(_report_lines(rest, ends), rows_dir, batch_id, "day", within=["report"], dealt=True)
    written = ST.read_parts(spark, rows_dir, REPORT_ROWS, "day", days, within=["report"]).where(F.col("batch") == batch_id)
    text = written.sortWithinPartitions("report", "day", "symbol", "window_start").select("report", "day", F.col("line").alias("value"))
    ST.write_piece(text, os.path.join(out_dir, "text"), batch_id, "day", within=["report"], fmt="text", dealt=True)


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """report, symbol, window_start and line as they stand now."""
    rows = ST.read_parts(spark, os.path.join(out_dir, "reports"), REPORT_ROWS, "day", within=["report"])
    return ST.newest(rows, "day").select("report", "symbol", "window_start", "line")


# ---------------------------------------------------------------- stored windows with the previous average


STORED_AVERAGES = T.StructType().add("window_start", "timestamp").add("window_end", "timestamp").add("avg_trade_value", "double")


def revise_previous_average(windows: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add stored windows of one series, and write the days anew in which a previous average changes."""
    spark, windows_dir = windows.sparkSession, os.path.join(out_dir, "windows")
    new = windows.select(*STORED_AVERAGES.names, ST.day_of("window_start").alias("day")).persist()
    try:
        touched = ST.periods_in(new, "day")
        if not touched:
            return
        ST.write_piece(new, windows_dir, batch_id, "day")

        def held(days: Sequence[str]) -> DataFrame:
            return ST.read_parts(spark, windows_dir, STORED_AVERAGES, "day", days).drop("batch").distinct()

        ends = held(touched).groupBy("day").agg(F.max_by("avg_trade_value", "window_start").alias("avg_trade_value"))
        carried, days = revise_ends(spark, os.path.join(out_dir, "ends"), ends, batch_id, touched, [])
        ST.write_piece(carried_previous(held(days), carried, [], ["avg_trade_value"]), os.path.join(out_dir, "rows"), batch_id, "day")
    finally:
        new.unpersist()


def read_previous_average(spark: SparkSession, out_dir: str) -> DataFrame:
    """Stored windows in full, each with the average of the nearest earlier one."""
    schema = T.StructType([*STORED_AVERAGES.fields, T.StructField("prev_avg_trade_value", T.DoubleType())])
    return ST.newest(ST.read_parts(spark, os.path.join(out_dir, "rows"), schema, "day"), "day").select(*schema.names)

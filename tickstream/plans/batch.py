"""Batch jobs over a data folder that holds the three raw trade tables.

Each function takes a session and the folder holding ``tick_lines``,
``tick_records`` and ``staged_ticks`` (Parquet), runs one report over the
whole input and returns its rows as a DataFrame. Jobs that keep what they
produce (trade tables, quarantines, CSV and text outputs) write under a fresh
run folder inside the session's shared checkpoint folder and return what
they wrote, read back.

Reports built only from maxima, minima and first or last times skip the
removal of redelivered copies: a copy carries the same values as its
original, so it cannot change those measures, and the shuffle is saved.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.operators import bars as B
from tickstream.operators import changes as C
from tickstream.operators import ingest as I
from tickstream.operators import quality as Q
from tickstream.operators import render as R
from tickstream.plans import archive as AR
from tickstream.plans import corrections as COR
from tickstream.plans import publish as PUB
from tickstream.plans.file_job import archive_lines
from tickstream.session import home_dir, run_dir, use_utc
from tickstream.sinks import files as S
from tickstream.sources import tables as T

# Settings of the file job: change report and totals per minute, price
# alerts per 5 minutes at 5%, ratio alerts with job arguments 5 minutes, 70%.
CHANGE_WINDOW = "1 minute"
TOTALS_WINDOW = "1 minute"
ALERT_WINDOW = "5 minutes"
ALERT_THRESHOLD = 5.0
RATIO_WINDOW = "5 minutes"
RATIO_THRESHOLD = 70.0
# Settings of the stream job: totals per 5 minutes; statistics per 10 seconds.
STREAM_TOTALS_WINDOW = "5 minutes"
STATS_WINDOW = "10 seconds"


# ---------------------------------------------------------------- inputs


def tick_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade file lines table of ``data_dir``."""
    use_utc(spark)
    return T.read_tick_lines(spark, T.table_path(data_dir, "tick_lines"))


def tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream records table of ``data_dir``."""
    use_utc(spark)
    return T.read_tick_records(spark, T.table_path(data_dir, "tick_records"))


def staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged trade table of ``data_dir``."""
    use_utc(spark)
    return T.read_staged_ticks(spark, T.table_path(data_dir, "staged_ticks"))


def line_trades(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Valid file trades; ``distinct=False`` keeps copies of redelivered files.

    Without de-duplication the line number is not needed and is not read.
    """
    lines = tick_lines(spark, data_dir)
    if distinct:
        return I.valid_trades(I.load_trade_lines(lines))
    return I.valid_trades(I.parse_trade_lines(lines.select("file_path", "value")))


def record_trades(spark: SparkSession, data_dir: str, distinct: bool = True) -> DataFrame:
    """Valid record trades; ``distinct=False`` keeps redelivered copies.

    Without de-duplication only the key and the payload are read.
    """
    records = tick_records(spark, data_dir)
    if distinct:
        return I.valid_trades(I.clean_tick_records(records))
    return I.valid_trades(I.parse_records(records.select("partition_key", "data")))


# ---------------------------------------------------------------- loading


def load_trade_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse trade file lines; write trades as a table and rejects to a quarantine."""
    out = run_dir(spark, "load_trade_lines")
    loaded = I.load_trade_lines(tick_lines(spark, data_dir))
    return store_loaded(spark, loaded, out)


def store_loaded(spark: SparkSession, loaded: DataFrame, out: str) -> DataFrame:
    """Write a loader's output in one pass: valid rows to ``out/outcome=trades``, rejects
    with their reason to ``out/outcome=quarantine``; return both, read back."""
    S.write_split(loaded, out)
    return spark.read.parquet(out).drop("outcome").select(*loaded.columns)


def clean_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate distinct stream records; write trades and quarantine; check the counts add up."""
    out = run_dir(spark, "clean_tick_records")
    records = tick_records(spark, data_dir)
    cleaned = I.clean_tick_records(records)
    result = store_loaded(spark, cleaned, out)
    distinct = records.select("shard_id", "sequence_number").distinct().count()
    stored = result.count()
    if stored != distinct:
        raise AssertionError(f"valid plus rejected records ({stored}) differ from distinct records ({distinct})")
    return result


def decode_record_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record as its raw envelope: payload text, arrival time, shard and sequence number."""
    return I.decode_record_envelope(tick_records(spark, data_dir))


def typed_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted record, copies kept, typed as the stream table shows it."""
    return I.typed_tick_records(tick_records(spark, data_dir))


def dedupe_tick_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (shard_id, sequence_number): redelivered copies removed."""
    return I.dedupe_records(tick_records(spark, data_dir)).select(
        "shard_id", "sequence_number", "arrival_time", "partition_key", "data"
    )


def staged_ticks_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the staged table's times; rows with an unreadable time also go to a quarantine."""
    out = run_dir(spark, "staged_ticks_typed")
    typed = I.type_staged_ticks(staged_ticks(spark, data_dir))
    path = os.path.join(out, "typed")
    S.write_table(typed, path)
    back = spark.read.parquet(path)
    S.write_quarantine(I.rejected(back), os.path.join(out, "quarantine"))
    return back


# Declared schema of the staged CSV table.
STAGED_SCHEMA = (
    "shard_id STRING, sequence_number STRING, partition_key STRING, "
    "trade_ts STRING, trade_value FLOAT, trade_volume INT"
)


def stage_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut raw payloads into a staged CSV table and read it back with its schema."""
    out = os.path.join(run_dir(spark, "stage_raw_records"), "staged")
    staged = I.stage_raw_records(tick_records(spark, data_dir))
    S.write_staged_csv(staged, out)
    return S.read_staged_csv(spark, out, STAGED_SCHEMA)


# ---------------------------------------------------------------- bars


def price_volume_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute price and volume ranges of file trades, maxima floored at zero."""
    return B.price_volume_range_bars(line_trades(spark, data_dir), "1 minute")


def bar_trade_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last file trade time per instrument and minute."""
    return B.bar_trade_span(line_trades(spark, data_dir), "1 minute")


def window_totals_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file job's 1-minute totals: sum of prices and total volume."""
    return B.window_totals(line_trades(spark, data_dir), TOTALS_WINDOW)


def window_totals_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job's 5-minute totals over record trades."""
    return B.window_totals(record_trades(spark, data_dir), STREAM_TOTALS_WINDOW, time_col="trade_ts")


def peak_price_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute peak file trade price and the earliest time it traded."""
    return B.peak_price_time(line_trades(spark, data_dir, distinct=False), ALERT_WINDOW)


def price_volume_ratio_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute sum of prices over total volume of file trades."""
    return B.price_volume_ratio_bars(line_trades(spark, data_dir), RATIO_WINDOW)


def instrument_vwap_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute volume-weighted average price of file trades."""
    return B.vwap_bars(line_trades(spark, data_dir), "1 minute")


def record_window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second value and volume statistics of record trades per instrument."""
    return B.record_window_statistics(record_trades(spark, data_dir), STATS_WINDOW, time_col="trade_ts")


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute open, high, low, close, volume and trade count of record trades."""
    return B.ohlcv_bars(record_trades(spark, data_dir), "1 minute")


def daily_instrument_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per instrument and trading day: trades, volume, price range, first and last trade."""
    return B.daily_instrument_totals(record_trades(spark, data_dir))


def staged_table_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-second statistics of the staged single-instrument table."""
    return staged_statistics(staged_ticks(spark, data_dir))


def staged_statistics(staged: DataFrame) -> DataFrame:
    """10-second statistics of the staged feed; rows with an unreadable time are left out."""
    typed = I.valid_trades(I.type_staged_ticks(staged))
    return B.bars(
        typed,
        STATS_WINDOW,
        B.stats_measures("trade_value", "trade_volume", exact=False),
        keys=(),
    )


# ---------------------------------------------------------------- comparisons


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file job's 1-minute change report."""
    return C.change_report(line_trades(spark, data_dir, distinct=False), CHANGE_WINDOW)


def record_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job's 1-minute change report, computed over all record trades."""
    return C.change_report(record_trades(spark, data_dir, distinct=False), CHANGE_WINDOW, time_col="trade_ts")


def price_alerts_previous_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute, 5% price alerts on file trades, change against the previous peak."""
    return C.price_alerts(line_trades(spark, data_dir, distinct=False), ALERT_WINDOW, ALERT_THRESHOLD, "previous")


def price_alerts_current_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same alerts, change reported against the current peak."""
    return C.price_alerts(line_trades(spark, data_dir, distinct=False), ALERT_WINDOW, ALERT_THRESHOLD, "current")


def record_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-minute, 5% price alerts on record trades."""
    return C.price_alerts(
        record_trades(spark, data_dir, distinct=False), ALERT_WINDOW, ALERT_THRESHOLD, "previous", time_col="trade_ts"
    )


def ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts on the ratio of summed prices to volume, 5-minute bars and 70%."""
    return C.ratio_alerts(line_trades(spark, data_dir), RATIO_WINDOW, RATIO_THRESHOLD)


def ratio_alert_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often ratio alerts would fire for several window sizes and thresholds."""
    return C.ratio_alert_settings(line_trades(spark, data_dir))


def late_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct stored 5-minute totals for trades that came after their window had closed; return those windows."""
    out = run_dir(spark, "late_trade_corrections")
    COR.on_time_and_complete_totals(record_trades(spark, data_dir), STREAM_TOTALS_WINDOW).write.parquet(f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    late = compared.where("late_trades > 0")
    COR.store_on_time_totals(compared, f"{out}/totals")
    COR.correct_totals(spark, f"{out}/totals", late, 1)
    return late.drop("on_time_trades")


def previous_window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged 10-second statistics with the previous window's average."""
    return C.previous_average(staged_statistics(staged_ticks(spark, data_dir)))


def alert_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price alerts counted per instrument and day, rises and falls apart."""
    return Q.alert_counts_by_day(price_alerts_previous_base(spark, data_dir))


def file_stream_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-minute bars of the file feed and the record stream side by side."""
    return Q.file_stream_bar_reconciliation(line_trades(spark, data_dir), record_trades(spark, data_dir))


# ---------------------------------------------------------------- feed quality


def shard_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and payload bytes per shard and arrival minute."""
    return Q.shard_arrival_counts(tick_records(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected inputs per feed, source and reason."""
    return Q.reject_reason_counts(
        I.clean_tick_records(tick_records(spark, data_dir)), I.load_trade_lines(tick_lines(spark, data_dir))
    )


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trade file: line counts, time range and lines out of time order."""
    return Q.feed_file_summary(I.load_trade_lines(tick_lines(spark, data_dir)))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redelivered copies and producer retries per shard."""
    return Q.redelivery_report(tick_records(spark, data_dir))


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record trades more than 5 seconds behind the newest trade seen before them."""
    return Q.late_record_report(record_trades(spark, data_dir))


def gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes of each trading session without a trade, per instrument, and the longest such gap."""
    sessions = T.read_trading_hours(spark, T.table_path(data_dir, "trading_hours"))
    return Q.gap_report(record_trades(spark, data_dir, distinct=False), sessions)


def arrival_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate arrival-delay quantiles per instrument and day."""
    return Q.arrival_latency_quantiles(record_trades(spark, data_dir))


# ---------------------------------------------------------------- report lines


def change_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change report as text lines."""
    return R.change_report_lines(change_report(spark, data_dir))


def price_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both kinds of price alert as text lines."""
    return R.price_alert_lines(
        price_alerts_previous_base(spark, data_dir), price_alerts_current_base(spark, data_dir)
    )


def totals_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1-minute totals as text lines."""
    return R.totals_lines(window_totals_1m(spark, data_dir))


def ratio_alert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratio alerts as text lines."""
    return R.ratio_alert_lines(ratio_alerts(spark, data_dir))


# ---------------------------------------------------------------- tables and sinks


def archive_parsed_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump parsed trades as comma-joined lines into the archive folder, replacing the last archive."""
    trades = line_trades(spark, data_dir)
    AR.replace_archive(trades, home_dir(spark, "trade_archive"))
    return archive_lines(trades)


def restore_trade_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the archive of the last run and read the trades back from its text."""
    archive_parsed_trades(spark, data_dir)
    return AR.restore_trades(spark, home_dir(spark, "trade_archive"))


def register_trade_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the trades and window_stats views and read window_stats through SQL."""
    from tickstream.plans.sql_job import register_trade_views as register

    register(spark, record_trades(spark, data_dir))
    return spark.sql("SELECT * FROM window_stats")


def partitioned_trade_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid record trades to a table partitioned by trade date and return the table's content.

    Every run over the same input folder writes to the same table and replaces only the dates that it has trades of.
    """
    source = hashlib.sha256(os.path.normpath(data_dir).encode()).hexdigest()[:16]
    path = os.path.join(home_dir(spark, "trades_by_date"), source)
    rows = record_trades(spark, data_dir).select(
        F.to_date("trade_ts").alias("trade_date"),
        "symbol",
        "trade_ts",
        "price",
        "volume",
        "shard_id",
        "sequence_number",
    )
    S.overwrite_partitions(rows, path, ["trade_date"])
    return spark.read.parquet(path).select(
        "trade_date", "symbol", "trade_ts", "price", "volume", "shard_id", "sequence_number"
    )


def publish_lines_as_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every line as a record; write the records partitioned by shard and read them back."""
    path = os.path.join(run_dir(spark, "publish_lines_as_records"), "records")
    PUB.write_published(PUB.publish_lines_as_records(tick_lines(spark, data_dir)), path)
    return spark.read.parquet(path).select("file_path", "line_no", "data", "partition_key", "shard", "seq", "batch")


def file_trade_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The file job: five text reports from one parse, written under a run folder."""
    from tickstream.plans.file_job import run_file_reports

    return run_file_reports(spark, tick_lines(spark, data_dir), run_dir(spark, "file_trade_reports"))

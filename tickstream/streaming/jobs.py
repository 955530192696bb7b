"""Structured Streaming jobs over the record stream and over landing folders.

Every job is a starter that attaches a transformation, a sink and a checkpoint
to a streaming DataFrame. The batch operators are reused unchanged; only late
rows, copies and the previous bar are treated differently on a stream:

* redelivered records are found among stored keys of their arrival hour, so the cleaning, staging and
  report jobs drop no record as late (:mod:`tickstream.streaming.stored`, :mod:`tickstream.streaming.revised`);
* in the other jobs a bar is emitted once, when the newest trade is 5 seconds past the end of its window. Copies are found
  among the trades of open windows, and the previous bar among each instrument's last ones (:mod:`tickstream.streaming.closed`).

Outputs are written by ``foreachBatch`` into one folder per micro-batch id,
replacing that folder if the batch runs again after a failure, so a restart
from the checkpoint neither loses nor repeats rows.

A bounded replay (a folder of recorded records read with
``trigger(availableNow=True)``) ends with the end-of-input record of
:mod:`tickstream.streaming.replay`; it moves the watermark past every
open window, so the last windows are emitted too.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_
from pyspark.sql.streaming import StreamingQuery

from tickstream.functions import parse as P

from tickstream.operators import bars as B
from tickstream.operators import changes as C
from tickstream.operators import ingest as I
from tickstream.session import use_utc
from tickstream.sinks import files as S
from tickstream.sources import tables as T
from tickstream.streaming import closed, finished
from tickstream.streaming import revised
from tickstream.streaming.previous import use_rocksdb
from tickstream.streaming.stored import first_deliveries, kept

# Delay of the trade-time watermark: trades up to 5 seconds out of order count.
TRADE_DELAY = "5 seconds"
STATS_SIZE = "10 seconds"
# Checkpoint interval of the statistics table and the delay before an hour
# of it is marked finished.
TABLE_INTERVAL = "1 minute"
FINISH_DELAY_SECONDS = 60

# Declared schema of the statistics CSV table: value measures narrowed to FLOAT.
STATS_TABLE_SCHEMA = T_.StructType(
    [
        T_.StructField("symbol", T_.StringType()),
        T_.StructField("window_start", T_.TimestampType()),
        T_.StructField("window_end", T_.TimestampType()),
        T_.StructField("avg_trade_value", T_.FloatType()),
        T_.StructField("max_trade_value", T_.FloatType()),
        T_.StructField("min_trade_value", T_.FloatType()),
        T_.StructField("total_trade_value", T_.FloatType()),
        T_.StructField("avg_trade_volume", T_.IntegerType()),
        T_.StructField("max_trade_volume", T_.IntegerType()),
        T_.StructField("min_trade_volume", T_.IntegerType()),
        T_.StructField("total_trade_volume", T_.LongType()),
    ]
)

# Schema of stored 10-second statistics of one feed, read back as a stream;
# DOUBLE values print exactly in CSV, so the round trip loses nothing.
STORED_STATS_SCHEMA = T_.StructType(
    [
        T_.StructField(f.name, T_.DoubleType() if isinstance(f.dataType, T_.FloatType) else f.dataType)
        for f in STATS_TABLE_SCHEMA.fields
        if f.name != "symbol"
    ]
)


# ---------------------------------------------------------------- sources


def read_record_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = 1,
    spread: int | None = None,
    start_at=None,
    **options: str,
) -> DataFrame:
    """Stream records from files in ``path``, oldest file first.

    Live connectors (Kafka and similar record streams) deliver the same
    envelope; map their columns to ``shard_id, sequence_number,
    arrival_time, partition_key, data`` and pass the result to the jobs
    below. ``spread`` deals each micro-batch round-robin over that many
    tasks, for sources that deliver a batch in fewer splits than there are
    cores (a replay of large files). ``start_at`` (a UTC time) skips records
    that arrived earlier: a file source has no "latest" position, and a fixed
    cut-off keeps the same records out on every restart.
    """
    reader = spark.readStream.format(fmt).schema(T.TICK_RECORDS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.options(**options).load(path)
    if start_at is not None:
        records = records.where(F.col("arrival_time") >= F.lit(start_at).cast("timestamp"))
    return records.repartition(spread) if spread else records


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Stream lines of trade text files landing in ``path`` (nested folders included).

    Yields ``file_path`` (the file's path) and ``value`` (the line).
    """
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(path)
    return lines.select(F.regexp_replace(F.col("_metadata.file_path"), "^file:", "").alias("file_path"), "value")


# ---------------------------------------------------------------- transformations


def delivered_trades(records: DataFrame) -> DataFrame:
    """Valid trades of a record stream, redelivered copies included.

    For bars of maxima, minima and first or last times, which a copy cannot change: no key of a record is kept in
    state, and trades are added up to bars before they are shuffled.
    """
    return I.valid_trades(I.parse_records(records.select("partition_key", "data")))


def watermarked_trades(records: DataFrame, delay: str = TRADE_DELAY) -> DataFrame:
    """Valid trades of a record stream, redelivered copies included, with all that tells copies apart."""
    return I.valid_trades(I.parse_records(records)).withWatermark("trade_ts", delay)


# ---------------------------------------------------------------- sinks


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start queries inside this block with ``n`` state partitions.

    A query fixes its number of state partitions (the shuffle partitions of
    its stateful steps) when it first starts and keeps it across restarts;
    each micro-batch commits one state store per partition and operator. Size
    it to the state, not to the session's batch jobs.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_batches(
    rows: DataFrame,
    write: Callable[[DataFrame, str], None],
    out_dir: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``rows`` in append mode; ``write(batch, folder)`` stores each micro-batch.

    ``folder`` is ``out_dir/batch=<id>``: a batch that runs again after a
    failure overwrites its own folder, so the output holds each row once.
    ``partitions`` sets the query's state partitions (see :func:`state_partitions`).
    Times are rendered and truncated in UTC, so the session's zone is set to UTC.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write(batch, os.path.join(out_dir, f"batch={batch_id}"))

    return start_each(rows, each, checkpoint, available_now, interval, name, partitions)


def start_each(
    rows: DataFrame,
    each: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = False,
    interval: str | None = None,
    name: str | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Start ``rows`` in append mode; ``each(batch, batch_id)`` must leave the same output if a batch runs again.

    State is kept in RocksDB, so that it need not fit into the executors' heap.
    """
    use_utc(rows.sparkSession)
    use_rocksdb(rows.sparkSession)
    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(each)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    with state_partitions(rows.sparkSession, partitions):
        return writer.start()


def parquet_writer(batch: DataFrame, folder: str) -> None:
    """Store one micro-batch as Parquet, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(folder)


def report_writer(text_dir: str) -> Callable[[DataFrame, str], None]:
    """Store report rows as Parquet and their lines as text under ``text_dir``."""

    def write(batch: DataFrame, folder: str) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(folder)
            S.write_text(batch, os.path.join(text_dir, os.path.basename(folder)))
        finally:
            batch.unpersist()

    return write


def split_writer(trades_dir: str, quarantine_dir: str) -> Callable[[DataFrame, str], None]:
    """Store valid rows in ``trades_dir`` and rejects, with their reason, in ``quarantine_dir``. They are read twice, so callers keep them."""

    def write(batch: DataFrame, folder: str) -> None:
        part = os.path.basename(folder)
        I.valid_trades(batch).write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(trades_dir, part))
        I.rejected(batch).write.mode("overwrite").parquet(os.path.join(quarantine_dir, part))

    return write


# ---------------------------------------------------------------- whole jobs


def run_to_end(queries: list[StreamingQuery]) -> None:
    """Wait for bounded queries to finish; raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def start_compared(
    bars: DataFrame, cols: Sequence[str], report: Callable[[DataFrame], DataFrame], out_dir: str, checkpoint: str, **trigger
) -> StreamingQuery:
    """Store ``report`` of closed bars that carry ``prev_<c>`` for each of ``cols``; each key's last bar is kept beside the checkpoint."""

    def each(batch: DataFrame, batch_id: int) -> None:
        with closed.with_previous(batch, batch_id, f"{checkpoint}-previous", cols) as rows:
            parquet_writer(report(rows), closed.piece(out_dir, batch_id))

    return start_each(bars, each, checkpoint, **trigger)


def start_windows(
    records: DataFrame, size: str, write: Callable[[DataFrame, int], None], checkpoint: str, delay: str = TRADE_DELAY, **trigger
) -> StreamingQuery:
    """Call ``write(trades, batch_id)`` with the trades of the windows (``w``) that each micro-batch closes, each record once.

    Trades of open windows are kept beside the checkpoint.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        write(closed.closed_trades(batch, batch_id, f"{checkpoint}-open", size, delay), batch_id)

    return start_each(watermarked_trades(records, delay), each, checkpoint, **trigger)


def start_change_report(records: DataFrame, out_dir: str, checkpoint: str, size: str = "1 minute", **trigger) -> StreamingQuery:
    """Keep the 1-minute change report of a record stream in ``out_dir``."""
    b = B.bars(delivered_trades(records), size, B.change_measures("trade_ts"), time_col="trade_ts", delay=TRADE_DELAY)
    return start_compared(b, ["max_price", "max_volume"], C.add_changes, out_dir, checkpoint, **trigger)


def start_price_alerts(
    records: DataFrame, out_dir: str, checkpoint: str, size: str = "5 minutes", threshold: float = 5.0, base: str = "previous", **trigger
) -> StreamingQuery:
    """Raise 5-minute, 5% price alerts of a record stream into ``out_dir``; the previous peak advances on every bar."""
    peaks = B.alert_bars(delivered_trades(records), size, time_col="trade_ts", delay=TRADE_DELAY)
    return start_compared(peaks, ["max_price"], lambda b: C.fire_price_alerts(b, threshold, base), out_dir, checkpoint, **trigger)


def start_ratio_alerts(
    records: DataFrame, out_dir: str, checkpoint: str, size: str = "5 minutes", threshold: float = 70.0, **trigger
) -> StreamingQuery:
    """Raise 5-minute, 70% ratio alerts of a record stream into ``out_dir``; the previous ratio advances on every bar."""

    def write(trades: DataFrame, batch_id: int) -> None:
        b = B.ratio_bars(trades, size, time_col="trade_ts", window_col="w")
        with closed.with_previous(b, batch_id, f"{checkpoint}-previous", ["ratio"]) as rows:
            parquet_writer(C.fire_ratio_alerts(rows, threshold), closed.piece(out_dir, batch_id))

    return start_windows(records, size, write, checkpoint, **trigger)


def start_window_totals(records: DataFrame, out_dir: str, checkpoint: str, size: str = "5 minutes", **trigger) -> StreamingQuery:
    """Emit 5-minute price sums and volume totals of a record stream into ``out_dir`` as windows close."""

    def write(trades: DataFrame, batch_id: int) -> None:
        parquet_writer(B.bars(trades, size, B.totals_measures("trade_ts"), window_col="w"), closed.piece(out_dir, batch_id))

    return start_windows(records, size, write, checkpoint, **trigger)


def start_previous_average(records: DataFrame, out_dir: str, checkpoint: str, size: str = STATS_SIZE, **trigger) -> StreamingQuery:
    """10-second statistics with the previous window's average, per instrument, into ``out_dir``."""

    def write(trades: DataFrame, batch_id: int) -> None:
        b = B.bars(trades, size, B.stats_measures(), window_col="w")
        with closed.with_previous(b, batch_id, f"{checkpoint}-previous", ["avg_trade_value"]) as rows:
            parquet_writer(rows, closed.piece(out_dir, batch_id))

    return start_windows(records, size, write, checkpoint, **trigger)


def start_clean_records(records: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Clean a record stream: trades to ``out_dir/trades``, rejects to ``out_dir/quarantine``.

    Each record counts once, however late it is first delivered and however often again.
    """
    write = split_writer(os.path.join(out_dir, "trades"), os.path.join(out_dir, "quarantine"))

    def each(batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch, batch_id, os.path.join(out_dir, "delivered"), I.parse_records) as rows:
            write(rows, f"batch={batch_id}")

    return start_each(records, each, checkpoint, **trigger)


def start_stream_reports(records: DataFrame, out_dir: str, since=None, **trigger) -> StreamingQuery:
    """The stream job: change report, 5-minute price alert and 5-minute totals from one query that parses each record once.

    Keeps what :func:`start_clean_records` does in ``out_dir/records`` and the reports, which late trades revise, in ``out_dir``
    (:mod:`tickstream.streaming.revised`); read them with ``revised.read_reports``. To go on where stored history ends, call ``revised.load_history``
    first and pass its end (a UTC time) as ``since``: only trades from then on count in the reports.
    """
    records_dir = os.path.join(out_dir, "records")
    write = split_writer(os.path.join(records_dir, "trades"), os.path.join(records_dir, "quarantine"))

    def each(batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch, batch_id, os.path.join(records_dir, "delivered"), I.parse_records) as rows:
            write(rows, f"batch={batch_id}")
        trades = batch.sparkSession.read.parquet(os.path.join(records_dir, "trades", f"batch={batch_id}"))
        if since is not None:
            trades = trades.where(F.col("trade_ts") >= F.lit(since).cast("timestamp"))
        revised.revise_reports(trades, batch_id, out_dir, "trade_ts")

    return start_each(records, each, os.path.join(out_dir, "_checkpoint"), **trigger)


PUBLISHED_SCHEMA = "file_path STRING, line_no BIGINT, data BINARY, partition_key STRING, shard INT, seq BIGINT, batch BIGINT"


def read_published_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream records that :mod:`tickstream.plans.publish` wrote, in whatever order their shards deliver them."""
    return spark.readStream.schema(PUBLISHED_SCHEMA).parquet(path)


def start_published_reports(published: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """The stream job's three reports over trade lines published as JSON strings.

    Trades go to ``out_dir/lines/trades``, rejected lines to ``out_dir/lines/quarantine``; the reports are as in :func:`start_stream_reports`.
    """
    lines_dir = os.path.join(out_dir, "lines")
    write = split_writer(os.path.join(lines_dir, "trades"), os.path.join(lines_dir, "quarantine"))

    def each(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("file_path", "line_no", P.json_string_value(P.utf8_text(F.col("data"))).alias("value"))
        with ExitStack() as parsed:
            rows = parsed.enter_context(kept(I.parse_trade_lines(lines)))
            write(rows, f"batch={batch_id}")
            revised.revise_reports(I.valid_trades(rows), batch_id, out_dir, release=parsed.close)

    return start_each(published, each, os.path.join(out_dir, "_checkpoint"), **trigger)


# ---------------------------------------------------------------- file job on a landing folder


def start_line_change_report(
    lines: DataFrame, out_dir: str, checkpoint: str, size: str = "1 minute", delay: str = "0 seconds", **trigger
) -> StreamingQuery:
    """Keep the file job's change report over a landing folder of trade files in ``out_dir``.

    The zero default delay is the in-order watermark of files written in
    time order. Copies of a line do not change maxima, minima or times, so
    no de-duplication state is kept.
    """
    trades = I.valid_trades(I.parse_trade_lines(lines))
    b = B.bars(trades, size, B.change_measures("ts"), time_col="ts", delay=delay)
    return start_compared(b, ["max_price", "max_volume"], C.add_changes, out_dir, checkpoint, **trigger)


def start_archive(lines: DataFrame, folder: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append parsed trades of a line stream as comma-joined text to a new archive folder."""
    from tickstream.plans.file_job import archive_lines

    use_utc(lines.sparkSession)
    rows = archive_lines(I.valid_trades(I.parse_trade_lines(lines))).select(F.col("line").alias("value"))
    writer = rows.writeStream.format("text").outputMode("append").option("checkpointLocation", checkpoint)
    if trigger.get("available_now"):
        writer = writer.trigger(availableNow=True)
    with state_partitions(lines.sparkSession, trigger.get("partitions")):
        return writer.start(folder)


# ---------------------------------------------------------------- SQL job: statistics table


def statistics_table_writer(table_dir: str, finished_dir: str) -> Callable[[DataFrame, str], None]:
    """Store closed windows as Parquet rows and in a FLOAT CSV table; mark finished hours.

    An hour of the table is finished once a window ending at least one
    minute after the hour has been emitted (emitted windows are closed, so
    the watermark has passed them). Each batch lists the hours it finished,
    once each, under ``finished_dir/hours``, and leaves its progress for the
    next one (:mod:`tickstream.streaming.finished`). All outputs live in
    per-batch folders that a repeated batch overwrites.
    """

    def write(batch: DataFrame, folder: str) -> None:
        spark = batch.sparkSession
        part = os.path.basename(folder)
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(folder)
            S.write_csv_table(batch, os.path.join(table_dir, part), STATS_TABLE_SCHEMA, mode="overwrite")
            hours, newest = finished.hours_in(batch, "window_start", F.col("window_end"))
        finally:
            batch.unpersist()
        progress = os.path.join(finished_dir, "progress")
        done, _ = finished.finish_hours(spark, progress, int(part.split("=")[1]), hours, newest, FINISH_DELAY_SECONDS)
        ends = spark.createDataFrame([(end,) for end in done.values()], "end long")
        start = F.timestamp_micros("end") - F.expr("INTERVAL 1 HOUR")
        ends.select(start.alias("hour")).write.mode("overwrite").parquet(os.path.join(finished_dir, "hours", part))

    return write


def start_statistics_table(
    records: DataFrame,
    out_dir: str,
    available_now: bool = False,
    interval: str = TABLE_INTERVAL,
    partitions: int | None = None,
) -> StreamingQuery:
    """The SQL job: 10-second statistics per instrument appended to a CSV table.

    Writes ``out_dir/rows`` (DOUBLE measures), ``out_dir/table`` (CSV, FLOAT
    measures), ``out_dir/finished`` (hour markers) and checkpoints every
    ``interval`` to ``out_dir/_checkpoint``.
    """
    store = statistics_table_writer(os.path.join(out_dir, "table"), os.path.join(out_dir, "finished"))

    def write(trades: DataFrame, batch_id: int) -> None:
        store(B.bars(trades, STATS_SIZE, B.stats_measures(), window_col="w"), closed.piece(os.path.join(out_dir, "rows"), batch_id))

    return start_windows(
        records,
        STATS_SIZE,
        write,
        os.path.join(out_dir, "_checkpoint"),
        available_now=available_now,
        interval=None if available_now else interval,
        partitions=partitions,
    )


def start_finished_statistics(records: DataFrame, out_dir: str, **trigger) -> StreamingQuery:
    """Keep the 10-second statistics of a record stream by hour, each hour stored once it is final.

    Read the hours with ``finished.finished_hours`` and their rows with ``finished.finished_statistics``.
    """
    if not trigger.get("available_now"):
        trigger.setdefault("interval", TABLE_INTERVAL)

    def each(batch: DataFrame, batch_id: int) -> None:
        finished.store_finished_statistics(batch, batch_id, out_dir)

    return start_each(records, each, os.path.join(out_dir, "_checkpoint"), **trigger)


# ---------------------------------------------------------------- staged table and second stage


def start_stage_raw_records(records: DataFrame, table_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Append staged rows of a record stream to a CSV table, each record once; the keys seen are kept beside the checkpoint."""

    def each(batch: DataFrame, batch_id: int) -> None:
        with first_deliveries(batch, batch_id, f"{checkpoint}-delivered") as new:
            S.write_staged_csv(I.stage_raw_records(new), os.path.join(table_dir, f"batch={batch_id}"), mode="overwrite")

    return start_each(records, each, checkpoint, **trigger)


def read_stored_statistics(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored statistics CSV table back with its declared schema."""
    reader = spark.readStream.schema(STORED_STATS_SCHEMA).option("header", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(path)


def start_stored_previous_average(stored: DataFrame, out_dir: str, checkpoint: str, **trigger) -> StreamingQuery:
    """Second stage: stored windows with the previous window's average, in whatever order their files come.

    Read the result with ``revised.read_previous_average``.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        revised.revise_previous_average(batch, batch_id, out_dir)

    return start_each(stored, each, checkpoint, **trigger)

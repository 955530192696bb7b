"""Feed monitoring: load, quality, redelivery, lateness and latency of the inputs.

These reports watch the feeds rather than the market. Every one is a
distributed aggregate; the few that need an order (lines out of time order,
records later than the newest trade already seen) cut the order into
segments, work inside each segment in parallel and carry one value per
segment across, so no task ever holds a whole file or the whole stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators import bars as B
from tickstream.operators import changes as C
from tickstream.operators.ingest import dedupe_records

# Lines per segment when a file's lines are compared with their predecessor.
LINE_SEGMENT = 1_000_000
# Arrival-time segment when records are compared with all earlier records:
# short enough that one segment's records fit a task, long enough that the
# per-segment maxima (one row per segment) stay few.
ARRIVAL_SEGMENT = "10 seconds"


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microsecond fractions, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def shard_arrival_counts(records: DataFrame, size: str = "1 minute") -> DataFrame:
    """Records and payload bytes per shard and arrival minute, copies counted once."""
    distinct = dedupe_records(records)
    grouped = distinct.groupBy("shard_id", F.window("arrival_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.octet_length("data").cast("long")).alias("bytes"),
    )
    return grouped.select("shard_id", F.col("w.start").alias("minute_start"), "records", "bytes")


def reject_reason_counts(clean_records: DataFrame, loaded_lines: DataFrame) -> DataFrame:
    """Accepted and rejected inputs per feed, source (shard or file) and reason ('ok' if valid)."""
    records = clean_records.select(
        F.lit("records").alias("feed"),
        F.col("shard_id").alias("source"),
        F.coalesce("reject_reason", F.lit("ok")).alias("reason"),
    )
    lines = loaded_lines.select(
        F.lit("lines").alias("feed"),
        F.col("file_path").alias("source"),
        F.coalesce("reject_reason", F.lit("ok")).alias("reason"),
    )
    return records.unionByName(lines).groupBy("feed", "source", "reason").agg(F.count(F.lit(1)).alias("row_count"))


def feed_file_summary(loaded_lines: DataFrame, segment_lines: int = LINE_SEGMENT) -> DataFrame:
    """Per file: line counts, valid and rejected lines, trade time range, lines out of order.

    ``out_of_order`` counts valid lines whose time is earlier than that of the
    nearest preceding valid line. Lines are compared in blocks of
    ``segment_lines`` so a very large file is spread over many tasks.
    """
    valid = loaded_lines.where(F.col("reject_reason").isNull()).select("file_path", "line_no", "ts")
    with_prev = C.with_previous(
        valid,
        ["ts"],
        keys=["file_path"],
        order="line_no",
        segment_col=F.floor(F.col("line_no") / F.lit(segment_lines)),
    )
    disorder = with_prev.groupBy("file_path").agg(
        F.count(F.when(F.col("ts") < F.col("prev_ts"), 1)).alias("out_of_order")
    )
    # The symbol follows from the path, so grouping by both keeps one row per file.
    counts = loaded_lines.groupBy("file_path", "symbol").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("valid"),
        F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return counts.join(disorder, "file_path", "left").select(
        "file_path",
        "symbol",
        "lines",
        "valid",
        "rejected",
        "first_ts",
        "last_ts",
        F.coalesce("out_of_order", F.lit(0).cast("long")).alias("out_of_order"),
    )


def redelivery_report(records: DataFrame) -> DataFrame:
    """Per shard: records, distinct records, redelivered copies and producer retry copies.

    A retry copy is a distinct record whose key and payload bytes equal those
    of another distinct record of the shard with a smaller sequence number:
    a group of k equal (key, payload) records holds k - 1 of them.
    """
    raw = records.groupBy("shard_id").agg(F.count(F.lit(1)).alias("records"))
    distinct = dedupe_records(records)
    per_payload = distinct.groupBy("shard_id", "partition_key", "data").agg(F.count(F.lit(1)).alias("_k"))
    retries = per_payload.groupBy("shard_id").agg(
        F.sum(F.col("_k")).alias("distinct_records"),
        F.sum(F.col("_k") - 1).alias("retry_copies"),
    )
    return raw.join(retries, "shard_id", "left").select(
        "shard_id",
        "records",
        F.coalesce("distinct_records", F.lit(0).cast("long")).alias("distinct_records"),
        (F.col("records") - F.coalesce("distinct_records", F.lit(0).cast("long"))).alias("redelivered"),
        F.coalesce("retry_copies", F.lit(0).cast("long")).alias("retry_copies"),
    )


def with_newest_seen(valid_records: DataFrame, segment: str = ARRIVAL_SEGMENT) -> DataFrame:
    """Add ``max_seen``, the newest trade time among all records that arrived strictly earlier.

    Order is arrival time, then shard and sequence number. It is cut into
    arrival-time segments: a running maximum runs inside each segment in
    parallel, and each segment starts from the maximum of all earlier
    segments, found over one row per segment.
    """
    seg = F.window("arrival_time", segment).start
    cut = valid_records.withColumn("_seg", seg)
    order = Window.partitionBy("_seg").orderBy("arrival_time", "shard_id", "sequence_number")
    running = cut.select(
        "*",
        F.max("trade_ts").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_in"),
        F.max("trade_ts").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_seg_max"),
    )
    # One row per segment; both uses of the windowed rows share its shuffle.
    per_seg = running.groupBy("_seg").agg(F.max("_seg_max").alias("_seg_max"))
    before = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_seg.select("_seg", F.max("_seg_max").over(before).alias("_carry"))
    joined = running.join(carry, "_seg", "left")
    return joined.select(*valid_records.columns, F.greatest(F.col("_in"), F.col("_carry")).alias("max_seen"))


def late_record_report(
    valid_records: DataFrame, delay_seconds: float = 5.0, segment: str = ARRIVAL_SEGMENT
) -> DataFrame:
    """Valid records whose trade time lags the newest trade time seen before them."""
    out = with_newest_seen(valid_records, segment).select(
        "shard_id",
        "sequence_number",
        "symbol",
        "trade_ts",
        "arrival_time",
        "max_seen",
        seconds_between(F.col("max_seen"), F.col("trade_ts")).alias("lag_seconds"),
    )
    return out.where(F.col("lag_seconds") > delay_seconds)


def arrival_latency_quantiles(valid_records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of arrival delay per symbol and trade date.

    Uses Spark's mergeable quantile sketch: each map task summarises its
    rows and only sketches are shuffled, so a hot instrument-day costs no
    more than a cold one. With the default ``accuracy`` a returned value's
    rank is within 1/10,000 of the group size from the exact rank.
    """
    latency = seconds_between(F.col("arrival_time"), F.col("trade_ts"))
    grouped = valid_records.select(
        "symbol", F.to_date("trade_ts").alias("trade_date"), latency.alias("_latency")
    ).groupBy("symbol", "trade_date")
    q = grouped.agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("_latency", [0.5, 0.9, 0.99], accuracy).alias("_q"),
        F.max("_latency").alias("max_seconds"),
    )
    return q.select(
        "symbol",
        "trade_date",
        "records",
        F.col("_q")[0].alias("p50_seconds"),
        F.col("_q")[1].alias("p90_seconds"),
        F.col("_q")[2].alias("p99_seconds"),
        "max_seconds",
    )


def alert_counts_by_day(alerts: DataFrame) -> DataFrame:
    """Per symbol and UTC date of the bar: alerts, rises, falls and the largest move."""
    return alerts.groupBy("symbol", F.to_date("window_start").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(F.col("pct") > 0, 1)).alias("rises"),
        F.count(F.when(F.col("pct") < 0, 1)).alias("falls"),
        F.max(F.abs("pct")).alias("max_abs_pct"),
    )


def file_stream_bar_reconciliation(line_trades: DataFrame, record_trades: DataFrame, size: str = "1 minute") -> DataFrame:
    """1-minute bars of the same instrument from the file feed and the record stream, side by side."""
    lines = B.bars(
        line_trades,
        size,
        [
            F.count(F.lit(1)).alias("line_trades"),
            B.long_sum("volume").alias("line_volume"),
            F.max("price").alias("line_max_price"),
        ],
    ).drop("window_end")
    records = B.bars(
        record_trades,
        size,
        [
            F.count(F.lit(1)).alias("record_trades"),
            B.long_sum("volume").alias("record_volume"),
            F.max("price").alias("record_max_price"),
        ],
        time_col="trade_ts",
    ).drop("window_end")
    both = lines.join(records, ["symbol", "window_start"], "full_outer")
    zero = F.lit(0).cast("long")
    return both.select(
        "symbol",
        "window_start",
        F.coalesce("line_trades", zero).alias("line_trades"),
        F.coalesce("record_trades", zero).alias("record_trades"),
        F.coalesce("line_volume", zero).alias("line_volume"),
        F.coalesce("record_volume", zero).alias("record_volume"),
        "line_max_price",
        "record_max_price",
    )


def gap_report(trades: DataFrame, sessions: DataFrame, time_col: str = "trade_ts") -> DataFrame:
    """Per symbol and trading day: minutes of the session without a trade, and the longest run of them.

    ``sessions``: trade_date, open_time, close_time. The minutes counted lie wholly inside the session. Each symbol that ever trades has a row
    for every day. Trades shrink to one row per symbol and minute before anything else, so a day of a symbol is at most as many rows as it has
    minutes, and gaps are the steps between neighbours.
    """
    minute = F.floor(F.unix_seconds(time_col) / 60)
    traded = trades.select("symbol", minute.alias("minute")).distinct()
    first, end = F.ceil(F.unix_micros("open_time") / 60_000_000), F.floor(F.unix_micros("close_time") / 60_000_000)
    days = sessions.select("trade_date", first.alias("first"), end.alias("end")).distinct()
    days = days.withColumn("end", F.greatest("first", "end"))
    # The report itself has a row for each pair of these; the calendar has one row a day.
    closing = traded.select("symbol").distinct().crossJoin(days).withColumn("minute", F.col("end"))
    inside = traded.join(F.broadcast(days), (F.col("minute") >= F.col("first")) & (F.col("minute") < F.col("end")))
    order = Window.partitionBy("symbol", "trade_date").orderBy("minute")
    before = F.coalesce(F.lag("minute").over(order), F.col("first") - 1)
    steps = inside.select(closing.columns).union(closing).select("*", (before + 1).alias("start"), (F.col("minute") - before - 1).alias("gap"))
    longest = F.max(F.struct("gap", (-F.col("start")).alias("start")))
    found = steps.groupBy("symbol", "trade_date").agg(
        F.max(F.col("end") - F.col("first")).alias("session_minutes"), F.sum("gap").alias("gap_minutes"), longest.alias("longest")
    )
    return found.select(
        "symbol",
        "trade_date",
        "session_minutes",
        "gap_minutes",
        F.col("longest.gap").alias("longest_gap_minutes"),
        F.when(F.col("longest.gap") > 0, F.timestamp_seconds(-F.col("longest.start") * 60)).alias("longest_gap_start"),
    )

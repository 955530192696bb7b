"""Tumbling-window aggregates of trades ("bars").

A bar is one key's trades inside one epoch-aligned, half-open window
``[window_start, window_end)``; windows without trades produce no row. All
measures are built-in aggregate expressions, so Spark plans a partial
aggregate before the shuffle on (key, window) and a final one after it: the
shuffle carries one row per bar and map task, however many trades a hot
instrument has, and a hot instrument's rows spread over its windows.

Prices are summed exactly as decimals and the sum is rounded to double at the end, so the
result does not depend on the order in which partitions add.
The same functions work on a watermarked stream (append mode emits a bar
once its window closes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Types for summing prices: 28 integer and 10 fractional digits for usual ones, and what lies below or above apart.
EXACT_PRICE = "decimal(38,10)"
EXACT_REST = "decimal(38,30)"
EXACT_LARGE = "decimal(38,0)"
LARGE_PRICE = 1e18
# No decimal has room for sums of prices from here on. They add up as doubles.
HUGE_PRICE = 1e30
# A price to multiply by a volume: the product of both has 38 digits, 10 of them fractional.
EXACT_FACTOR = "decimal(27,10)"
LARGE_FACTOR = 1e15

# Columns of a price sum that is still to be added to others.
SUM_PARTS = ("sum_usual", "sum_rest", "sum_large", "sum_huge")


def sum_parts(col: str | Column) -> list[Column]:
    """The sum of a double column in parts (SUM_PARTS) that add up exactly, as from small windows to large ones."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    size = F.abs(c)
    usual = F.when(size < LARGE_PRICE, c).cast(EXACT_PRICE)
    parts = (
        F.sum(usual),
        F.sum((c - usual.cast("double")).cast(EXACT_REST)),
        F.sum(F.when((size >= LARGE_PRICE) & (size < HUGE_PRICE), c).cast(EXACT_LARGE)),
        F.sum(F.when(size >= HUGE_PRICE, c)),
    )
    return [part.alias(name) for part, name in zip(parts, SUM_PARTS, strict=True)]


def added_parts() -> list[Column]:
    """Sums of SUM_PARTS over several rows, as such parts again."""
    return [F.sum(name).alias(name) for name in SUM_PARTS]


def parts_total(parts: Sequence[Column] | None = None) -> Column:
    """The price sum that parts stand for, as a double; null if there was no price."""
    parts = [F.col(name) for name in SUM_PARTS] if parts is None else parts
    total = sum((F.coalesce(part.cast("double"), F.lit(0.0)) for part in parts[1:]), F.coalesce(parts[0].cast("double"), F.lit(0.0)))
    return F.when(F.coalesce(*(part.cast("double") for part in parts)).isNotNull(), total)


def exact_sum(col: str | Column) -> Column:
    """Sum of a double column, exact below HUGE_PRICE and rounded to double at the end; null if all inputs are null."""
    return parts_total(sum_parts(col))


def exact_notional(price: str = "price", volume: str = "volume") -> Column:
    """Sum of price times an INT volume, prices as written, exact below LARGE_FACTOR; rounded to double at the end."""
    c, n = F.col(price).cast("double"), F.col(volume)
    usual = F.when(F.abs(c) < LARGE_FACTOR, c).cast(EXACT_FACTOR)
    return parts_total(
        [
            F.sum(usual * n.cast("decimal(10,0)")),
            F.sum(((c - usual.cast("double")) * n).cast(EXACT_REST)),
            F.sum(F.when(F.abs(c) >= LARGE_FACTOR, c * n)),
        ]
    )


def long_sum(col: str) -> Column:
    """Sum of an INT column as BIGINT, so totals never wrap around."""
    return F.sum(F.col(col).cast("long"))


def floored_max(col: str) -> Column:
    """The larger of 0 and the column's maximum: a maximum that starts at zero."""
    return F.greatest(F.max(col), F.lit(0))


def bars(
    trades: DataFrame,
    size: str,
    measures: Sequence[Column],
    keys: Sequence[str] = ("symbol",),
    time_col: str = "ts",
    delay: str | None = None,
    window_col: str | None = None,
) -> DataFrame:
    """Aggregate ``measures`` per key and tumbling window of ``size``.

    Returns ``keys``, ``window_start``, ``window_end`` and the measures. On a
    streaming input, ``delay`` sets the watermark on ``time_col`` (zero for an
    input that arrives in time order); late trades whose window has closed
    are dropped and each bar is emitted once, when its window closes. When
    the input already carries its window (``window_col``, from
    ``F.window`` over a watermarked time), it is grouped on as it is.
    """
    if window_col is not None:
        grouped = trades.groupBy(*keys, F.col(window_col).alias("w")).agg(*measures)
    else:
        src = trades
        if trades.isStreaming:
            src = trades.withWatermark(time_col, delay or "0 seconds")
        grouped = src.groupBy(*keys, F.window(time_col, size).alias("w")).agg(*measures)
    names = [c for c in grouped.columns if c not in (*keys, "w")]
    return grouped.select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *names,
    )


def range_measures(price: str = "price", volume: str = "volume") -> list[Column]:
    """Price and volume range with maxima floored at zero, plus the trade count."""
    return [
        floored_max(price).alias("max_price"),
        F.min(price).alias("min_price"),
        floored_max(volume).alias("max_volume"),
        F.min(volume).alias("min_volume"),
        F.count(F.lit(1)).alias("trades"),
    ]


def span_measures(time_col: str = "ts") -> list[Column]:
    """Times of the first and last trade, plus the trade count."""
    return [
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        F.count(F.lit(1)).alias("trades"),
    ]


def totals_measures(time_col: str = "ts") -> list[Column]:
    """First and last trade time, exact sum of prices and total volume."""
    return [
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        exact_sum("price").alias("sum_price"),
        long_sum("volume").alias("sum_volume"),
    ]


def change_measures(time_col: str = "ts") -> list[Column]:
    """Measures of the change report: span and floored ranges of price and volume."""
    return [
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        floored_max("price").alias("max_price"),
        F.min("price").alias("min_price"),
        floored_max("volume").alias("max_volume"),
        F.min("volume").alias("min_volume"),
    ]


def stats_measures(value: str = "price", volume: str = "volume", exact: bool = True) -> list[Column]:
    """Average, maximum, minimum and total of values and of volumes.

    Null values are ignored; a measure is null when its window has none. The
    value average is the total over the count; the volume average is the
    total divided by the count, rounded toward zero, as an INT. With
    ``exact`` the values are decimal prices held as doubles and are summed
    exactly; without it (FLOAT inputs, whose doubles add up without rounding
    at the magnitudes of one instrument) they are summed as doubles.
    """
    if exact:
        total_value = exact_sum(value)
    else:
        total_value = F.sum(F.col(value).cast("double"))
    n_value = F.count(value)
    total_volume = F.sum(F.col(volume).cast("long"))
    return [
        (total_value / n_value).alias("avg_trade_value"),
        F.max(F.col(value).cast("double")).alias("max_trade_value"),
        F.min(F.col(value).cast("double")).alias("min_trade_value"),
        total_value.alias("total_trade_value"),
        F.expr(f"sum(cast({volume} as bigint)) div count({volume})").cast("int").alias("avg_trade_volume"),
        F.max(volume).alias("max_trade_volume"),
        F.min(volume).alias("min_trade_volume"),
        total_volume.alias("total_trade_volume"),
    ]


def price_volume_range_bars(trades: DataFrame, size: str = "1 minute", **kw) -> DataFrame:
    """Highest and lowest price and volume per key and window, maxima floored at zero."""
    return bars(trades, size, range_measures(), **kw)


def bar_trade_span(trades: DataFrame, size: str = "1 minute", **kw) -> DataFrame:
    """Times of the first and last trade per key and window beside the window bounds."""
    return bars(trades, size, span_measures(kw.get("time_col", "ts")), **kw)


def window_totals(trades: DataFrame, size: str, **kw) -> DataFrame:
    """Sum of prices (not price times volume) and total volume per key and window."""
    return bars(trades, size, totals_measures(kw.get("time_col", "ts")), **kw)


def price_volume_ratio_bars(trades: DataFrame, size: str = "5 minutes", **kw) -> DataFrame:
    """Sum of prices over total volume per key and window; null when the volume is 0.

    This is the quantity the file job calls the average trade value. It is
    neither a mean price nor a volume-weighted price.
    """
    b = bars(trades, size, [exact_sum("price").alias("sum_price"), long_sum("volume").alias("sum_volume")], **kw)
    return b.withColumn("ratio", F.try_divide(F.col("sum_price"), F.col("sum_volume")))


def vwap_bars(trades: DataFrame, size: str = "1 minute", **kw) -> DataFrame:
    """Volume-weighted average price per key and window; null when the volume is 0."""
    b = bars(trades, size, [exact_notional().alias("notional"), long_sum("volume").alias("sum_volume")], **kw)
    return b.withColumn("vwap", F.try_divide(F.col("notional"), F.col("sum_volume")))


def nests(spark: SparkSession, size: str, larger: str) -> bool:
    """Whether each window of ``larger`` consists of whole windows of ``size``."""
    lengths = [F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL '{x}'")) for x in (size, larger)]
    short, long = spark.range(1).select(*lengths).first()
    return long % short == 0


def ratio_bars(trades: DataFrame, size: str, time_col: str = "ts", added: bool = False, **kw) -> DataFrame:
    """Ratio bars with the first and last trade time, as the ratio alert needs them.

    With ``added``, ``trades`` are bars of a size that :func:`nests` in this one, with first_ts, last_ts, SUM_PARTS and sum_volume.
    """
    b = bars(
        trades,
        size,
        [
            F.min("first_ts" if added else time_col).alias("first_ts"),
            F.max("last_ts" if added else time_col).alias("last_ts"),
            (parts_total([F.sum(part) for part in SUM_PARTS]) if added else exact_sum("price")).alias("sum_price"),
            long_sum("sum_volume" if added else "volume").alias("sum_volume"),
        ],
        time_col="window_start" if added else time_col,
        **kw,
    )
    return b.withColumn("ratio", F.try_divide(F.col("sum_price"), F.col("sum_volume")))


def peak_price_time(
    trades: DataFrame, size: str = "5 minutes", keys: Sequence[str] = ("symbol",), time_col: str = "ts"
) -> DataFrame:
    """Peak price per key and window (floored at zero) and the earliest time it traded.

    ``peak_ts`` is null when no price is positive. Two hash aggregates do the
    work: the first keeps the earliest time of each distinct price in a bar,
    the second picks the time of the highest price, which is then unique.
    Null prices are ignored, but a bar whose prices are all null still has a
    row (maximum 0, no peak time).
    """
    keys = list(keys)
    per_price = trades.groupBy(*keys, F.window(time_col, size).alias("w"), "price").agg(
        F.min(time_col).alias("_first_at_price")
    )
    return per_price.groupBy(*keys, "w").agg(
        F.max("price").alias("_max"),
        F.max_by("_first_at_price", "price").alias("_peak_ts"),
    ).select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        F.greatest(F.col("_max"), F.lit(0.0)).alias("max_price"),
        F.when(F.col("_max") > 0, F.col("_peak_ts")).alias("peak_ts"),
    )


def alert_bars(
    trades: DataFrame,
    size: str = "5 minutes",
    keys: Sequence[str] = ("symbol",),
    time_col: str = "ts",
    delay: str | None = None,
    window_col: str | None = None,
) -> DataFrame:
    """Bars for the price alerts: floored peak price and the earliest time it traded.

    Bars whose trades all have null prices are kept (maximum 0, no peak
    time), so that they still count as the previous bar of the next one.
    """
    keys = list(keys)
    if not trades.isStreaming:
        return peak_price_time(trades, size, keys, time_col)
    # On a stream only one aggregate may precede the stateful step, so the
    # earliest time of the highest price comes from one ordered pick.
    order = F.when(F.col("price").isNotNull(), F.struct((-F.col("price")).alias("p"), F.col(time_col).alias("t")))
    b = bars(
        trades,
        size,
        [F.max("price").alias("_max"), F.min_by(time_col, order).alias("_peak_ts")],
        keys=keys,
        time_col=time_col,
        delay=delay,
        window_col=window_col,
    )
    return b.select(
        *keys,
        "window_start",
        "window_end",
        F.greatest(F.col("_max"), F.lit(0.0)).alias("max_price"),
        F.when(F.col("_max") > 0, F.col("_peak_ts")).alias("peak_ts"),
    )


def record_window_statistics(trades: DataFrame, size: str = "10 seconds", **kw) -> DataFrame:
    """Average, maximum, minimum and total of trade values and volumes per key and window."""
    return bars(trades, size, stats_measures(), **kw)


def ohlcv_bars(trades: DataFrame, size: str = "1 minute", keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Open, high, low and close price with volume and trade count per key and window.

    Trades are ordered by trade time, then arrival time, shard and sequence
    number, which is unique; open and close are the first and last trade with
    a price.
    """
    order = F.when(
        F.col("price").isNotNull(),
        F.struct("trade_ts", "arrival_time", "shard_id", "sequence_number"),
    )
    return bars(
        trades,
        size,
        [
            F.min_by("price", order).alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            F.max_by("price", order).alias("close_price"),
            long_sum("volume").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        ],
        keys=keys,
        time_col="trade_ts",
    )


def daily_instrument_totals(trades: DataFrame, keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Per key and UTC trade date: count, volume, price range, first and last trade."""
    return trades.groupBy(*keys, F.to_date("trade_ts").alias("trade_date")).agg(
        F.count(F.lit(1)).alias("trades"),
        long_sum("volume").alias("volume"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.min("trade_ts").alias("first_ts"),
        F.max("trade_ts").alias("last_ts"),
    )

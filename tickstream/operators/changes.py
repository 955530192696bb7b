"""Comparing each bar with the key's previous bar: change report and alerts.

"Previous" is the nearest earlier bar of the same key, however old: windows
without trades have no bar and are skipped, and the previous value is taken
before any alert filter. In batch this is ``lag`` over bars, never over
trades, so a key's window partition holds at most one row per window of its
time span, whatever its trade count. Streams use the stateful step in
:mod:`tickstream.streaming.previous` instead, since Spark rejects ``lag`` there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.operators import bars as B

# Segment of time inside which previous bars of an unkeyed series are found
# in parallel before the segments are stitched together.
DEFAULT_SEGMENT = "1 day"


def with_previous(
    bars: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = ("symbol",),
    order: str = "window_start",
    prefix: str = "prev_",
    segment: str | None = None,
    segment_col: Column | None = None,
) -> DataFrame:
    """Add ``prefix + c`` for each of ``cols``: the value on the key's previous bar.

    With keys, ``lag`` runs over each key's bars. Without keys (one series,
    such as a single instrument's feed), or when ``segment`` is given, the
    bars are cut into time segments: ``lag`` runs inside each (key, segment)
    in parallel, and the first bar of a segment takes the last bar of the
    nearest earlier non-empty segment, found over one row per segment. No
    task ever holds the whole series. ``segment`` is a duration for a time
    order; ``segment_col`` any expression that does not decrease along
    ``order``, such as a block number of line numbers.
    """
    keys = list(keys)
    cols = list(cols)
    if keys and segment is None and segment_col is None:
        w = Window.partitionBy(*keys).orderBy(order)
        return bars.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols])

    seg = "_segment"
    if segment_col is None:
        segment_col = F.window(order, segment or DEFAULT_SEGMENT).start
    cut = bars.withColumn(seg, segment_col)
    inner = Window.partitionBy(*keys, seg).orderBy(order)
    lagged = cut.select(
        "*",
        F.row_number().over(inner).alias("_pos"),
        *[F.lag(c).over(inner).alias("_in_" + c) for c in cols],
    )
    last = cut.groupBy(*keys, seg).agg(*[F.max_by(c, order).alias("_last_" + c) for c in cols])
    across = Window.partitionBy(*keys).orderBy(seg) if keys else Window.orderBy(seg)
    carry = last.select(*keys, seg, *[F.lag("_last_" + c).over(across).alias("_carry_" + c) for c in cols])
    joined = lagged.join(carry, [*keys, seg], "left")
    first = F.col("_pos") == 1
    return joined.select(
        *bars.columns,
        *[F.when(first, F.col("_carry_" + c)).otherwise(F.col("_in_" + c)).alias(prefix + c) for c in cols],
    )


def pct_change(cur: Column, base: Column, prev: Column | None = None) -> Column:
    """``(cur - prev) / base * 100`` in double, in that order; null when ``base`` is 0.

    ``prev`` defaults to ``base``, the usual change against the previous value.
    """
    prev = base if prev is None else prev
    return F.try_divide((cur - prev).cast("double"), base.cast("double")) * F.lit(100.0)


def change_or_zero(cur: Column, prev: Column) -> Column:
    """Percentage change, 0 when there is no previous value or it is 0."""
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(pct_change(cur, prev))


def change_report(trades: DataFrame, size: str = "1 minute", time_col: str = "ts", keys=("symbol",)) -> DataFrame:
    """Per key and window: price and volume range and the change of both maxima.

    Maxima start at zero and minima at the first trade; ``price_pct`` and
    ``volume_pct`` compare the maxima with the previous bar's and are 0
    without an earlier bar or when its maximum is 0.
    """
    b = B.bars(trades, size, B.change_measures(time_col), keys=keys, time_col=time_col)
    return add_changes(with_previous(b, ["max_price", "max_volume"], keys=keys), keys)


def add_changes(with_prev: DataFrame, keys=("symbol",)) -> DataFrame:
    """Final columns of the change report from bars that carry the previous maxima."""
    return with_prev.select(
        *keys,
        "window_start",
        "window_end",
        "first_ts",
        "last_ts",
        "max_price",
        "min_price",
        change_or_zero(F.col("max_price"), F.col("prev_max_price")).alias("price_pct"),
        "max_volume",
        "min_volume",
        change_or_zero(F.col("max_volume"), F.col("prev_max_volume")).alias("volume_pct"),
    )


def fire_price_alerts(with_prev: DataFrame, threshold: float = 5.0, base: str = "previous", keys=("symbol",)) -> DataFrame:
    """Alerts from peak bars that carry ``prev_max_price``.

    A bar fires when it has an earlier bar whose peak is not 0 and the peak
    moved by more than ``threshold`` percent of it. ``base='previous'``
    reports that change; ``base='current'`` reports the change relative to
    the current peak (null when it is 0), while firing still uses the
    previous peak.
    """
    move = pct_change(F.col("max_price"), F.col("prev_max_price"))
    if base == "previous":
        pct = move
    elif base == "current":
        pct = pct_change(F.col("max_price"), F.col("max_price"), F.col("prev_max_price"))
    else:
        raise ValueError(f"base must be 'previous' or 'current', not {base!r}")
    fires = F.col("prev_max_price").isNotNull() & (F.col("prev_max_price") != 0) & (F.abs(move) > threshold)
    return with_prev.where(fires).select(
        *keys, "window_start", "window_end", "prev_max_price", "max_price", pct.alias("pct"), "peak_ts"
    )


def price_alerts(
    trades: DataFrame,
    size: str = "5 minutes",
    threshold: float = 5.0,
    base: str = "previous",
    time_col: str = "ts",
    keys=("symbol",),
) -> DataFrame:
    """Alert when a key's peak price moves more than ``threshold`` percent between bars."""
    peaks = B.alert_bars(trades, size, keys=keys, time_col=time_col)
    return fire_price_alerts(with_previous(peaks, ["max_price"], keys=keys), threshold, base, keys)


def ratio_alerts(
    trades: DataFrame, size: str, threshold: float, time_col: str = "ts", keys=("symbol",), added: bool = False
) -> DataFrame:
    """Alert when the ratio of summed prices to total volume moves more than ``threshold`` percent.

    Window size and threshold are job arguments. The change is reported
    unrounded; bars with a null ratio (zero volume) neither fire nor let the
    next bar fire. With ``added``, ``trades`` are shorter bars, see :func:`tickstream.operators.bars.ratio_bars`.
    """
    b = B.ratio_bars(trades, size, time_col=time_col, added=added, keys=keys)
    return fire_ratio_alerts(with_previous(b, ["ratio"], keys=keys), threshold, keys)


def fire_ratio_alerts(with_prev: DataFrame, threshold: float, keys=("symbol",)) -> DataFrame:
    """Alerts from ratio bars that carry ``prev_ratio``."""
    pct = pct_change(F.col("ratio"), F.col("prev_ratio"))
    fires = F.col("ratio").isNotNull() & F.col("prev_ratio").isNotNull() & (F.col("prev_ratio") != 0) & (
        F.abs(pct) > threshold
    )
    return with_prev.where(fires).select(
        *keys, "window_start", "window_end", "first_ts", "last_ts", "prev_ratio", "ratio", pct.alias("pct")
    )


def previous_average(stats: DataFrame, keys: Sequence[str] = (), segment: str | None = None) -> DataFrame:
    """Window statistics with the previous window's ``avg_trade_value`` beside them."""
    return with_previous(stats, ["avg_trade_value"], keys=keys, segment=segment)


def ratio_alert_settings(
    trades: DataFrame, minutes: Sequence[int] = (1, 5, 15, 60), thresholds: Sequence[int] = (5, 25, 70, 100), time_col: str = "ts"
) -> DataFrame:
    """How often the ratio alert would fire per symbol for each window size (in minutes) and threshold (percent).

    Trades are summed once, per minute; exact sums of minutes add up to those of all larger windows.
    """
    per_minute = B.bars(trades, "1 minute", [*B.sum_parts("price"), B.long_sum("volume").alias("sum_volume")], time_col=time_col)
    sizes = per_minute.withColumn("window_minutes", F.explode(F.array(*map(F.lit, minutes))))
    number = F.floor(F.unix_seconds("window_start") / (F.col("window_minutes") * 60))
    bars = sizes.groupBy("symbol", "window_minutes", number.alias("number")).agg(*B.added_parts(), F.sum("sum_volume").alias("sum_volume"))
    ratios = bars.select("symbol", "window_minutes", "number", F.try_divide(B.parts_total(), F.col("sum_volume")).alias("ratio"))
    both = with_previous(ratios, ["ratio"], ["symbol", "window_minutes"], "number")
    # Null where there is nothing to compare with.
    moved = F.abs(pct_change(F.col("ratio"), F.col("prev_ratio")))
    counts = [F.count_if(moved > t).alias(f"over_{t}") for t in thresholds]
    found = both.groupBy("symbol", "window_minutes").agg(F.count("*").alias("bars"), F.count(moved).alias("comparisons"), *counts)
    each = F.explode(F.array(*(F.struct(F.lit(t).alias("threshold"), F.col(f"over_{t}").alias("alerts")) for t in thresholds)))
    return found.withColumn("at", each).select("symbol", "window_minutes", "at.threshold", "bars", "comparisons", "at.alerts")

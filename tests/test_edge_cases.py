"""Edge cases of bars and comparisons, on small made-up trades."""

from __future__ import annotations

import datetime as dt

from tickstream.operators import bars as B
from tickstream.operators import changes as C

SCHEMA = "symbol string, ts timestamp, price double, volume int"


def at(minute: int, second: int = 0) -> dt.datetime:
    return dt.datetime(2000, 1, 3, 9, minute, second)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_interleaved_symbols_keep_their_own_previous_bar(spark):
    df = frame(spark, [("A", at(0), 100.0, 1), ("B", at(0), 10.0, 1), ("A", at(1), 110.0, 1), ("B", at(1), 5.0, 1)])
    rows = {(r.symbol, r.window_start.minute): r.price_pct for r in C.change_report(df).collect()}
    assert rows[("A", 1)] == (110.0 - 100.0) / 100.0 * 100
    assert rows[("B", 1)] == (5.0 - 10.0) / 10.0 * 100


def test_negative_prices_floor_the_maximum_at_zero(spark):
    df = frame(spark, [("S", at(0, 1), -5.0, 1), ("S", at(0, 2), -3.0, 2)])
    bar = B.price_volume_range_bars(df).collect()[0]
    assert bar.max_price == 0.0 and bar.min_price == -5.0
    peak = B.peak_price_time(df, "1 minute").collect()[0]
    assert peak.max_price == 0.0 and peak.peak_ts is None
    stats = B.record_window_statistics(df, "1 minute", time_col="ts").collect()[0]
    assert stats.max_trade_value == -3.0


def test_zero_previous_maximum_gives_no_change_and_no_alert(spark):
    df = frame(spark, [("S", at(0), 100.0, 1), ("S", at(5), -1.0, 1), ("S", at(10), 50.0, 1)])
    changes = [r.price_pct for r in C.change_report(df).orderBy("window_start").collect()]
    assert changes == [0.0, -100.0, 0.0]
    alerts = [r.window_start for r in C.price_alerts(df, "5 minutes", 5.0).collect()]
    assert alerts == [at(5)]


def test_move_equal_to_threshold_does_not_fire(spark):
    df = frame(spark, [("S", at(0), 100.0, 1), ("S", at(5), 105.0, 1)])
    assert C.price_alerts(df, "5 minutes", 5.0).count() == 0


def test_zero_volume_ratio_is_null_and_silent(spark):
    df = frame(spark, [("S", at(0), 1.0, 10), ("S", at(5), 1.0, 0), ("S", at(10), 1.0, 10)])
    ratios = [r.ratio for r in B.price_volume_ratio_bars(df, "5 minutes").orderBy("window_start").collect()]
    assert ratios == [0.1, None, 0.1]
    assert C.ratio_alerts(df, "5 minutes", 1.0).count() == 0


def test_volume_totals_do_not_wrap(spark):
    df = frame(spark, [("S", at(0), 1.0, 2_000_000_000), ("S", at(0, 5), 1.0, 2_000_000_000)])
    assert B.window_totals(df, "1 minute").collect()[0].sum_volume == 4_000_000_000


def test_previous_bar_skips_empty_windows_however_old(spark):
    df = frame(spark, [("S", dt.datetime(2000, 1, 3, 9, 0), 100.0, 1), ("S", dt.datetime(2000, 1, 7, 9, 0), 120.0, 1)])
    last = C.change_report(df).orderBy("window_start").collect()[-1]
    assert last.price_pct == 20.0


def test_segmented_previous_equals_plain_lag(spark):
    rows = [("S", dt.datetime(2000, 1, d, h, m), float(d * 100 + h + m), 1) for d in (3, 4, 6) for h in (9, 23) for m in (0, 59)]
    df = frame(spark, rows)
    bars = B.bars(df, "1 minute", B.change_measures())
    plain = {r.window_start: r.prev_max_price for r in C.with_previous(bars, ["max_price"]).collect()}
    segmented = {r.window_start: r.prev_max_price for r in C.with_previous(bars, ["max_price"], segment="1 day").collect()}
    unkeyed = {r.window_start: r.prev_max_price for r in C.with_previous(bars.drop("symbol"), ["max_price"], keys=()).collect()}
    assert plain == segmented == unkeyed

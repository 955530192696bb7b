"""Tables that jobs replace or correct, and gaps in trading. All trades are made up for the test."""

from __future__ import annotations

import datetime as dt

from table_compare import bag
from tickstream.operators import quality as Q
from tickstream.plans import archive, corrections

TRADES = "symbol string, ts timestamp, price double, volume int"


def at(hour, minute=0, second=0, day=3):
    return dt.datetime(2000, 1, day, hour, minute, second)


def test_archive_is_replaced_and_restored(spark, tmp_path):
    path = str(tmp_path / "archive")
    old = [("OLDH0", at(9), 1.0, 1)]
    new = [("A,B ,ü\r", at(9), 0.1, 1), ("a\\", at(23, 59, 59), -1e-7, 0), ("a\\", at(23, 59, 59), -1e-7, 0), ("", at(9), 1e22, 2**31 - 1)]
    for rows in (old, new, new):
        archive.replace_archive(spark.createDataFrame(rows, TRADES), path)
    assert bag(archive.restore_trades(spark, path).collect()) == bag(new)
    archive.replace_archive(spark.createDataFrame([], TRADES), path)
    assert archive.restore_trades(spark, path).count() == 0


def test_corrections_change_only_their_windows(spark, tmp_path):
    schema = "symbol string, trade_ts timestamp, price double, volume int, arrival_time timestamp, shard_id string, sequence_number string"
    # (trade time, price, arrival): the window of 9:00 closes for the stream once a trade of 9:05:05 has arrived.
    rows = [
        (at(9), 1.5, at(9)), (at(9, 5, 4), 2.0, at(9, 5, 4)), (at(9, 4), 4.0, at(9, 5, 5)), (at(9, 5, 5), 8.0, at(9, 5, 6)),
        (at(9, 4, 59), 16.0, at(9, 7)), (at(8), None, at(9, 8)), (at(9, day=4), 32.0, at(9, day=4)),
    ]
    trades = spark.createDataFrame([("S", ts, price, 1, arrival, "s", str(k)) for k, (ts, price, arrival) in enumerate(rows)], schema)
    totals = corrections.on_time_and_complete_totals(trades).cache()
    late = {r.window_start: (r.late_trades, r.on_time_sum_price, r.sum_price, r.on_time_sum_volume, r.sum_volume) for r in totals.collect() if r.late_trades}
    assert late == {at(9): (1, 5.5, 21.5, 2, 3), at(8): (1, None, None, 0, 1)}
    path = str(tmp_path / "totals")
    corrections.store_on_time_totals(totals, path)
    stored = {r.window_start: (r.sum_price, r.sum_volume) for r in corrections.read_totals(spark, path).collect()}
    assert stored == {at(9): (5.5, 2), at(9, 5): (10.0, 2), at(9, day=4): (32.0, 1)}
    for _ in range(2):
        corrections.correct_totals(spark, path, totals.where("late_trades > 0"), 1)
        now = {r.window_start: (r.sum_price, r.sum_volume) for r in corrections.read_totals(spark, path).collect()}
        assert now == stored | {at(9): (21.5, 3), at(8): (None, 1)}


def test_gaps_of_quiet_and_busy_symbols(spark):
    sessions = [(dt.date(2000, 1, 3), at(9, 0, 30), at(9, 10)), (dt.date(2000, 1, 4), at(9, day=4), at(9, 0, 59, day=4))]
    sessions = spark.createDataFrame(sessions + sessions[:1], "trade_date date, open_time timestamp, close_time timestamp")
    busy = [at(9, 0, 40), at(9, 3, 1), at(9, 3, 59), at(9, 6), at(9, 10), at(8)]
    trades = spark.createDataFrame([("busy", x) for x in busy] + [("quiet", at(12, day=9))], "symbol string, trade_ts timestamp")
    got = {(r.symbol, r.trade_date.day): tuple(r)[2:] for r in Q.gap_report(trades, sessions).collect()}
    assert got == {
        ("busy", 3): (9, 7, 3, at(9, 7)),
        ("busy", 4): (0, 0, 0, None),
        ("quiet", 3): (9, 9, 9, at(9, 1)),
        ("quiet", 4): (0, 0, 0, None),
    }

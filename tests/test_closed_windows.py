"""Windows that a stream hands on as they close. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tickstream.sources.tables import TICK_RECORDS_SCHEMA
from tickstream.streaming import closed
from tickstream.streaming import jobs as J


def at(hour, minute=0, second=0):
    return dt.datetime(2000, 1, 3, hour, minute, second)


def record(number, time, price, volume=1, key="S"):
    return ("shard-1", f"{number:03d}", time, key, bytearray(f"{time},{price},{volume}".encode()))


STARTS = [J.start_change_report, J.start_price_alerts, J.start_ratio_alerts, J.start_window_totals, J.start_previous_average]


@pytest.mark.parametrize("start", STARTS)
def test_no_state_is_looked_up_by_record_or_instrument(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([record(1, at(9), 5)], TICK_RECORDS_SCHEMA).write.parquet(landing)
    query = start(J.read_record_stream(spark, landing), str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True, partitions=1)
    J.run_to_end([query])
    assert {s.operatorName for p in query.recentProgress for s in p.stateOperators} <= {"stateStoreSave"}


def test_averages_go_on_after_a_restart(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run(*rows):
        spark.createDataFrame(rows, TICK_RECORDS_SCHEMA).write.mode("append").parquet(landing)
        stream = J.read_record_stream(spark, landing, max_files_per_trigger=None)
        J.run_to_end([J.start_previous_average(stream, out, str(tmp_path / "checkpoint"), available_now=True, partitions=2)])
        rows = spark.read.parquet(out).collect()
        assert len(rows) == len({(r.symbol, r.window_start) for r in rows})
        return {(r.symbol, r.window_start): (r.avg_trade_value, r.total_trade_volume, r.prev_avg_trade_value) for r in rows}

    first = record(1, at(9), 4)
    assert run(first, first, record(2, at(9, 0, 14), 5)) == {}
    # A copy and a late trade of an open window; one second more closes it.
    nine = {("S", at(9)): (5.0, 3, None)}
    assert run(first, record(3, at(9, 0, 9), 6, 2), record(4, at(9, 0, 15), 7)) == nine
    # Too late, and another instrument; the last bar of S is remembered.
    later = nine | {("S", at(9, 0, 10)): (6.0, 2, 5.0), ("T", at(10)): (1.0, 1, None)}
    assert run(record(5, at(9, 0, 9), 100), first, record(6, at(10), 1, key="T"), record(7, at(11), 2)) == later
    assert run(record(8, at(12), 3)) == later | {("S", at(11)): (2.0, 1, 6.0)}


def test_a_repeated_batch_closes_the_same_windows(spark, tmp_path):
    batches = [[record(1, at(9), 1)], [record(2, at(10), 2), record(1, at(9), 1)], []]
    got = []
    for k in (0, 0, 1, 1, 2, 2):
        trades = J.watermarked_trades(spark.createDataFrame(batches[k], TICK_RECORDS_SCHEMA))
        got.append([r.sequence_number for r in closed.closed_trades(trades, k, str(tmp_path), "5 minutes", "5 seconds").collect()])
    assert got == [[], [], ["001"], ["001"], [], []]

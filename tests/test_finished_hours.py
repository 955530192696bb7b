"""Hours that a stream finishes, reports that go on after stored history, and a table that keeps its other dates. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

from tickstream.operators import bars as B
from tickstream.plans import batch
from tickstream.sources.tables import TICK_RECORDS_SCHEMA
from tickstream.streaming import finished, revised
from tickstream.streaming import jobs as J


def at(day, hour, minute=0, second=0):
    return dt.datetime(2000, 1, day, hour, minute, second)


def record(number, time, price, volume, key="S"):
    return ("shard-1", f"{number:03d}", time, key, bytearray(f"{time},{price},{volume}".encode()))


def deliver(spark, landing, rows, start):
    """Append one delivery to the landing folder and run the job over it; each call restarts the job."""
    spark.createDataFrame(rows, TICK_RECORDS_SCHEMA).write.mode("append").parquet(landing)
    J.run_to_end([start(J.read_record_stream(spark, landing, max_files_per_trigger=None))])


def test_finished_hours_are_final(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def run(*rows):
        deliver(spark, landing, list(rows), lambda stream: J.start_finished_statistics(stream, out, available_now=True, partitions=2))
        return {r.hour_start: (r.windows, r.total_trade_volume) for r in finished.finished_hours(spark, out).collect()}

    first = record(1, at(3, 9, 0, 1), 5, 2)
    assert run(first, first, record(2, at(3, 9, 59, 59), 6, 3), record(3, at(3, 10, 1, 4), 7, 1)) == {}
    # One second more finishes 9:00, with a late trade that comes along; noon stays open.
    nine = {at(3, 9): (3, 9)}
    assert run(record(4, at(3, 10, 1, 5), 7, 1), record(5, at(3, 9, 30), 8, 4), record(6, at(3, 8), "x", 1), first) == nine
    # Too late for 9:00; hours without a trade have no mark.
    assert run(record(7, at(3, 9, 30), 8, 100), record(8, at(5, 0), 9, 1)) == nine | {at(3, 10): (1, 2)}
    rows = finished.finished_statistics(spark, out).where("symbol = 'S'").collect()
    assert sorted((r.window_start, r.total_trade_value) for r in rows) == [
        (at(3, 9), 5.0), (at(3, 9, 30), 8.0), (at(3, 9, 59, 50), 6.0), (at(3, 10, 1), 14.0),
    ]


def test_repeated_batch_finishes_the_same_hours(spark, tmp_path):
    table = lambda *rows: spark.createDataFrame(rows, TICK_RECORDS_SCHEMA)
    batches = [table(record(1, at(3, 9), 1, 1)), table(record(2, at(3, 12), 1, 1)), table(record(3, at(3, 9), 1, 7)).limit(0), table(record(4, at(3, 15), 1, 2))]
    for k in (0, 0, 1, 1, 2, 3, 3):
        finished.store_finished_statistics(batches[k], k, str(tmp_path))
    got = {r.hour_start: (r.windows, r.total_trade_volume) for r in finished.finished_hours(spark, str(tmp_path)).collect()}
    assert got == {at(3, 9): (1, 1), at(3, 12): (1, 1)}


def test_statistics_table_marks_each_hour_once(spark, tmp_path):
    out = str(tmp_path)
    write = J.statistics_table_writer(f"{out}/table", f"{out}/finished")
    for k, times in enumerate([[at(3, 9), at(3, 9, 30)], [at(3, 11)], [at(3, 11, 30)], [at(3, 14)]]):
        trades = spark.createDataFrame([("S", x, 1.0, 1) for x in times], "symbol string, ts timestamp, price double, volume int")
        for _ in range(2):
            write(B.bars(trades, "10 seconds", B.stats_measures()), f"{out}/rows/batch={k}")
    assert sorted(r.hour for r in spark.read.parquet(f"{out}/finished/hours").collect()) == [at(3, 9), at(3, 11)]


def test_reports_go_on_after_history(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = "symbol string, trade_ts timestamp, price double, volume int"
    history = spark.createDataFrame([("S", at(3, 9), 200.0, 4), ("S", at(4, 9), 100.0, 1), ("OLD", at(3, 9), 1.0, 1)], schema)
    for _ in range(2):
        revised.load_history(history, out, "trade_ts")
    assert revised.read_reports(spark, out).count() == 0

    def start(stream):
        return J.start_stream_reports(stream, out, since=at(5, 0), available_now=True, partitions=2)

    # A trade from before the stream's start doesn't count.
    deliver(spark, landing, [record(1, at(4, 23), 1000, 1), record(2, at(7, 9), 110, 2)], start)
    deliver(spark, landing, [record(3, at(7, 10), 110, 2), record(4, at(7, 10), 3, 1, "NEW")], start)
    lines = {(r.report, r.symbol, r.window_start): r.line for r in revised.read_reports(spark, out).collect()}
    assert lines["alert_previous", "S", at(7, 9)].startswith("Large Change Detected of 10.00% (100.0 - 110.0)")
    assert lines["change", "S", at(7, 9)].endswith("110.0, 110.0, 10.00, 2, 2, 100.00")
    assert {(symbol, start) for _, symbol, start in lines} == {("S", at(7, 9)), ("S", at(7, 10)), ("NEW", at(7, 10))}


def test_table_by_date_keeps_other_dates(spark, tmp_path):
    def run(*rows):
        spark.createDataFrame(rows, TICK_RECORDS_SCHEMA).write.mode("overwrite").parquet(f"{tmp_path}/tick_records.parquet")
        return sorted((r.trade_date.day, r.volume) for r in batch.partitioned_trade_table(spark, str(tmp_path)).collect())

    assert run(record(1, at(3, 9), 1, 1), record(2, at(4, 9), 1, 2)) == [(3, 1), (4, 2)]
    for _ in range(2):
        assert run(record(3, at(4, 9), 1, 3), record(4, at(5, 9), 1, 4)) == [(3, 1), (4, 3), (5, 4)]


def shuffles(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return sum(plan.count(f"Exchange {kind}") for kind in ("hashpartitioning", "rangepartitioning"))


def test_hourly_statistics_shuffle_trades_once(spark):
    trade = ("shard-1", "001", "S", at(3, 9, 0, 1), 5.0, 2, "2000-01-03T09")
    other = ("shard-1", "002", "S", at(3, 9, 0, 2), 7.0, 4, "2000-01-03T09")
    schema = "shard_id string, sequence_number string, symbol string, trade_ts timestamp, price double, volume int, hour string"
    rows = finished.statistics_of(spark.createDataFrame([trade, trade, other], schema))
    assert shuffles(rows) == 1
    assert [(r.window_start, r.avg_trade_value, r.total_trade_volume) for r in rows.collect()] == [(at(3, 9), 6.0, 6)]


def test_ends_of_days_shuffle_bars_once(spark):
    def bar(minute, price, volume):
        return ("S", "2000-01-03", at(3, 9, minute), price, volume)

    # The last minute came in two pieces; the highest price of the last 5 minutes is older than that.
    pieces = [bar(1, 90.0, 9), bar(5, 20.0, 1), bar(7, 10.0, 2), bar(7, 11.0, 1)]
    ends = revised.day_ends(spark.createDataFrame(pieces, "symbol string, day string, window_start timestamp, max_price double, max_volume int"))
    assert shuffles(ends) == 1
    assert [tuple(r) for r in ends.collect()] == [("S", "2000-01-03", 11.0, 2, 20.0)]

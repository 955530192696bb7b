"""Streams in which nothing is too late: late records, late files, repeated batches. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from table_compare import bag
from tickstream.operators import bars as B
from tickstream.operators import ingest as I
from tickstream.plans import sql_job
from tickstream.sinks import files as S
from tickstream.sources.tables import TICK_RECORDS_SCHEMA
from tickstream.streaming import jobs as J
from tickstream.streaming import revised
from tickstream.streaming import stored as ST
from tickstream.streaming.replay import end_of_input_record


def at(day, hour, minute=0, second=0, year=2000):
    return dt.datetime(year, 1, day, hour, minute, second)


def record(number, arrival, payload, key="ABCDH0"):
    return ("shard-1", f"{number:03d}", arrival, key, bytearray(payload.encode()))


def deliver(spark, landing, rows, start):
    """Append one delivery to the landing folder and run the job over it; each call restarts the job."""
    spark.createDataFrame(rows, TICK_RECORDS_SCHEMA).write.mode("append").parquet(landing)
    J.run_to_end([start(J.read_record_stream(spark, landing, max_files_per_trigger=None))])


def test_late_first_delivery_counts_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    early = record(1, at(3, 9), "2000-01-03 09:00:00,5.25,1")
    late = record(2, at(3, 9, 5), "2000-01-03 09:05:00,5.5,1")
    bad = record(3, at(3, 9, 6), "# note")
    newer = record(4, at(3, 12), "2000-01-03 12:00:00,6,1")

    def start(stream):
        return J.start_clean_records(stream, out, f"{out}/checkpoint", available_now=True, partitions=2)

    # Copies in one delivery, a first delivery three hours late, and copies after a restart.
    for rows in ([early, early, newer], [late, bad, early], [late, bad, newer]):
        deliver(spark, landing, rows, start)
    trades, rejects = (spark.read.parquet(f"{out}/{x}") for x in ("trades", "quarantine"))
    assert sorted(r.sequence_number for r in trades.collect()) == ["001", "002", "004"]
    assert [(r.sequence_number, r.reject_reason) for r in rejects.collect()] == [("003", "field_count")]


def test_earlier_keys_are_read_once_a_batch(spark, tmp_path):
    first, second, empty = record(1, at(3, 9), "2000-01-03 09:00:00,5,1"), record(2, at(3, 9), "# note"), ("shard-1", "003", at(3, 9), None, None)

    def deliver(batch_id, *rows):
        return ST.first_deliveries(spark.createDataFrame(rows, TICK_RECORDS_SCHEMA), batch_id, str(tmp_path), I.parse_records)

    with deliver(0, first, first) as new:
        assert [r.price for r in new.collect()] == [5.0]
    for _ in range(2):
        with deliver(1, first, second, empty, empty) as new:
            assert {(r.sequence_number, r.symbol, r.reject_reason) for r in new.collect()} == {("002", "ABCDH0", "field_count"), ("003", None, "encoding")}
    with deliver(2, second, record(4, at(3, 9), "2000-01-03 09:00:00,6,1")) as new:
        assert new.count() == 1
        # Damaged for the test: comparing keys again would fail.
        for piece in tmp_path.rglob("*.parquet"):
            piece.write_bytes(b"damaged")
        assert [r.price for r in new.collect()] == [6.0]


def test_staged_stream_keeps_each_text_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "table")

    def start(stream):
        return J.start_stage_raw_records(stream, out, str(tmp_path / "checkpoint"), available_now=True, partitions=2)

    first = record(1, at(3, 12), "a\rb,1,2")
    deliver(spark, landing, [first, record(2, at(3, 12), " c ,3,4")], start)
    deliver(spark, landing, [first, record(3, at(3, 9), "d,5,6")], start)
    schema = "shard_id STRING, sequence_number STRING, partition_key STRING, trade_ts STRING, trade_value FLOAT, trade_volume INT"
    got = {(r.trade_ts, r.trade_value, r.trade_volume) for r in S.read_staged_csv(spark, out, schema).collect()}
    assert got == {("a\rb", 1.0, 2), (" c ", 3.0, 4), ("d", 5.0, 6)}


TRADES = "symbol string, ts timestamp, price double, volume int"


def test_late_trades_revise_reports(spark, tmp_path):
    batches = [
        [("S", at(3, 9), 100.0, 1), ("S", at(5, 9), 110.0, 1), ("T", at(3, 9), 1.0, 1)],
        # The last bar of 3 January changes, so that the alert of 5 January must go.
        [("S", at(3, 9, 7), 109.0, 2)],
        # A day between two others, and a trade long after all of them.
        [("S", at(4, 9), 50.0, 1), ("S", at(3, 9, 0, 30), 0.5, 7), ("S", at(3, 9, year=2226), 51.0, 1)],
    ]
    out = str(tmp_path / "out")

    def run(k):
        revised.revise_reports(spark.createDataFrame(batches[k], TRADES), k, out)
        return {(r.report, r.symbol, r.window_start): r.line for r in revised.read_reports(spark, out).collect()}

    first = run(0)
    assert first["alert_previous", "S", at(5, 9)].startswith("Large Change Detected of 10.00% (100.0 - 110.0)")
    second = run(1)
    assert ("alert_previous", "S", at(5, 9)) not in second
    assert second["alert_previous", "S", at(3, 9, 5)].startswith("Large Change Detected of 9.00%")
    assert second["change", "S", at(5, 9)].endswith("110.0, 110.0, 0.92, 1, 1, -50.00")
    assert run(1) == second
    third = run(2)
    assert third["change", "S", at(3, 9)].endswith("100.0, 0.5, 0.00, 7, 1, 0.00")
    assert "is: 100.5 and the total volume of trades is: 8" in third["totals", "S", at(3, 9)]
    assert third["alert_previous", "S", at(5, 9)].startswith("Large Change Detected of 120.00% (50.0 - 110.0)")
    assert third["change", "S", at(3, 9, year=2226)].endswith("51.0, 51.0, -53.64, 1, 1, 0.00")
    whole = str(tmp_path / "whole")
    revised.revise_reports(spark.createDataFrame(sum(batches, []), TRADES), 0, whole)
    assert bag(revised.read_reports(spark, whole).collect()) == bag(revised.read_reports(spark, out).collect())


def test_late_stored_windows_find_their_place(spark, tmp_path):
    out = str(tmp_path / "out")

    def run(k, *windows):
        rows = [(start, start + dt.timedelta(seconds=10), value) for start, value in windows]
        revised.revise_previous_average(spark.createDataFrame(rows, revised.STORED_AVERAGES), k, out)
        return {r.window_start: r.prev_avg_trade_value for r in revised.read_previous_average(spark, out).collect()}

    assert run(0, (at(3, 9), 1.0), (at(9, 9), 2.0)) == {at(3, 9): None, at(9, 9): 1.0}
    expected = {at(3, 8): None, at(3, 9): 4.0, at(5, 9): 1.0, at(5, 10): 3.0, at(9, 9): None}
    for _ in range(2):
        assert run(1, (at(5, 9), 3.0), (at(5, 10), None), (at(3, 8), 4.0)) == expected


def test_live_views_show_each_window_once(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def start(stream):
        sql_job.register_trade_views(spark, sql_job.live_trades(stream))
        rows = spark.sql("SELECT * FROM window_stats")
        return J.start_batches(rows, J.parquet_writer, out, str(tmp_path / "checkpoint"), available_now=True, partitions=2)

    first = record(1, at(3, 9), "2000-01-03 09:00:01,0.00000000004,1")
    deliver(spark, landing, [first, first, record(2, at(3, 9), "2000-01-03 09:00:09,,4")], start)
    deliver(spark, landing, [first, record(3, at(3, 9), "2226-01-03 09:00:00,100000000000000000000000000000,1")], start)
    spark.sql("SELECT symbol, trade_ts, price, volume FROM trades")
    # The closing record is as late as the newest trade needs.
    end_of_input_record(spark, at(3, 9, year=2226)).write.mode("append").parquet(landing)
    J.run_to_end([start(J.read_record_stream(spark, landing, max_files_per_trigger=None))])
    got = {r.window_start: (r.total_trade_value, r.total_trade_volume) for r in spark.read.parquet(out).collect()}
    assert got == {at(3, 9): (4e-11, 5), at(3, 9, year=2226): (1e29, 1)}


@pytest.mark.parametrize("partitions", [1, 4])
def test_sums_of_any_price(spark, partitions):
    cases = {"a": [1e40], "b": [6e37, 6e37], "c": [0.1] * 10, "d": [4e-11, 1.0], "e": [None], "f": [1e18, 1e18, 3.0], "g": [1000000000000.5]}
    rows = [(k, price, 1) for k, prices in cases.items() for price in prices]
    trades = spark.createDataFrame(rows, "symbol string, price double, volume int").repartition(partitions)
    got = {r.symbol: r for r in trades.groupBy("symbol").agg(B.exact_sum("price").alias("s"), B.exact_notional().alias("n")).collect()}
    expected = {"a": 1e40, "b": 1.2e38, "c": 1.0, "d": 1.00000000004, "e": None, "f": 2e18, "g": 1000000000000.5}
    assert {k: r.s for k, r in got.items()} == expected == {k: r.n for k, r in got.items()}
    # The same in two steps, as from small windows to large ones.
    parts = trades.groupBy("symbol", F.spark_partition_id().alias("p")).agg(*B.sum_parts("price")).groupBy("symbol").agg(*B.added_parts())
    assert {r.symbol: r.s for r in parts.select("symbol", B.parts_total().alias("s")).collect()} == expected


def test_replaced_pieces_are_not_read(spark, tmp_path):
    path = str(tmp_path / "rows")
    for batch_id, rows in enumerate([[("2000-01-03", "a"), ("2000-01-04", "b")], [("2000-01-03", "c"), (None, "d")]]):
        ST.write_piece(spark.createDataFrame(rows, "day string, line string"), path, batch_id, "day")

    def newest(**besides):
        rows = ST.newest(ST.read_parts(spark, path, T.StructType().add("line", "string"), "day"), "day", **besides)
        return sorted(r.line for r in rows.collect())

    assert newest(besides=1) == ["a", "b"]
    # Damaged for the test: reading this piece would fail.
    for piece in (tmp_path / "rows" / "day=2000-01-03" / "batch=0").glob("*.parquet"):
        piece.write_bytes(b"damaged")
    assert newest() == ["b", "c"]


def test_reports_do_not_read_their_own_bars_back(spark, tmp_path, monkeypatch):
    def write_piece(rows, path, *args, before=ST.write_piece, **kw):
        before(rows, path, *args, **kw)
        # Damaged for the test: reading the bars that were just stored would fail.
        for piece in (tmp_path / "bars").rglob("*.parquet"):
            piece.write_bytes(b"damaged")

    monkeypatch.setattr(ST, "write_piece", write_piece)
    rows = [(None, at(3, 9), 5.0, 1), ("S", at(3, 9), None, 2), ("S", at(3, 9), None, 2), ("S", at(3, 9, 1), 7.0, 1)]
    revised.revise_reports(spark.createDataFrame(rows, TRADES), 0, str(tmp_path))
    lines = {(r.report, r.symbol, r.window_start.minute): r.line.split(", ", 1)[-1] for r in revised.read_reports(spark, str(tmp_path)).collect()}
    assert {k[1:]: line for k, line in lines.items() if k[0] == "change"} == {
        (None, 0): "5.0, 5.0, 0.00, 1, 1, 0.00",
        ("S", 0): "0.0, null, 0.00, 2, 2, 0.00",
        ("S", 1): "7.0, 7.0, 0.00, 1, 1, -50.00",
    }
    assert lines["totals", "S", 0].endswith(" is: 7.0 and the total volume of trades is: 5")

"""What a task or a stream must hold grows with bars, not with records. All records are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tickstream import session
from tickstream.operators import bars as B
from tickstream.operators import ingest as I
from tickstream.plans import publish as PUB
from tickstream.sources.tables import TICK_LINES_SCHEMA, TICK_RECORDS_SCHEMA
from tickstream.streaming import jobs as J
from tickstream.streaming.closed import closed_trades
from tickstream.streaming.previous import ROCKSDB_PROVIDER
from tickstream.streaming.stored import first_deliveries

LINE = ("/feed/ABC/1.txt", 1, "03/01/2000,09:30:00,5.5,1")
RECORD = ("shard-1", "001", dt.datetime(2000, 1, 3, 9), "ABC", bytearray(b"2000-01-03 09:00:00,5.5,1"))


def test_copies_are_removed_after_rows_are_dealt_out(spark):
    rows = I.load_trade_lines(spark.createDataFrame([LINE, LINE], TICK_LINES_SCHEMA))
    assert rows.count() == 1
    plan = rows._jdf.queryExecution().executedPlan().toString()
    reading = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "Aggregate" in plan and "Aggregate" not in reading


def test_more_lines_are_dealt_to_more_tasks(spark, monkeypatch):
    before = spark.conf.get(session.FIRST_PARTS, None)
    monkeypatch.setattr(session, "PART_ROWS", 2)
    try:
        lines = spark.createDataFrame([(LINE[0], n, LINE[2]) for n in range(50)], TICK_LINES_SCHEMA)
        assert I.load_trade_lines(lines).rdd.getNumPartitions() == 25
        assert spark.conf.get(session.FIRST_PARTS) == "25"
    finally:
        spark.conf.unset(session.FIRST_PARTS) if before is None else spark.conf.set(session.FIRST_PARTS, before)


def test_a_task_holds_at_most_200_000_rows(spark):
    before = spark.conf.get(session.FIRST_PARTS, None)
    try:
        assert session.shuffle_parts(spark.range(4_000_000)) == 20
    finally:
        spark.conf.unset(session.FIRST_PARTS) if before is None else spark.conf.set(session.FIRST_PARTS, before)


def test_published_lines_are_shuffled_once(spark):
    """Besides that shuffle, only the counts of a file's blocks move."""
    lines = spark.createDataFrame([(LINE[0], n, LINE[2]) for n in (2, 1, 3, 3)], TICK_LINES_SCHEMA)
    records = PUB.publish_lines_as_records(lines)
    rows = records.collect()
    assert sorted(r["line_no"] for r in rows) == [1, 2, 3]
    by_shard = {k: [r["seq"] for r in sorted(rows, key=lambda r: r["line_no"]) if r["shard"] == k] for k in range(PUB.SHARDS)}
    assert all(seq == list(range(1, len(seq) + 1)) for seq in by_shard.values())
    plan = records._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan and "rangepartitioning" in records._jdf.queryExecution().executedPlan().toString()


def test_closed_trades_are_added_up_without_another_shuffle(spark, tmp_path):
    early, late = dt.datetime(2000, 1, 3, 9), dt.datetime(2000, 1, 3, 10)
    rows = [("shard-1", "001", "ABC", early, 5.5, 1), ("shard-1", "001", "ABC", early, 5.5, 1), ("shard-1", "002", "ABC", late, 6.5, 1)]
    trades = spark.createDataFrame(rows, "shard_id string, sequence_number string, symbol string, trade_ts timestamp, price double, volume int")
    bars = B.bars(closed_trades(trades, 0, str(tmp_path), "10 seconds", "5 seconds"), "10 seconds", B.stats_measures(), window_col="w")
    assert [r["total_trade_volume"] for r in bars.collect()] == [1]
    plan = bars._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("start", [J.start_change_report, J.start_price_alerts])
def test_maxima_of_a_stream_need_no_record_keys(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([RECORD, RECORD], TICK_RECORDS_SCHEMA).write.parquet(landing)
    stream = J.read_record_stream(spark, landing)
    query = start(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True, partitions=1)
    J.run_to_end([query])
    assert not any("dedupe" in s.operatorName for p in query.recentProgress for s in p.stateOperators)


def test_state_is_kept_outside_the_heap(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.unset(key)
    try:
        landing = str(tmp_path / "landing")
        spark.createDataFrame([RECORD], TICK_RECORDS_SCHEMA).write.parquet(landing)
        stream = J.read_record_stream(spark, landing)
        J.run_to_end([J.start_window_totals(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True, partitions=1)])
        assert spark.conf.get(key) == ROCKSDB_PROVIDER
    finally:
        spark.conf.set(key, before)


def test_delivered_records_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "PART_ROWS", 2)
    before = spark.conf.get(session.FIRST_PARTS, None)
    rows = [(RECORD[0], f"{n:03d}", *RECORD[2:]) for n in range(50)]
    try:
        with first_deliveries(spark.createDataFrame(rows + rows[:10], TICK_RECORDS_SCHEMA), 0, str(tmp_path)) as new:
            assert new.rdd.getNumPartitions() == 30
            assert new.count() == 50
    finally:
        spark.conf.unset(session.FIRST_PARTS) if before is None else spark.conf.set(session.FIRST_PARTS, before)

"""Loading rules for the three inputs: every accepted and every rejected shape.

All payloads and lines below are made up for the test, including the
deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tickstream.operators import ingest as I

RECORD_SCHEMA = "shard_id string, sequence_number string, arrival_time timestamp, partition_key string, data binary"
ARRIVAL = dt.datetime(2000, 1, 3, 9, 31)


def records(spark, payloads):
    rows = [("shard-1", f"{i:056d}", ARRIVAL, "XYZ", bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def clean(spark, payloads):
    out = I.clean_tick_records(records(spark, payloads)).orderBy("sequence_number").collect()
    return [(r.reject_reason, r.trade_ts, r.price, r.volume) for r in out]


@pytest.mark.parametrize(
    "payload, expected",
    [
        (b"2000-01-03 09:30:00,100.5,1", (None, dt.datetime(2000, 1, 3, 9, 30), 100.5, 1)),
        (b"2000-01-03 09:30:00,100.5,1\r", (None, dt.datetime(2000, 1, 3, 9, 30), 100.5, 1)),
        (b"2000/01/03 09:30:00,100.5,1", (None, dt.datetime(2000, 1, 3, 9, 30), 100.5, 1)),
        (b"2000-01-03 09:30:09.999,101.5,2", (None, dt.datetime(2000, 1, 3, 9, 30, 9, 999000), 101.5, 2)),
        (b'"2000-01-03 09:30:00,100.5,1"', (None, dt.datetime(2000, 1, 3, 9, 30), 100.5, 1)),
        (b"2000-01-03 09:30:00,,1", (None, dt.datetime(2000, 1, 3, 9, 30), None, 1)),
        (b"2000-01-03 09:30:00,,100.5,1", ("field_count", None, None, None)),
        (b"2000-01-03 09:30:00", ("field_count", None, None, None)),
        (b"", ("field_count", None, None, None)),
        (b"2000-02-31 09:30:00,100.5,1", ("timestamp", None, None, None)),
        (b"2000-01-03 09:30:60,100.5,1", ("timestamp", None, None, None)),
        (b"2000-01-03 09:30:00,NaN,1", ("price", None, None, None)),
        (b"2000-01-03 09:30:00,Infinity,1", ("price", None, None, None)),
        (b"2000-01-03 09:30:00,100.5,1.5", ("volume", None, None, None)),
        (b"2000-01-03 09:30:00,100.5,3000000000", ("volume", None, None, None)),
        (b"2000-01-03 09:30:00,100.5,1\x9c", ("encoding", None, None, None)),
        (b'"2000-01-03 09:30:00,100.5,1" x"', ("encoding", None, None, None)),
    ],
)
def test_record_rules(spark, payload, expected):
    assert clean(spark, [payload]) == [expected]


def test_redelivered_records_count_once_and_retries_stay(spark):
    base = records(spark, [b"2000-01-03 09:30:00,100.5,1", b"2000-01-03 09:30:00,100.5,1"])
    doubled = base.unionByName(base.limit(1))
    cleaned = I.clean_tick_records(doubled)
    assert cleaned.count() == 2
    assert cleaned.where("reject_reason IS NULL").count() == 2


def test_valid_plus_rejected_equals_distinct_records(spark, data_root):
    from tickstream.plans.batch import tick_records

    raw = tick_records(spark, f"{data_root}/odd")
    cleaned = I.clean_tick_records(raw)
    distinct = raw.select("shard_id", "sequence_number").distinct().count()
    assert cleaned.where("reject_reason IS NULL").count() + cleaned.where("reject_reason IS NOT NULL").count() == distinct


LINE_SCHEMA = "file_path string, line_no long, value string"
PATH = "/data/feeds/gw-1/ABCDH6/trades-2000-01-03.txt"


@pytest.mark.parametrize(
    "line, expected",
    [
        ("03/01/2000,09:30:00,100.0,10", (None, dt.datetime(2000, 1, 3, 9, 30), 100.0, 10)),
        ("3/1/2000,9:5:7,100.0,10", (None, dt.datetime(2000, 1, 3, 9, 5, 7), 100.0, 10)),
        ("03/01/2000,09:30:00,100.0,10\r", (None, dt.datetime(2000, 1, 3, 9, 30), 100.0, 10)),
        ("2000/01/03,09:30:00,-0.25,10", (None, dt.datetime(2000, 1, 3, 9, 30), -0.25, 10)),
        ("03/01/2000,09:30:00,100.0,10,X", (None, dt.datetime(2000, 1, 3, 9, 30), 100.0, 10)),
        ("03/01/2000,09:30:00,100.0,10,", (None, dt.datetime(2000, 1, 3, 9, 30), 100.0, 10)),
        ("03/01/2000,09:30:00", ("field_count", None, None, None)),
        ("", ("field_count", None, None, None)),
        ("# gateway heartbeat", ("field_count", None, None, None)),
        ("30/02/2000,09:30:00,100.0,10", ("timestamp", None, None, None)),
        ("03/01/2000,24:00:00,100.0,10", ("timestamp", None, None, None)),
        ("03/01/2000,09:30:00,,10", ("price", None, None, None)),
        ("03/01/2000,09:30:00,NaN,10", ("price", None, None, None)),
        ("03/01/2000,09:30:00,100.0,1.5", ("volume", None, None, None)),
        ("03/01/2000,09:30:00,100.0,12a", ("volume", None, None, None)),
        ("03/01/2000,09:30:00,100.0,-", ("volume", None, None, None)),
        ("03/01/2000,09:30:00,100.0,1e3", ("volume", None, None, None)),
    ],
)
def test_line_rules(spark, line, expected):
    lines = spark.createDataFrame([(PATH, 1, line)], LINE_SCHEMA)
    r = I.load_trade_lines(lines).collect()[0]
    assert r.symbol == "ABCDH6"
    assert (r.reject_reason, r.ts, r.price, r.volume) == expected


def test_copies_of_a_file_count_once_but_repeated_lines_twice(spark):
    rows = [(PATH, 1, "03/01/2000,09:30:00,100.0,10"), (PATH, 2, "03/01/2000,09:30:00,100.0,10")]
    lines = spark.createDataFrame(rows + rows, LINE_SCHEMA)
    assert I.load_trade_lines(lines).count() == 2


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2000-01-03 09:30:00", dt.datetime(2000, 1, 3, 9, 30)),
        (" 2000-01-03T09:30:00.5 ", dt.datetime(2000, 1, 3, 9, 30, 0, 500000)),
        ("2000/01/03 09:30:00", dt.datetime(2000, 1, 3, 9, 30)),
        ("2000-02-30 09:30:00", None),
        (None, None),
    ],
)
def test_staged_times(spark, text, expected):
    staged = spark.createDataFrame([(text, 1.5, 2)], "trade_ts string, trade_value float, trade_volume int")
    r = I.type_staged_ticks(staged).collect()[0]
    assert r.ts == expected
    assert r.reject_reason == (None if expected else "timestamp")
    assert (r.trade_value, r.trade_volume) == (1.5, 2)

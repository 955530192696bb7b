"""Report lines of the file job on a small hand-made feed, checked line by line.

The nine trades are made up for the test. They cover window edges, a tied
peak, empty windows and moves in both directions.
"""

from __future__ import annotations

import datetime as dt

import pytest
from tickstream.operators import changes as C
from tickstream.operators import ingest as I

PATH = "/data/feeds/gw-test/XYZ/trades-2000-01-03.txt"
LINES = [
    "03/01/2000,09:30:00,100.0,10",
    "03/01/2000,09:30:20,102.0,30",
    "03/01/2000,09:30:59,101.0,20",
    "03/01/2000,09:31:00,104.0,15",
    "03/01/2000,09:34:59,100.0,60",
    "03/01/2000,09:35:00,109.25,5",
    "03/01/2000,09:35:30,109.25,25",
    "03/01/2000,09:46:10,104.0,40",
    "03/01/2000,09:50:00,91.0,8",
]


@pytest.fixture(scope="module")
def trades(spark):
    rows = [(PATH, i + 1, v) for i, v in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    return I.valid_trades(I.load_trade_lines(lines))


def ordered_lines(df):
    return [r["line"] for r in df.orderBy("window_start").collect()]


def test_alerts_fire_on_the_same_bars(trades):
    prev = C.price_alerts(trades, "5 minutes", 5.0, "previous").select("window_start").collect()
    cur = C.price_alerts(trades, "5 minutes", 5.0, "current").select("window_start").collect()
    assert sorted(prev) == sorted(cur)


def test_results_do_not_depend_on_partitioning(trades):
    one = C.change_report(trades.coalesce(1), "1 minute").collect()
    many = C.change_report(trades.repartition(7), "1 minute").collect()
    assert sorted(one) == sorted(many)

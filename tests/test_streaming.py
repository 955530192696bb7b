"""The previous-bar step on a stream keeps its state across a restart.

One made-up symbol, 1-minute maxima, no watermark delay, one file per
micro-batch; the second run reuses the first run's checkpoint.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from tickstream.operators import bars as B
from tickstream.streaming import jobs as J
from tickstream.streaming.previous import with_previous_stream

SCHEMA = "symbol string, ts timestamp, price double"


def _drop(spark, tmp_path, landing, i, rows, start):
    part = str(tmp_path / f"part{i}")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(part)
    dst = os.path.join(landing, f"{i:03d}.parquet")
    shutil.copyfile(glob.glob(os.path.join(part, "*.parquet"))[0], dst)
    os.utime(dst, (start + i, start + i))


def _run(spark, landing, out, ckpt):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", "1").parquet(landing)
    bars = B.bars(stream, "1 minute", [F.max("price").alias("max_price")], delay="0 seconds")
    rows = with_previous_stream(bars, ["max_price"])
    J.run_to_end([J.start_batches(rows, J.parquet_writer, out, ckpt, available_now=True, partitions=2)])
    return {(r.window_start, r.max_price, r.prev_max_price) for r in spark.read.parquet(out).collect()}


def test_previous_bar_survives_a_restart(spark, tmp_path):
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    start = time.time() - 1000
    t = lambda h, m, s=0: dt.datetime(2000, 1, 3, h, m, s)
    _drop(spark, tmp_path, landing, 0, [("S", t(9, 30), 1.0)], start)
    _drop(spark, tmp_path, landing, 1, [("S", t(9, 31, 10), 2.0)], start)
    _drop(spark, tmp_path, landing, 2, [("S", t(9, 35, 10), 3.0)], start)
    first = _run(spark, landing, out, ckpt)
    assert first == {(t(9, 30), 1.0, None), (t(9, 31), 2.0, 1.0)}
    _drop(spark, tmp_path, landing, 3, [("S", t(9, 40), 4.0)], start)
    # A far-future row of another symbol closes the last windows.
    _drop(spark, tmp_path, landing, 4, [("Z", t(23, 0), 0.0)], start)
    both = _run(spark, landing, out, ckpt)
    assert both == first | {(t(9, 35), 3.0, 2.0), (t(9, 40), 4.0, 3.0)}

"""Jobs without a single exact answer, checked by laws and brute force."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from tickstream.plans import batch


def test_publish_every_line_once_in_consecutive_batches(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    out = batch.publish_lines_as_records(spark, data_dir)
    lines = batch.tick_lines(spark, data_dir)
    distinct = lines.select("file_path", "line_no").distinct().count()
    assert out.count() == distinct
    assert out.select("file_path", "line_no").distinct().count() == distinct
    per_shard = out.groupBy("shard").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count("*").alias("n"))
    for r in per_shard.collect():
        assert 0 <= r.shard < 4 and r.lo == 1 and r.hi == r.n
    assert out.where(F.col("batch") != F.floor((F.col("seq") - 1) / 20) + 1).count() == 0
    sample = out.join(lines.dropDuplicates(["file_path", "line_no"]), ["file_path", "line_no"]).limit(2000).collect()
    for r in sample:
        text = bytes(r.data).decode("utf-8")
        assert text.startswith('"') and json.loads(text) == r.value
    again = batch.publish_lines_as_records(spark, data_dir).select("file_path", "line_no", "partition_key", "shard", "seq")
    assert again.exceptAll(out.select("file_path", "line_no", "partition_key", "shard", "seq")).count() == 0


def test_sequence_follows_path_and_line_order(spark, data_root):
    out = batch.publish_lines_as_records(spark, os.path.join(data_root, "sf0.001")).collect()
    for shard in {r.shard for r in out}:
        rows = sorted((r for r in out if r.shard == shard), key=lambda r: (r.file_path, r.line_no))
        assert [r.seq for r in rows] == list(range(1, len(rows) + 1))


def test_latency_quantiles_lie_within_one_percent_of_the_exact_rank(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    approx = {(r.symbol, r.trade_date): r for r in batch.arrival_latency_quantiles(spark, data_dir).collect()}
    trades = batch.record_trades(spark, data_dir).select(
        "symbol",
        F.to_date("trade_ts").alias("trade_date"),
        ((F.unix_micros("arrival_time") - F.unix_micros("trade_ts")) / 1e6).alias("latency"),
    )
    groups = {}
    for r in trades.collect():
        groups.setdefault((r.symbol, r.trade_date), []).append(r.latency)
    assert set(groups) == set(approx)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = approx[key]
        assert row.records == n and row.max_seconds == values[-1]
        for q, got in ((0.5, row.p50_seconds), (0.9, row.p90_seconds), (0.99, row.p99_seconds)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{key}: {got} is not a latency of the group"
            assert min(abs(rk - exact_rank) for rk in ranks) <= max(1, 0.01 * n)


def test_partitioned_table_replaces_dates_on_rerun(spark, data_root, tmp_path):
    from tickstream.sinks import files as S

    data_dir = os.path.join(data_root, "sf0.001")
    rows = batch.record_trades(spark, data_dir).select(F.to_date("trade_ts").alias("trade_date"), "symbol", "sequence_number")
    path = str(tmp_path / "by_date")
    S.overwrite_partitions(rows, path, ["trade_date"])
    S.overwrite_partitions(rows, path, ["trade_date"])
    assert spark.read.parquet(path).count() == rows.count()
    one_day = rows.where(F.col("trade_date") == rows.agg(F.min("trade_date")).first()[0])
    S.overwrite_partitions(one_day, path, ["trade_date"])
    assert spark.read.parquet(path).count() == rows.count()


def test_views_are_replaced(spark, data_root):
    from tickstream.plans.sql_job import register_trade_views

    trades = batch.record_trades(spark, os.path.join(data_root, "sf0.001"))
    register_trade_views(spark, trades.limit(0))
    assert spark.sql("SELECT * FROM window_stats").count() == 0
    register_trade_views(spark, trades)
    assert spark.sql("SELECT * FROM window_stats").count() > 0


def test_text_reports_are_written_per_report(spark, data_root, tmp_path):
    from tickstream.plans.file_job import REPORTS, run_file_reports

    out = str(tmp_path / "file_job")
    rows = run_file_reports(spark, batch.tick_lines(spark, os.path.join(data_root, "sf0.001")), out)
    for name in REPORTS:
        text = spark.read.text(os.path.join(out, "text", f"report={name}"))
        assert text.count() == rows.where(F.col("report") == name).count()
    assert spark.read.parquet(os.path.join(out, "loaded", "outcome=quarantine")).count() > 0


def test_forty_five_lines_on_one_shard_make_batches_of_20_20_and_5(spark):
    from tickstream.plans.publish import publish_lines_as_records

    # Made-up lines of one file.
    rows = [("/feeds/gw/XYZ/trades.txt", i, f"03/01/2000,09:30:{i % 60:02d},100.0,{i}") for i in range(1, 46)]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, value string")
    out = publish_lines_as_records(lines, shards=1).orderBy("seq").collect()
    assert [r.seq for r in out] == list(range(1, 46))
    assert [r.batch for r in out] == [1] * 20 + [2] * 20 + [3] * 5
    assert [r.line_no for r in out] == list(range(1, 46))


def test_trade_files_are_numbered_line_by_line(spark, tmp_path):
    from tickstream.sources.files import read_trade_files

    # Two made-up trade files, one with CRLF endings and an empty last line.
    folder = tmp_path / "feeds" / "gw-1" / "XYZ"
    folder.mkdir(parents=True)
    (folder / "trades-a.txt").write_text("03/01/2000,09:30:00,100.0,1\n03/01/2000,09:30:01,101.0,2\n\n")
    (folder / "trades-b.txt").write_bytes(b"03/01/2000,09:31:00,102.0,3\r\n# note\r\n")
    got = sorted((r.file_path.split("/")[-1], r.line_no, r.value) for r in read_trade_files(spark, str(tmp_path / "feeds")).collect())
    assert got == [
        ("trades-a.txt", 1, "03/01/2000,09:30:00,100.0,1"),
        ("trades-a.txt", 2, "03/01/2000,09:30:01,101.0,2"),
        ("trades-a.txt", 3, ""),
        ("trades-b.txt", 1, "03/01/2000,09:31:00,102.0,3\r"),
        ("trades-b.txt", 2, "# note\r"),
    ]

"""The file job: five text reports from trade files, sharing one parse.

Lines are parsed once and written as a trade table (rejects go to a
quarantine beside it); every report then reads that table, so the text is
never parsed twice and a lost executor costs only a re-read of the table,
not a re-parse. Each report is kept twice: as rows (report, symbol,
window_start, line) and as plain text in its own folder. A batch run covers
the whole input, so every instrument's last window is reported.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstream.functions import text as X
from tickstream.operators import changes as C
from tickstream.operators import ingest as I
from tickstream.operators import render as R
from tickstream.operators import bars as B
from tickstream.sinks import files as S
from tickstream.streaming.stored import kept

# Report names and the folders their text goes to.
REPORTS = ("change", "alert_previous", "alert_current", "totals", "ratio")


@contextmanager
def report_rows(
    trades: DataFrame,
    change_size: str = "1 minute",
    alert_size: str = "5 minutes",
    alert_threshold: float = 5.0,
    totals_size: str = "1 minute",
    ratio_size: str = "5 minutes",
    ratio_threshold: float = 70.0,
) -> Iterator[dict[str, DataFrame]]:
    """The five reports as ``symbol, window_start, line`` rows, by report name, for use inside the block.

    When the change report and the totals share a window size, one
    aggregate computes the bars of both, which are kept for as long as the block runs; the ratio alerts add them up
    if their windows consist of whole bars. The two price alerts share their
    peak bars as well (Spark reuses the identical shuffle).
    """
    with ExitStack() as held:
        added = False
        if change_size == totals_size:
            measures = B.change_measures() + B.totals_measures()[2:] + B.sum_parts("price")
            minute = held.enter_context(kept(B.bars(trades, change_size, measures)))
            change = C.add_changes(C.with_previous(minute, ["max_price", "max_volume"]))
            totals = minute.select("symbol", "window_start", "window_end", "first_ts", "last_ts", "sum_price", "sum_volume")
            added = B.nests(trades.sparkSession, change_size, ratio_size)
        else:
            change = C.change_report(trades, change_size)
            totals = B.window_totals(trades, totals_size)
        peaks = C.with_previous(B.alert_bars(trades, alert_size), ["max_price"])
        yield {
            "change": R.change_report_lines(change),
            "alert_previous": R.price_alerts_lines_one(C.fire_price_alerts(peaks, alert_threshold, "previous")),
            "alert_current": R.price_alerts_lines_one(C.fire_price_alerts(peaks, alert_threshold, "current")),
            "totals": R.totals_lines(totals),
            "ratio": R.ratio_alert_lines(C.ratio_alerts(minute if added else trades, ratio_size, ratio_threshold, added=added)),
        }


def run_file_reports(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    ratio_size: str = "5 minutes",
    ratio_threshold: float = 70.0,
) -> DataFrame:
    """Run the file job over ``lines``; returns all report lines, as written.

    Writes ``out_dir/loaded`` (trades and quarantine), ``out_dir/reports``
    (rows of all reports, partitioned by report) and the text of each report
    in its own folder, ``out_dir/text/report=<report>``, in one pass.
    """
    loaded_path = os.path.join(out_dir, "loaded")
    S.write_split(I.load_trade_lines(lines), loaded_path)
    trades = spark.read.parquet(os.path.join(loaded_path, "outcome=trades"))
    reports_path = os.path.join(out_dir, "reports")
    with report_rows(trades, ratio_size=ratio_size, ratio_threshold=ratio_threshold) as rows:
        union = None
        for name in REPORTS:
            part = rows[name].select(F.lit(name).alias("report"), "symbol", "window_start", "line")
            union = part if union is None else union.unionByName(part)
        union.write.mode("overwrite").partitionBy("report").parquet(reports_path)
    stored = spark.read.parquet(reports_path)
    (
        stored.sortWithinPartitions("report", "symbol", "window_start")
        .select("report", F.col("line").alias("value"))
        .write.mode("overwrite")
        .partitionBy("report")
        .text(os.path.join(out_dir, "text"))
    )
    return stored.select("report", "symbol", "window_start", "line")


def archive_lines(trades: DataFrame) -> DataFrame:
    """Parsed trades with ``line``: date, time, symbol, price and volume joined by commas.

    The price prints as the shortest decimal that reads back to the same
    double, so the archive can be parsed again without loss.
    """
    line = F.concat_ws(
        ",",
        F.date_format("ts", X.ARCHIVE_DATE),
        F.date_format("ts", X.ARCHIVE_TIME),
        F.col("symbol"),
        X.plain_double(F.col("price")),
        F.col("volume").cast("string"),
    )
    return trades.select("symbol", "ts", "price", "volume", line.alias("line"))

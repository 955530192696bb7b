"""Ending a bounded replay of a record stream.

A streaming aggregate emits a window only once the watermark has passed
it, and a bounded replay stops without moving the watermark past the last
windows. The producer of a replay therefore finishes it with one
end-of-input record: a valid trade of a reserved key, stamped after the newest trade. It pushes the watermark past every open window, so the last windows
of every instrument are emitted; its own window never closes, so it never
appears in a report. Do not send it to a live stream, whose watermark would
then stay in the future.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from tickstream.sources.tables import TICK_RECORDS_SCHEMA

# Reserved key and shard of the end-of-input record.
END_KEY = "~end-of-input"
END_SHARD = "~end-of-input"


def closing_time(newest: datetime.datetime) -> datetime.datetime:
    """A time that closes every window up to a day long that holds ``newest`` or an earlier trade."""
    return newest.replace(microsecond=0) + datetime.timedelta(days=2)


def end_of_input_record(spark: SparkSession, newest: datetime.datetime) -> DataFrame:
    """The one-row record that closes every window of a bounded replay whose newest trade is at ``newest`` (UTC)."""
    end = closing_time(newest)
    payload = end.isoformat(sep=" ", timespec="seconds")[:19].encode("utf-8") + b",0,0"
    return spark.createDataFrame([(END_SHARD, "0", end, END_KEY, bytearray(payload))], TICK_RECORDS_SCHEMA)


def end_of_input_line(newest: datetime.datetime) -> str:
    """The trade line that closes a bounded replay of trade files."""
    return closing_time(newest).strftime("%d/%m/%Y,%H:%M:%S") + ",0,0"

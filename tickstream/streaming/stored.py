"""Tables that a stream keeps in parts, and can look up or replace part by part.

A part is a period (an hour or a day), and each micro-batch writes its own piece of the parts it touches, in
``<part>=<period>/batch=<id>``. A batch that runs again after a failure replaces just its pieces, so the table never loses or
repeats rows. A later batch lists and reads only the periods that concern it, however long the history is.

A table is either *added to*, when all pieces of a period count, or *revised*, when the newest piece replaces
the earlier ones of its period; :func:`newest` reads the latter. Spark moves a finished piece into place as a whole, so readers see
the old or the new state of a period and nothing between.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickstream.operators.ingest import distinct_by_key
from tickstream.session import shuffle_parts


def hour_of(time: str) -> Column:
    """Name of the UTC hour of a time, as 2026-03-02T07."""
    return F.date_format(time, "yyyy-MM-dd'T'HH")


def day_of(time: str) -> Column:
    """Name of the UTC day of a time, in order as text."""
    return F.date_format(time, "yyyy-MM-dd")


def write_piece(
    rows: DataFrame, path: str, batch_id: int, part: str, within: Sequence[str] = (), fmt: str = "parquet", dealt: bool = False
) -> None:
    """Write a batch's piece of every period that ``rows`` has in column ``part``, in a folder for each value of ``within``.

    Rows of a period go to as few tasks as their size allows, so a piece is not cut into a file for each task. Rows that are ``dealt`` out by time
    already stay where they are. Keys of records are long numbers as text, which zstd halves.
    """
    (
        (rows if dealt else rows.hint("rebalance", *within, part))
        .withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .format(fmt)
        .options(**({"compression": "zstd"} if fmt == "parquet" else {}))
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*within, part, "batch")
        .save(path)
    )


def read_parts(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    part: str,
    periods: Sequence[str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rows of some periods, or of all, with the columns of ``schema``, ``part`` and ``batch``; none where nothing is stored yet."""
    full = T.StructType([f for f in schema.fields if f.name not in (*within, part, "batch")])
    for name in (*within, part):
        full = full.add(name, "string")
    full = full.add("batch", "long")
    wanted = "*" if periods is None else "{" + ",".join(sorted(periods)) + "}"
    pattern = "/".join([path, *(f"{name}=*" for name in within), f"{part}={wanted}"])
    try:
        return spark.read.schema(full).option("basePath", path).parquet(pattern)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def newest(rows: DataFrame, part: str, besides: int | None = None) -> DataFrame:
    """Of a revised table's rows, as :func:`read_parts` gives them, those of the newest piece of each period; batch ``besides`` does not count.

    The names of the files tell which pieces there are, so replaced ones are never read.
    """
    piece = re.compile(rf"/{part}=([^/]+)/batch=(-?\d+)/[^/]+$")
    last: dict[str, int] = {}
    for found in filter(None, map(piece.search, rows.inputFiles())):
        period, batch = found[1], int(found[2])
        if batch != besides:
            last[period] = max(batch, last.get(period, batch))
    return rows.where(F.concat_ws("/", part, "batch").isin([f"{period}/{batch}" for period, batch in last.items()]))


def periods_in(rows: DataFrame, part: str) -> list[str]:
    """The periods that a batch touches: as many as hours or days it spans, whatever its size."""
    return [r[0] for r in rows.select(part).distinct().collect()]


DELIVERED = T.StructType().add("shard_id", "string").add("sequence_number", "string")


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Keep rows that are used several times, for as long as the block runs."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def first_deliveries(
    batch: DataFrame, batch_id: int, seen_dir: str, made: Callable[[DataFrame], DataFrame] | None = None
) -> Iterator[DataFrame]:
    """Records of a batch that no earlier batch delivered, each once; at the end of the block their keys are remembered in ``seen_dir``.

    Copies of a record share its arrival time, so only the keys of the arrival hours in the batch are compared. That needs no
    watermark: a first delivery counts however late it comes, and a copy never does.

    ``made``, if given, makes a row of each new record, with its shard_id, sequence_number and arrival_time. These rows are kept and given
    instead, so that new records are found only once for their keys and for all that is written of them.
    """
    columns = ["shard_id", "sequence_number", "arrival_time", "partition_key", "data"]
    key = ["arrival_hour", "shard_id", "sequence_number"]
    hour = hour_of("arrival_time").alias("arrival_hour")
    # A batch of a stream is read in full whatever is asked of it, so one pass tells both its hours and its size.
    hours = {r["arrival_hour"]: r["count"] for r in batch.groupBy(hour).count().collect()}
    parts = shuffle_parts(batch, sum(hours.values()))
    known = read_parts(batch.sparkSession, seen_dir, DELIVERED, "arrival_hour", list(hours))
    compared = bool(known.inputFiles())
    # Dealt out by the key of the join below, records are shuffled only once.
    new = distinct_by_key(batch.select(*columns, hour), parts, *key)
    with ExitStack() as held:
        if compared or not made:
            # Kept before the join, so that no task needs memory for its sort and for the removal of copies at once.
            new = held.enter_context(kept(new))
        if compared:
            new = new.join(known.where(F.col("batch") != batch_id).select(*key), key, "left_anti")
        new = held.enter_context(kept(made(new.select(*columns)))) if made else new.select(*columns)
        yield new
        # Last, since Spark forgets kept rows that come from a folder once it writes there.
        write_piece(new.select(hour, *key[1:]), seen_dir, batch_id, "arrival_hour")

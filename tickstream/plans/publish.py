"""Publishing trade file lines as stream records.

Each line becomes one record: its text JSON-encoded as the payload, a key
that is the same on every run, a shard chosen by the key, a sequence number
that runs 1..n inside each shard in (file_path, line_no) order and a batch
number that groups 20 consecutive records of a shard. Every line is
published exactly once, the last, partial batch included.

Sequence numbers are assigned without any task seeing a whole shard: lines
are counted per block of a file, the block counts are turned into running
offsets (one row per block), and each line adds its position inside its
block to its block's offset. Lines are shuffled once, as text: copies are
removed, lines numbered and records written where they then lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstream.session import shuffle_parts

SHARDS = 4
BATCH_SIZE = 20
# Lines per block when sequence numbers are assigned.
BLOCK_LINES = 100_000


def json_string(text: Column) -> Column:
    """Text as a JSON string literal: quotes, backslashes and control characters escaped."""
    return F.to_json(text.cast("variant"))


def record_key(path: Column, line_no: Column) -> Column:
    """A key per line that does not change between runs: MD5 of path and line number."""
    return F.md5(F.concat(path, F.lit("\n"), line_no.cast("string")))


def shard_of(key: Column, shards: int = SHARDS) -> Column:
    """Shard 0..shards-1 from the first 32 bits of a hexadecimal key."""
    return F.pmod(F.conv(F.substring(key, 1, 8), 16, 10).cast("long"), F.lit(shards)).cast("int")


def publish_lines_as_records(lines: DataFrame, shards: int = SHARDS, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Records for every distinct (file_path, line_no), bad and empty lines included.

    Output: file_path, line_no, data (UTF-8 bytes of the JSON string),
    partition_key, shard, seq and batch = (seq - 1) div batch_size + 1.
    """
    block = F.floor(F.col("line_no") / F.lit(BLOCK_LINES)).alias("block")
    dealt = lines.select("file_path", block, "line_no", "value").repartitionByRange(shuffle_parts(lines), "file_path", "block")
    keyed = dealt.distinct().withColumn("partition_key", record_key(F.col("file_path"), F.col("line_no")))
    records = keyed.withColumn("shard", shard_of(F.col("partition_key"), shards))
    offsets = block_offsets(records, shards)
    # A left join puts no filter on the records, so that these and their offsets share one shuffle.
    position = F.row_number().over(Window.partitionBy("file_path", "block", "shard").orderBy("line_no"))
    numbered = records.withColumn("position", position).join(F.broadcast(offsets), ["file_path", "block"], "left")
    seq = (F.get("offsets", F.col("shard")) + F.col("position")).cast("long")
    return numbered.select(
        "file_path",
        "line_no",
        F.encode(json_string(F.col("value")), "UTF-8").alias("data"),
        "partition_key",
        "shard",
        seq.alias("seq"),
        (F.floor((seq - 1) / F.lit(batch_size)) + 1).cast("long").alias("batch"),
    )


def block_offsets(records: DataFrame, shards: int) -> DataFrame:
    """file_path, block and ``offsets``: for each shard, its number of records in all blocks before this one."""
    sizes = [F.count_if(F.col("shard") == k).alias(f"size_{k}") for k in range(shards)]
    before = Window.orderBy("file_path", "block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.array(*(F.coalesce(F.sum(f"size_{k}").over(before), F.lit(0)) for k in range(shards)))
    return records.groupBy("file_path", "block").agg(*sizes).select("file_path", "block", offsets.alias("offsets"))


def write_published(records: DataFrame, path: str) -> None:
    """Write records as from :func:`publish_lines_as_records` by shard, each file holding a run of consecutive sequence numbers.

    Each of their tasks has neighbouring blocks of lines, so they need not be shuffled again. Keys are hexadecimal text, which zstd halves.
    """
    records.sortWithinPartitions("shard", "seq").write.mode("overwrite").option("compression", "zstd").partitionBy("shard").parquet(path)

"""Loading, cleaning and typing of the raw trade inputs.

Three inputs feed the jobs:

* trade file lines, ``date,time,price,volume`` with day-first dates;
* stream records, whose payload is ``trade_ts,trade_value,trade_volume`` text;
* a staged table of one instrument whose time column is still text.

Every loader keeps bad input instead of failing: each row gets either typed
values or one ``reject_reason``, tested in a fixed order, so that valid plus
rejected rows always add up to the input. All functions take and return
DataFrames. Parsing works on batch and streaming input alike; de-duplication is for batches, those of
a stream included (:mod:`tickstream.streaming.stored`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstream.functions import parse as P
from tickstream.session import shuffle_parts

# Reject reasons, in the order they are tested.
ENCODING = "encoding"
FIELD_COUNT = "field_count"
TIMESTAMP = "timestamp"
PRICE = "price"
VOLUME = "volume"


def settle(parsed: DataFrame) -> DataFrame:
    """Pass parsed rows through a one-row-per-row generator.

    Spark pushes a filter below the projections that compute its columns,
    copying their expressions into the filter: a filter on the reject
    reason would then repeat the whole parse, step by step, inside the
    filter. A generator's output cannot be filtered below the generator, so
    filters on the parsed columns stay above this point and every row is
    parsed once; the generator itself runs inside the generated code.
    """
    return parsed.select(F.inline(F.array(F.struct(*parsed.columns))))


def distinct_by_key(rows: DataFrame, parts: int, *key: str) -> DataFrame:
    """Distinct rows of a table in which rows with the same ``key`` are copies.

    Rows are dealt out by key first. Otherwise each reading task would hash all its rows, few of which are copies, and its
    memory would grow with the files. ``parts`` should grow with the rows (see ``session.shuffle_parts``), as parts joined by
    their compressed size would again be large in memory.
    """
    return rows.repartition(parts, *key).distinct()


def symbol_from_path(path: Column) -> Column:
    """Instrument symbol: the name of the folder just above the file ('' if none)."""
    return F.when(
        path.contains("/"), F.substring_index(F.substring_index(path, "/", -2), "/", 1)
    ).otherwise(F.lit(""))


def parse_trade_lines(lines: DataFrame, value_col: str = "value", path_col: str = "file_path") -> DataFrame:
    """Parse ``date,time,price,volume`` lines into trades with a reject reason.

    Adds ``symbol`` (from the file's folder), ``ts``, ``price``, ``volume`` and
    ``reject_reason`` and drops the text column. One trailing carriage return
    is dropped; fields after the fourth are ignored. Reasons, in order:
    ``field_count`` (fewer than four fields), ``timestamp``, ``price`` (not a
    finite decimal, empty included) and ``volume`` (not an INT).

    The work is laid out in steps (split, fields, typed values, reason) whose
    results are used more than once, so Spark computes each step once per
    row and the generated code stays small.
    """
    keep = [c for c in lines.columns if c != value_col]
    split = lines.select(
        *keep,
        symbol_from_path(F.col(path_col)).alias("symbol"),
        P.split_fields(P.strip_one_cr(F.col(value_col))).alias("_parts"),
    )
    fields = split.select(
        *keep,
        "symbol",
        F.size("_parts").alias("_n"),
        *[P.field(F.col("_parts"), i).alias(f"_f{i}") for i in range(4)],
    )
    typed = fields.select(
        *keep,
        "symbol",
        "_n",
        P.day_first_timestamp(F.col("_f0"), F.col("_f1")).alias("_ts"),
        P.finite_decimal(F.col("_f2")).alias("_price"),
        P.int_value(F.col("_f3")).alias("_volume"),
    )
    reason = (
        F.when(F.col("_n") < 4, F.lit(FIELD_COUNT))
        .when(F.col("_ts").isNull(), F.lit(TIMESTAMP))
        .when(F.col("_price").isNull(), F.lit(PRICE))
        .when(F.col("_volume").isNull(), F.lit(VOLUME))
    )
    with_reason = typed.select("*", reason.alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return settle(
        with_reason.select(
            *keep,
            "symbol",
            F.when(ok, F.col("_ts")).alias("ts"),
            F.when(ok, F.col("_price")).alias("price"),
            F.when(ok, F.col("_volume")).alias("volume"),
            "reject_reason",
        )
    )


def load_trade_lines(lines: DataFrame) -> DataFrame:
    """Typed trades of trade file lines, one row per distinct (file_path, line_no).

    A file delivered twice counts once (its rows are identical copies); a
    line written twice under two numbers counts twice. Copies are removed
    after parsing, so the shuffle carries typed columns instead of text.
    Rows with the same (file_path, line_no) are identical, so removing
    whole-row duplicates removes exactly the copies, with a hash aggregate
    (a ``dropDuplicates`` on the key would sort every row).
    """
    parsed = parse_trade_lines(lines)
    columns = ["file_path", "line_no", "symbol", "ts", "price", "volume", "reject_reason"]
    return distinct_by_key(parsed.select(*columns), shuffle_parts(lines), "file_path", "line_no")


def valid_trades(loaded: DataFrame) -> DataFrame:
    """Rows of a loader's output that carry no reject reason."""
    return loaded.where(F.col("reject_reason").isNull())


def rejected(loaded: DataFrame) -> DataFrame:
    """Rows of a loader's output that were set aside, with their reason."""
    return loaded.where(F.col("reject_reason").isNotNull())


def _parse_payload_columns(records: DataFrame) -> DataFrame:
    raw = records.select("*", P.strip_one_cr(P.utf8_text(F.col("data"))).alias("_raw"))
    decoded = raw.select(
        "*",
        F.when(P.is_quoted(F.col("_raw")), P.json_string_value(F.col("_raw"))).otherwise(F.col("_raw")).alias("_text"),
    )
    split = decoded.select("*", P.split_fields(F.col("_text")).alias("_parts"))
    fields = split.select(
        *records.columns,
        F.col("_text").isNull().alias("_bad_encoding"),
        F.size("_parts").alias("_n"),
        *[P.field(F.col("_parts"), i).alias(f"_f{i}") for i in range(3)],
    )
    return fields.select(
        *records.columns,
        "_bad_encoding",
        "_n",
        P.iso_timestamp(F.col("_f0")).alias("_ts"),
        F.col("_f1").alias("_price_text"),
        P.finite_decimal(F.col("_f1")).alias("_price"),
        P.int_value(F.col("_f2")).alias("_volume"),
    )


def _record_reason() -> Column:
    return (
        F.when(F.col("_bad_encoding"), F.lit(ENCODING))
        .when(F.col("_n") != 3, F.lit(FIELD_COUNT))
        .when(F.col("_ts").isNull(), F.lit(TIMESTAMP))
        .when((F.col("_price_text") != "") & F.col("_price").isNull(), F.lit(PRICE))
        .when(F.col("_volume").isNull(), F.lit(VOLUME))
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Validate stream records into trades with a reject reason (no de-duplication).

    Output: the envelope columns present (shard_id, sequence_number,
    arrival_time), symbol (the record key), trade_ts, price, volume,
    reject_reason. Reasons, in order: ``encoding`` (not UTF-8, or a malformed
    JSON string), ``field_count`` (not exactly three fields), ``timestamp``,
    ``price`` (neither empty nor a finite decimal; an empty price is a valid
    null) and ``volume`` (not an INT). Callers that need only the trade may
    pass just ``partition_key`` and ``data``, so the scan reads no more.
    """
    envelope = [c for c in ("shard_id", "sequence_number", "arrival_time") if c in records.columns]
    parsed = _parse_payload_columns(records).select("*", _record_reason().alias("reject_reason"))
    ok = F.col("reject_reason").isNull()
    return settle(
        parsed.select(
            *envelope,
            F.col("partition_key").alias("symbol"),
            F.when(ok, F.col("_ts")).alias("trade_ts"),
            F.when(ok, F.col("_price")).alias("price"),
            F.when(ok, F.col("_volume")).alias("volume"),
            "reject_reason",
        )
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """One row per (shard_id, sequence_number); redelivered copies are dropped.

    Rows sharing the pair are identical, so whole-row distinct keeps one of each with a
    hash aggregate, where dropDuplicates on the key would sort every row.
    """
    return records.select("shard_id", "sequence_number", "arrival_time", "partition_key", "data").distinct()


def clean_tick_records(records: DataFrame) -> DataFrame:
    """Distinct stream records validated into typed trades, each bad one with a reason."""
    return parse_records(dedupe_records(records))


def decode_record_envelope(records: DataFrame) -> DataFrame:
    """The raw envelope: payload as UTF-8 text (null if not UTF-8) and the metadata.

    Every record is kept, copies included, and the text is otherwise
    unchanged: quotes, carriage returns and white space stay.
    """
    return records.select(
        P.utf8_text(F.col("data")).alias("raw_data"),
        "arrival_time",
        "shard_id",
        "sequence_number",
        "partition_key",
    )


def typed_tick_records(records: DataFrame) -> DataFrame:
    """Typed stream table: every accepted record's trade beside the envelope metadata.

    Uses the same decoding and field rules as :func:`parse_records` but keeps
    repeated records, as a table declared over the stream shows them.
    ``trade_value`` is the FLOAT nearest to the decimal text.
    """
    parsed = _parse_payload_columns(records).select("*", _record_reason().alias("reject_reason"))
    return settle(parsed).where(F.col("reject_reason").isNull()).select(
        F.col("_ts").alias("trade_ts"),
        F.when(F.col("_price_text") != "", F.col("_price_text").try_cast("float")).alias("trade_value"),
        F.col("_volume").alias("trade_volume"),
        "arrival_time",
        "shard_id",
        "sequence_number",
    )


def stage_raw_records(records: DataFrame) -> DataFrame:
    """Cut distinct, UTF-8 payloads into a staged row of text time, FLOAT value and INT volume.

    Whatever the field count: the first field is kept as text, the second
    becomes a FLOAT when it is a finite decimal and the third an INT when it
    is a whole number in range; anything else, or a missing field, is null.
    A quoted payload that is not a valid JSON string is cut as it stands.
    """
    distinct = dedupe_records(records)
    raw = distinct.select("*", P.strip_one_cr(P.utf8_text(F.col("data"))).alias("_raw")).where(
        F.col("_raw").isNotNull()
    )
    text = F.coalesce(F.when(P.is_quoted(F.col("_raw")), P.json_string_value(F.col("_raw"))), F.col("_raw"))
    parts = raw.select("shard_id", "sequence_number", "partition_key", P.split_fields(text).alias("_parts"))
    fields = parts.select(
        "shard_id",
        "sequence_number",
        "partition_key",
        *[P.field(F.col("_parts"), i).alias(f"_f{i}") for i in range(3)],
    )
    return fields.select(
        "shard_id",
        "sequence_number",
        "partition_key",
        F.col("_f0").alias("trade_ts"),
        F.when(P.finite_decimal(F.col("_f1")).isNotNull(), F.col("_f1").try_cast("float")).alias("trade_value"),
        P.int_value(F.col("_f2")).alias("trade_volume"),
    )


def type_staged_ticks(staged: DataFrame) -> DataFrame:
    """Type the staged table's text times; unreadable or null times get reason ``timestamp``.

    The time is trimmed of surrounding white space and read as
    ``yyyy-MM-dd`` or ``yyyy/MM/dd``, a space or ``T``, ``HH:mm:ss[.f]``.
    Every row is kept, with value and volume copied as they are.
    """
    trimmed = staged.select(P.trim_space(F.col("trade_ts")).alias("_text"), "trade_value", "trade_volume")
    typed = trimmed.select(P.iso_timestamp(F.col("_text"), allow_t=True).alias("ts"), "trade_value", "trade_volume")
    return settle(
        typed.select("ts", "trade_value", "trade_volume", F.when(F.col("ts").isNull(), F.lit(TIMESTAMP)).alias("reject_reason"))
    )

"""Reference SQL of the batch jobs, for checking them with an independent engine.

Each constant is one query in DuckDB's dialect over the raw tables
``tick_lines``, ``tick_records`` and ``staged_ticks`` (registered as views
under those names). It states, in plain relational terms, what the Spark job
of the same name in :mod:`tickstream.plans.batch` returns; the tests run
both and compare. Shared steps (cleaning the three inputs) are written once
as common table expressions and put in front of each query.
"""

from __future__ import annotations

# ---------------------------------------------------------------- printing helpers


def java_double(x: str) -> str:
    """SQL text of a double as the JVM prints it: ``104.0``, ``1.0E7``, ``5.0E-4``."""
    a = f"abs({x})"
    s = f"CAST({a} AS VARCHAR)"
    digits = f"ltrim(rtrim(replace(split_part({s}, 'e', 1), '.', ''), '0'), '0')"
    exp_sci = f"TRY_CAST(split_part({s}, 'e', 2) AS INTEGER)"
    exp_dec = (
        f"CASE WHEN {a} >= 1 THEN strpos({s}, '.') - 2 "
        f"ELSE -(length(split_part({s}, '.', 2)) - length(ltrim(split_part({s}, '.', 2), '0')) + 1) END"
    )
    mantissa = f"(left({digits}, 1) || '.' || coalesce(nullif(substr({digits}, 2), ''), '0'))"
    sci = (
        f"(CASE WHEN strpos({s}, 'e') > 0 "
        f"THEN (CASE WHEN strpos(split_part({s}, 'e', 1), '.') > 0 THEN split_part({s}, 'e', 1) "
        f"ELSE split_part({s}, 'e', 1) || '.0' END) || 'E' || {exp_sci} "
        f"ELSE {mantissa} || 'E' || ({exp_dec}) END)"
    )
    body = f"(CASE WHEN {a} = 0 THEN '0.0' WHEN {a} >= 0.001 AND {a} < 10000000 THEN {s} ELSE {sci} END)"
    return f"(CASE WHEN {x} IS NULL THEN NULL ELSE (CASE WHEN {x} < 0 THEN '-' ELSE '' END) || {body} END)"


def fixed2(x: str) -> str:
    """SQL text of a double with two decimals, halves away from zero on the exact binary value."""
    tie = f"({x}) * 8 = floor(({x}) * 8) AND CAST(abs(floor(({x}) * 8)) AS HUGEINT) % 2 = 1"
    return f"(CASE WHEN {tie} THEN printf('%.2f', ({x}) + sign({x}) * 0.001) ELSE printf('%.2f', {x}) END)"


def report_time(x: str) -> str:
    return f"strftime({x}, '%d/%m/%Y %H:%M:%S')"


# ---------------------------------------------------------------- cleaning

LINES = r"""
line_rows AS (
    SELECT DISTINCT file_path, line_no, value FROM tick_lines
),
line_split AS (
    SELECT file_path, line_no,
           regexp_extract(file_path, '([^/]*)/[^/]*$', 1) AS symbol,
           string_split(regexp_replace(value, '\r$', ''), ',') AS parts
    FROM line_rows
),
line_cols AS (
    SELECT file_path, line_no, symbol, len(parts) AS n,
           parts[1] AS f0, parts[2] AS f1, parts[3] AS f2, parts[4] AS f3,
           length(split_part(parts[1], '/', 1)) = 4 AS year_first
    FROM line_split
),
line_typed AS (
    SELECT file_path, line_no, symbol, n,
           CASE WHEN (regexp_matches(f0, '^\d{1,2}/\d{1,2}/\d{4}$') OR regexp_matches(f0, '^\d{4}/\d{1,2}/\d{1,2}$'))
                 AND regexp_matches(f1, '^\d{1,2}:\d{1,2}:\d{1,2}$')
                 AND TRY_CAST(split_part(f1, ':', 3) AS INTEGER) < 60
                THEN try(make_timestamp(
                    TRY_CAST(CASE WHEN year_first THEN split_part(f0, '/', 1) ELSE split_part(f0, '/', 3) END AS BIGINT),
                    TRY_CAST(split_part(f0, '/', 2) AS BIGINT),
                    TRY_CAST(CASE WHEN year_first THEN split_part(f0, '/', 3) ELSE split_part(f0, '/', 1) END AS BIGINT),
                    TRY_CAST(split_part(f1, ':', 1) AS BIGINT),
                    TRY_CAST(split_part(f1, ':', 2) AS BIGINT),
                    TRY_CAST(split_part(f1, ':', 3) AS DOUBLE)))
           END AS ts0,
           CASE WHEN regexp_matches(f2, '^[+-]?(\d+\.?\d*|\.\d+)$') AND isfinite(TRY_CAST(f2 AS DOUBLE))
                THEN TRY_CAST(f2 AS DOUBLE) END AS price0,
           CASE WHEN regexp_matches(f3, '^[+-]?\d+$') THEN TRY_CAST(f3 AS INTEGER) END AS volume0
    FROM line_cols
),
line_loaded AS (
    SELECT file_path, line_no, symbol,
           CASE WHEN n < 4 THEN 'field_count'
                WHEN ts0 IS NULL THEN 'timestamp'
                WHEN price0 IS NULL THEN 'price'
                WHEN volume0 IS NULL THEN 'volume' END AS reject_reason,
           ts0, price0, volume0
    FROM line_typed
),
line_trades AS (
    SELECT file_path, line_no, symbol, ts0 AS ts, price0 AS price, volume0 AS volume
    FROM line_loaded WHERE reject_reason IS NULL
)"""

RECORDS = r"""
rec_rows AS (
    SELECT DISTINCT ON (shard_id, sequence_number) shard_id, sequence_number, arrival_time, partition_key, data
    FROM tick_records
),
rec_raw AS (
    SELECT shard_id, sequence_number, timezone('UTC', arrival_time) AS arrival_time, partition_key, data,
           regexp_replace(try(decode(data)), '\r$', '') AS raw
    FROM rec_rows
),
rec_text AS (
    SELECT *,
           CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                THEN CASE WHEN regexp_matches(raw, '^"([^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*"$')
                          THEN try(json_extract_string(raw, '$')) END
                ELSE raw END AS txt
    FROM rec_raw
),
rec_cols AS (
    SELECT shard_id, sequence_number, arrival_time, partition_key, txt,
           len(string_split(txt, ',')) AS n,
           string_split(txt, ',')[1] AS f0, string_split(txt, ',')[2] AS f1, string_split(txt, ',')[3] AS f2
    FROM rec_text
),
rec_typed AS (
    SELECT *,
           CASE WHEN (regexp_matches(f0, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                      OR regexp_matches(f0, '^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$'))
                 AND TRY_CAST(substr(f0, 18, 2) AS INTEGER) < 60
                THEN try(make_timestamp(TRY_CAST(substr(f0, 1, 4) AS BIGINT), TRY_CAST(substr(f0, 6, 2) AS BIGINT),
                                        TRY_CAST(substr(f0, 9, 2) AS BIGINT), TRY_CAST(substr(f0, 12, 2) AS BIGINT),
                                        TRY_CAST(substr(f0, 15, 2) AS BIGINT), TRY_CAST(substr(f0, 18, 2) AS DOUBLE))
                         + to_microseconds(TRY_CAST(rpad(substr(f0, 21, 6), 6, '0') AS BIGINT)))
           END AS ts0,
           CASE WHEN regexp_matches(f1, '^[+-]?(\d+\.?\d*|\.\d+)$') AND isfinite(TRY_CAST(f1 AS DOUBLE))
                THEN TRY_CAST(f1 AS DOUBLE) END AS price0,
           CASE WHEN regexp_matches(f2, '^[+-]?\d+$') THEN TRY_CAST(f2 AS INTEGER) END AS volume0
    FROM rec_cols
),
rec_loaded AS (
    SELECT shard_id, sequence_number, arrival_time, partition_key AS symbol,
           CASE WHEN txt IS NULL THEN 'encoding'
                WHEN n <> 3 THEN 'field_count'
                WHEN ts0 IS NULL THEN 'timestamp'
                WHEN f1 <> '' AND price0 IS NULL THEN 'price'
                WHEN volume0 IS NULL THEN 'volume' END AS reject_reason,
           ts0, price0, volume0, f1
    FROM rec_typed
),
rec_trades AS (
    SELECT shard_id, sequence_number, arrival_time, symbol, ts0 AS trade_ts, price0 AS price, volume0 AS volume
    FROM rec_loaded WHERE reject_reason IS NULL
)"""

STAGED = r"""
staged_trim AS (
    SELECT regexp_replace(trade_ts, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS t, trade_value, trade_volume
    FROM staged_ticks
),
staged_typed AS (
    SELECT CASE WHEN (regexp_matches(t, '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$')
                      OR regexp_matches(t, '^\d{4}/\d{2}/\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?$'))
                 AND TRY_CAST(substr(t, 18, 2) AS INTEGER) < 60
                THEN try(make_timestamp(TRY_CAST(substr(t, 1, 4) AS BIGINT), TRY_CAST(substr(t, 6, 2) AS BIGINT),
                                        TRY_CAST(substr(t, 9, 2) AS BIGINT), TRY_CAST(substr(t, 12, 2) AS BIGINT),
                                        TRY_CAST(substr(t, 15, 2) AS BIGINT), TRY_CAST(substr(t, 18, 2) AS DOUBLE))
                         + to_microseconds(TRY_CAST(rpad(substr(t, 21, 6), 6, '0') AS BIGINT)))
           END AS ts, trade_value, trade_volume
    FROM staged_trim
),
staged_stats AS (
    SELECT time_bucket(INTERVAL '10 seconds', ts, TIMESTAMP '1970-01-01') AS window_start,
           time_bucket(INTERVAL '10 seconds', ts, TIMESTAMP '1970-01-01') + INTERVAL '10 seconds' AS window_end,
           SUM(CAST(trade_value AS DOUBLE)) / COUNT(trade_value) AS avg_trade_value,
           MAX(CAST(trade_value AS DOUBLE)) AS max_trade_value,
           MIN(CAST(trade_value AS DOUBLE)) AS min_trade_value,
           SUM(CAST(trade_value AS DOUBLE)) AS total_trade_value,
           CAST(SUM(CAST(trade_volume AS BIGINT)) // COUNT(trade_volume) AS INTEGER) AS avg_trade_volume,
           MAX(trade_volume) AS max_trade_volume,
           MIN(trade_volume) AS min_trade_volume,
           CAST(SUM(CAST(trade_volume AS BIGINT)) AS BIGINT) AS total_trade_volume
    FROM staged_typed WHERE ts IS NOT NULL
    GROUP BY 1, 2
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _bucket(size: str, ts: str) -> str:
    return f"time_bucket(INTERVAL '{size}', {ts}, TIMESTAMP '1970-01-01')"


def _bars(source: str, size: str, measures: str, ts: str = "ts") -> str:
    return (
        f"SELECT symbol, {_bucket(size, ts)} AS window_start, {_bucket(size, ts)} + INTERVAL '{size}' AS window_end, "
        f"{measures} FROM {source} GROUP BY 1, 2, 3"
    )


EXACT_SUM = "CAST(SUM(CAST(price AS DECIMAL(38,10))) AS DOUBLE)"
EXACT_NOTIONAL = "CAST(SUM(CAST(price AS DECIMAL(27,10)) * CAST(volume AS DECIMAL(10,0))) AS DOUBLE)"
LONG_SUM = "CAST(SUM(CAST(volume AS BIGINT)) AS BIGINT)"

# ---------------------------------------------------------------- loading

LOAD_TRADE_LINES_SQL = (
    _with(LINES)
    + """
SELECT file_path, line_no, symbol,
       CASE WHEN reject_reason IS NULL THEN ts0 END AS ts,
       CASE WHEN reject_reason IS NULL THEN price0 END AS price,
       CASE WHEN reject_reason IS NULL THEN volume0 END AS volume,
       reject_reason
FROM line_loaded"""
)

CLEAN_TICK_RECORDS_SQL = (
    _with(RECORDS)
    + """
SELECT shard_id, sequence_number, arrival_time, symbol,
       CASE WHEN reject_reason IS NULL THEN ts0 END AS trade_ts,
       CASE WHEN reject_reason IS NULL THEN price0 END AS price,
       CASE WHEN reject_reason IS NULL THEN volume0 END AS volume,
       reject_reason
FROM rec_loaded"""
)

DECODE_RECORD_ENVELOPE_SQL = """
SELECT try(decode(data)) AS raw_data, timezone('UTC', arrival_time) AS arrival_time,
       shard_id, sequence_number, partition_key
FROM tick_records"""

TYPED_TICK_RECORDS_SQL = (
    _with(RECORDS.replace(
        "SELECT DISTINCT ON (shard_id, sequence_number) shard_id, sequence_number, arrival_time, partition_key, data\n    FROM tick_records",
        "SELECT shard_id, sequence_number, arrival_time, partition_key, data FROM tick_records",
    ))
    + """
SELECT ts0 AS trade_ts, CASE WHEN f1 <> '' THEN TRY_CAST(f1 AS FLOAT) END AS trade_value, volume0 AS trade_volume,
       arrival_time, shard_id, sequence_number
FROM rec_loaded WHERE reject_reason IS NULL"""
)

DEDUPE_TICK_RECORDS_SQL = """
SELECT DISTINCT ON (shard_id, sequence_number) shard_id, sequence_number,
       timezone('UTC', arrival_time) AS arrival_time, partition_key, data
FROM tick_records"""

STAGED_TICKS_TYPED_SQL = (
    _with(STAGED)
    + """
SELECT ts, trade_value, trade_volume, CASE WHEN ts IS NULL THEN 'timestamp' END AS reject_reason
FROM staged_typed"""
)

STAGE_RAW_RECORDS_SQL = (
    _with(RECORDS)
    + """,
staged AS (
    SELECT shard_id, sequence_number, partition_key,
           string_split(coalesce(CASE WHEN length(raw) >= 2 AND starts_with(raw, '"') AND ends_with(raw, '"')
                 AND regexp_matches(raw, '^"([^"\\\\\\x00-\\x1f]|\\\\["\\\\/bfnrt]|\\\\u[0-9a-fA-F]{4})*"$')
                 THEN try(json_extract_string(raw, '$')) END, raw), ',') AS parts
    FROM rec_raw WHERE raw IS NOT NULL
)
SELECT shard_id, sequence_number, partition_key, parts[1] AS trade_ts,
       CASE WHEN regexp_matches(parts[2], '^[+-]?(\\d+\\.?\\d*|\\.\\d+)$') AND isfinite(TRY_CAST(parts[2] AS DOUBLE))
            THEN TRY_CAST(parts[2] AS FLOAT) END AS trade_value,
       CASE WHEN regexp_matches(parts[3], '^[+-]?\\d+$') THEN TRY_CAST(parts[3] AS INTEGER) END AS trade_volume
FROM staged"""
)

# ---------------------------------------------------------------- bars

PRICE_VOLUME_RANGE_BARS_SQL = _with(LINES) + _bars(
    "line_trades",
    "1 minute",
    "greatest(MAX(price), 0) AS max_price, MIN(price) AS min_price, greatest(MAX(volume), 0) AS max_volume, "
    "MIN(volume) AS min_volume, COUNT(*) AS trades",
)

BAR_TRADE_SPAN_SQL = _with(LINES) + _bars(
    "line_trades", "1 minute", "MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(*) AS trades"
)

WINDOW_TOTALS_1M_SQL = _with(LINES) + _bars(
    "line_trades", "1 minute", f"MIN(ts) AS first_ts, MAX(ts) AS last_ts, {EXACT_SUM} AS sum_price, {LONG_SUM} AS sum_volume"
)

WINDOW_TOTALS_5M_SQL = _with(RECORDS) + _bars(
    "rec_trades",
    "5 minutes",
    f"MIN(trade_ts) AS first_ts, MAX(trade_ts) AS last_ts, {EXACT_SUM} AS sum_price, {LONG_SUM} AS sum_volume",
    ts="trade_ts",
)

PEAK_BARS = """
peak_bars AS (
    SELECT symbol, window_start, window_end, greatest(max_p, 0) AS max_price,
           CASE WHEN max_p > 0 THEN peak END AS peak_ts
    FROM (
        SELECT symbol, {bucket} AS window_start, {bucket} + INTERVAL '5 minutes' AS window_end,
               MAX(price) AS max_p, arg_min({ts}, [-price, epoch_us({ts})]) FILTER (WHERE price IS NOT NULL) AS peak
        FROM {source} GROUP BY 1, 2, 3
    )
)"""


def _peaks(source: str, ts: str) -> str:
    return PEAK_BARS.format(bucket=_bucket("5 minutes", ts), ts=ts, source=source)


PEAK_PRICE_TIME_SQL = _with(LINES, _peaks("line_trades", "ts")) + """
SELECT symbol, window_start, window_end, max_price, peak_ts FROM peak_bars"""

PRICE_VOLUME_RATIO_BARS_SQL = _with(LINES) + (
    "SELECT *, CASE WHEN sum_volume <> 0 THEN sum_price / sum_volume END AS ratio FROM ("
    + _bars("line_trades", "5 minutes", f"{EXACT_SUM} AS sum_price, {LONG_SUM} AS sum_volume")
    + ")"
)

INSTRUMENT_VWAP_BARS_SQL = _with(LINES) + (
    "SELECT *, CASE WHEN sum_volume <> 0 THEN notional / sum_volume END AS vwap FROM ("
    + _bars("line_trades", "1 minute", f"{EXACT_NOTIONAL} AS notional, {LONG_SUM} AS sum_volume")
    + ")"
)

STATS_MEASURES = (
    f"{EXACT_SUM} / COUNT(price) AS avg_trade_value, MAX(price) AS max_trade_value, MIN(price) AS min_trade_value, "
    f"{EXACT_SUM} AS total_trade_value, "
    "CAST(SUM(CAST(volume AS BIGINT)) // COUNT(volume) AS INTEGER) AS avg_trade_volume, "
    f"MAX(volume) AS max_trade_volume, MIN(volume) AS min_trade_volume, {LONG_SUM} AS total_trade_volume"
)

RECORD_WINDOW_STATISTICS_SQL = _with(RECORDS) + _bars("rec_trades", "10 seconds", STATS_MEASURES, ts="trade_ts")

OHLCV_BARS_SQL = _with(RECORDS) + _bars(
    "rec_trades",
    "1 minute",
    "arg_min(price, [lpad(epoch_us(trade_ts)::VARCHAR, 20, '0'), lpad(epoch_us(arrival_time)::VARCHAR, 20, '0'), shard_id, sequence_number]) "
    "FILTER (WHERE price IS NOT NULL) AS open_price, MAX(price) AS high_price, MIN(price) AS low_price, "
    "arg_max(price, [lpad(epoch_us(trade_ts)::VARCHAR, 20, '0'), lpad(epoch_us(arrival_time)::VARCHAR, 20, '0'), shard_id, sequence_number]) "
    f"FILTER (WHERE price IS NOT NULL) AS close_price, {LONG_SUM} AS volume, COUNT(*) AS trades",
    ts="trade_ts",
)

DAILY_INSTRUMENT_TOTALS_SQL = _with(RECORDS) + f"""
SELECT symbol, CAST(trade_ts AS DATE) AS trade_date, COUNT(*) AS trades, {LONG_SUM} AS volume,
       MAX(price) AS high, MIN(price) AS low, MIN(trade_ts) AS first_ts, MAX(trade_ts) AS last_ts
FROM rec_trades GROUP BY 1, 2"""

STAGED_TABLE_STATISTICS_SQL = _with(STAGED) + "\nSELECT * FROM staged_stats"

# ---------------------------------------------------------------- comparisons


def _change_report(source: str, ts: str) -> str:
    return f"""
change_bars AS (
    {_bars(source, "1 minute", f"MIN({ts}) AS first_ts, MAX({ts}) AS last_ts, greatest(MAX(price), 0) AS max_price, MIN(price) AS min_price, greatest(MAX(volume), 0) AS max_volume, MIN(volume) AS min_volume", ts=ts)}
),
change_report AS (
    SELECT symbol, window_start, window_end, first_ts, last_ts, max_price, min_price,
           CASE WHEN prev_p IS NULL OR prev_p = 0 THEN 0.0 ELSE (max_price - prev_p) / prev_p * 100 END AS price_pct,
           max_volume, min_volume,
           CASE WHEN prev_v IS NULL OR prev_v = 0 THEN 0.0
                ELSE CAST(max_volume - prev_v AS DOUBLE) / CAST(prev_v AS DOUBLE) * 100 END AS volume_pct
    FROM (
        SELECT *, LAG(max_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_p,
                  LAG(max_volume) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_v
        FROM change_bars
    )
)"""


CHANGE_REPORT_SQL = _with(LINES, _change_report("line_trades", "ts")) + "\nSELECT * FROM change_report"
RECORD_CHANGE_REPORT_SQL = _with(RECORDS, _change_report("rec_trades", "trade_ts")) + "\nSELECT * FROM change_report"


def _alerts(base: str) -> str:
    pct = (
        "(max_price - prev_max_price) / prev_max_price * 100"
        if base == "previous"
        else "CASE WHEN max_price <> 0 THEN (max_price - prev_max_price) / max_price * 100 END"
    )
    return f"""
alerts_{base} AS (
    SELECT symbol, window_start, window_end, prev_max_price, max_price, {pct} AS pct, peak_ts
    FROM (
        SELECT *, LAG(max_price) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_max_price FROM peak_bars
    )
    WHERE prev_max_price IS NOT NULL AND prev_max_price <> 0
      AND abs((max_price - prev_max_price) / prev_max_price * 100) > 5
)"""


PRICE_ALERTS_PREVIOUS_BASE_SQL = _with(LINES, _peaks("line_trades", "ts"), _alerts("previous")) + "\nSELECT * FROM alerts_previous"
PRICE_ALERTS_CURRENT_BASE_SQL = _with(LINES, _peaks("line_trades", "ts"), _alerts("current")) + "\nSELECT * FROM alerts_current"
RECORD_PRICE_ALERTS_SQL = _with(RECORDS, _peaks("rec_trades", "trade_ts"), _alerts("previous")) + "\nSELECT * FROM alerts_previous"

RATIO = f"""
ratio_bars AS (
    SELECT *, CASE WHEN sum_volume <> 0 THEN sum_price / sum_volume END AS ratio FROM (
        {_bars("line_trades", "5 minutes", f"MIN(ts) AS first_ts, MAX(ts) AS last_ts, {EXACT_SUM} AS sum_price, {LONG_SUM} AS sum_volume")}
    )
),
ratio_alerts AS (
    SELECT symbol, window_start, window_end, first_ts, last_ts, prev_ratio, ratio,
           (ratio - prev_ratio) / prev_ratio * 100 AS pct
    FROM (SELECT *, LAG(ratio) OVER (PARTITION BY symbol ORDER BY window_start) AS prev_ratio FROM ratio_bars)
    WHERE ratio IS NOT NULL AND prev_ratio IS NOT NULL AND prev_ratio <> 0
      AND abs((ratio - prev_ratio) / prev_ratio * 100) > 70
)"""

RATIO_ALERTS_SQL = _with(LINES, RATIO) + "\nSELECT * FROM ratio_alerts"
RECORD_RATIO_ALERTS_SQL = (
    _with(RECORDS, "line_trades AS (SELECT symbol, trade_ts AS ts, price, volume FROM rec_trades)", RATIO)
    + "\nSELECT * FROM ratio_alerts"
)

PREVIOUS_WINDOW_AVERAGE_SQL = _with(STAGED) + """
SELECT *, LAG(avg_trade_value) OVER (ORDER BY window_start) AS prev_avg_trade_value FROM staged_stats"""

ALERT_COUNTS_BY_DAY_SQL = _with(LINES, _peaks("line_trades", "ts"), _alerts("previous")) + """
SELECT symbol, CAST(window_start AS DATE) AS trade_date, COUNT(*) AS alerts,
       COUNT(*) FILTER (WHERE pct > 0) AS rises, COUNT(*) FILTER (WHERE pct < 0) AS falls,
       MAX(abs(pct)) AS max_abs_pct
FROM alerts_previous GROUP BY 1, 2"""

FILE_STREAM_BAR_RECONCILIATION_SQL = _with(LINES, RECORDS) + f"""
, lb AS (
    SELECT symbol, {_bucket("1 minute", "ts")} AS window_start, COUNT(*) AS n, {LONG_SUM} AS v, MAX(price) AS p
    FROM line_trades GROUP BY 1, 2
), rb AS (
    SELECT symbol, {_bucket("1 minute", "trade_ts")} AS window_start, COUNT(*) AS n, {LONG_SUM} AS v, MAX(price) AS p
    FROM rec_trades GROUP BY 1, 2
)
SELECT coalesce(lb.symbol, rb.symbol) AS symbol, coalesce(lb.window_start, rb.window_start) AS window_start,
       coalesce(lb.n, 0) AS line_trades, coalesce(rb.n, 0) AS record_trades,
       coalesce(lb.v, 0) AS line_volume, coalesce(rb.v, 0) AS record_volume,
       lb.p AS line_max_price, rb.p AS record_max_price
FROM lb FULL OUTER JOIN rb ON lb.symbol = rb.symbol AND lb.window_start = rb.window_start"""

# ---------------------------------------------------------------- feed quality

SHARD_ARRIVAL_COUNTS_SQL = """
SELECT shard_id, time_bucket(INTERVAL '1 minute', timezone('UTC', arrival_time), TIMESTAMP '1970-01-01') AS minute_start,
       COUNT(*) AS records, CAST(SUM(octet_length(data)) AS BIGINT) AS bytes
FROM (SELECT DISTINCT ON (shard_id, sequence_number) * FROM tick_records)
GROUP BY 1, 2"""

REJECT_REASON_COUNTS_SQL = _with(LINES, RECORDS) + """
SELECT 'records' AS feed, shard_id AS source, coalesce(reject_reason, 'ok') AS reason, COUNT(*) AS row_count
FROM rec_loaded GROUP BY 1, 2, 3
UNION ALL
SELECT 'lines', file_path, coalesce(reject_reason, 'ok'), COUNT(*) FROM line_loaded GROUP BY 1, 2, 3"""

FEED_FILE_SUMMARY_SQL = _with(LINES) + """
, ordered AS (
    SELECT file_path, ts0 AS ts, LAG(ts0) OVER (PARTITION BY file_path ORDER BY line_no) AS prev_ts
    FROM line_loaded WHERE reject_reason IS NULL
), disorder AS (
    SELECT file_path, COUNT(*) FILTER (WHERE ts < prev_ts) AS out_of_order FROM ordered GROUP BY 1
)
SELECT l.file_path, any_value(l.symbol) AS symbol, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE reject_reason IS NULL) AS valid,
       COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       MIN(ts0) FILTER (WHERE reject_reason IS NULL) AS first_ts,
       MAX(ts0) FILTER (WHERE reject_reason IS NULL) AS last_ts,
       coalesce(any_value(d.out_of_order), 0) AS out_of_order
FROM line_loaded l LEFT JOIN disorder d ON l.file_path = d.file_path
GROUP BY l.file_path"""

REDELIVERY_REPORT_SQL = """
WITH d AS (SELECT DISTINCT ON (shard_id, sequence_number) * FROM tick_records),
raw AS (SELECT shard_id, COUNT(*) AS records FROM tick_records GROUP BY 1),
dist AS (SELECT shard_id, COUNT(*) AS distinct_records FROM d GROUP BY 1),
retry AS (
    SELECT shard_id, CAST(SUM(k - 1) AS BIGINT) AS retry_copies
    FROM (SELECT shard_id, partition_key, data, COUNT(*) AS k FROM d GROUP BY 1, 2, 3) GROUP BY 1
)
SELECT raw.shard_id, records, distinct_records, records - distinct_records AS redelivered, retry_copies
FROM raw JOIN dist USING (shard_id) JOIN retry USING (shard_id)"""

LATE_RECORD_REPORT_SQL = _with(RECORDS) + """
SELECT * FROM (
    SELECT shard_id, sequence_number, symbol, trade_ts, arrival_time,
           MAX(trade_ts) OVER (ORDER BY arrival_time, shard_id, sequence_number
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen,
           (epoch_us(MAX(trade_ts) OVER (ORDER BY arrival_time, shard_id, sequence_number
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(trade_ts)) / 1000000.0 AS lag_seconds
    FROM rec_trades
) WHERE lag_seconds > 5"""

# ---------------------------------------------------------------- report lines

CHANGE_REPORT_LINES_SQL = _with(LINES, _change_report("line_trades", "ts")) + f"""
SELECT symbol, window_start,
       {report_time("first_ts")} || ' - ' || {report_time("last_ts")} || ', ' || {java_double("max_price")} || ', '
       || {java_double("min_price")} || ', ' || {fixed2("price_pct")} || ', ' || max_volume || ', ' || min_volume
       || ', ' || {fixed2("volume_pct")} AS line
FROM change_report"""


def _alert_line() -> str:
    return (
        f"'Large Change Detected of ' || coalesce({fixed2('pct')}, 'null') || '% (' || {java_double('prev_max_price')} "
        f"|| ' - ' || {java_double('max_price')} || ') at  ' || coalesce(strftime(peak_ts, '%d/%m/%Y:%H:%M:%S'), '')"
    )


PRICE_ALERT_LINES_SQL = _with(LINES, _peaks("line_trades", "ts"), _alerts("previous"), _alerts("current")) + f"""
SELECT 'previous' AS base, symbol, window_start, {_alert_line()} AS line FROM alerts_previous
UNION ALL
SELECT 'current', symbol, window_start, {_alert_line()} FROM alerts_current"""

TOTALS_LINES_SQL = _with(LINES) + f"""
SELECT symbol, window_start,
       'Sum of Trades in the window ' || {report_time("first_ts")} || ' - ' || {report_time("last_ts")} || ' is: '
       || {java_double("sum_price")} || ' and the total volume of trades is: ' || sum_volume AS line
FROM ({_bars("line_trades", "1 minute", f"MIN(ts) AS first_ts, MAX(ts) AS last_ts, {EXACT_SUM} AS sum_price, {LONG_SUM} AS sum_volume")})"""

RATIO_ALERT_LINES_SQL = _with(LINES, RATIO) + f"""
SELECT symbol, window_start,
       'Between ' || {report_time("first_ts")} || ' and ' || {report_time("last_ts")}
       || ' the average trade value changed by ' || {java_double("pct")} || '%' AS line
FROM ratio_alerts"""

ARCHIVE_PARSED_TRADES_SQL = _with(LINES) + f"""
SELECT symbol, ts, price, volume,
       strftime(ts, '%d/%m/%Y') || ',' || strftime(ts, '%H:%M:%S') || ',' || symbol || ',' || {java_double("price")}
       || ',' || volume AS line
FROM line_trades"""

FILE_TRADE_REPORTS_SQL = (
    _with(LINES, _change_report("line_trades", "ts"), _peaks("line_trades", "ts"), _alerts("previous"), _alerts("current"), RATIO)
    + f"""
SELECT 'change' AS report, symbol, window_start,
       {report_time("first_ts")} || ' - ' || {report_time("last_ts")} || ', ' || {java_double("max_price")} || ', '
       || {java_double("min_price")} || ', ' || {fixed2("price_pct")} || ', ' || max_volume || ', ' || min_volume
       || ', ' || {fixed2("volume_pct")} AS line
FROM change_report
UNION ALL
SELECT 'alert_previous', symbol, window_start, {_alert_line()} FROM alerts_previous
UNION ALL
SELECT 'alert_current', symbol, window_start, {_alert_line()} FROM alerts_current
UNION ALL
SELECT 'totals', symbol, window_start,
       'Sum of Trades in the window ' || {report_time("first_ts")} || ' - ' || {report_time("last_ts")} || ' is: '
       || {java_double("sum_price")} || ' and the total volume of trades is: ' || sum_volume
FROM ({_bars("line_trades", "1 minute", f"MIN(ts) AS first_ts, MAX(ts) AS last_ts, {EXACT_SUM} AS sum_price, {LONG_SUM} AS sum_volume")})
UNION ALL
SELECT 'ratio', symbol, window_start,
       'Between ' || {report_time("first_ts")} || ' and ' || {report_time("last_ts")}
       || ' the average trade value changed by ' || {java_double("pct")} || '%'
FROM ratio_alerts"""
)

PARTITIONED_TRADE_TABLE_SQL = _with(RECORDS) + """
SELECT CAST(trade_ts AS DATE) AS trade_date, symbol, trade_ts, price, volume, shard_id, sequence_number FROM rec_trades"""

REGISTER_TRADE_VIEWS_SQL = RECORD_WINDOW_STATISTICS_SQL

RESTORE_TRADE_ARCHIVE_SQL = _with(LINES) + "\nSELECT symbol, ts, price, volume FROM line_trades"

RATIO_ALERT_SETTINGS_SQL = _with(LINES) + f"""
, sized AS (
    SELECT symbol, m AS window_minutes, epoch_ms(ts) // (60000 * m) AS number, {EXACT_SUM} AS sum_price, {LONG_SUM} AS sum_volume
    FROM line_trades, (SELECT unnest([1, 5, 15, 60]) AS m) GROUP BY 1, 2, 3
),
ratios AS (
    SELECT *, CASE WHEN sum_volume <> 0 THEN sum_price / sum_volume END AS ratio FROM sized
),
compared AS (
    SELECT *, LAG(ratio) OVER (PARTITION BY symbol, window_minutes ORDER BY number) AS prev_ratio FROM ratios
)
SELECT symbol, window_minutes, threshold, COUNT(*) AS bars,
       COUNT(*) FILTER (ratio IS NOT NULL AND prev_ratio <> 0) AS comparisons,
       COUNT(*) FILTER (prev_ratio <> 0 AND abs((ratio - prev_ratio) / prev_ratio * 100) > threshold) AS alerts
FROM compared, (SELECT unnest([5, 25, 70, 100]) AS threshold) GROUP BY 1, 2, 3"""

LATE_TRADE_CORRECTIONS_SQL = _with(RECORDS) + f"""
, seen AS (
    SELECT *, {_bucket("5 minutes", "trade_ts")} AS window_start,
           MAX(trade_ts) OVER (ORDER BY arrival_time, shard_id, sequence_number
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM rec_trades
),
marked AS (
    SELECT *, coalesce(max_seen >= window_start + INTERVAL '305 seconds', FALSE) AS late FROM seen
)
SELECT symbol, window_start, window_start + INTERVAL '5 minutes' AS window_end, COUNT(*) FILTER (late) AS late_trades,
       CAST(SUM(CAST(price AS DECIMAL(38,10))) FILTER (NOT late) AS DOUBLE) AS on_time_sum_price, {EXACT_SUM} AS sum_price,
       CAST(coalesce(SUM(volume) FILTER (NOT late), 0) AS BIGINT) AS on_time_sum_volume, {LONG_SUM} AS sum_volume
FROM marked GROUP BY 1, 2 HAVING bool_or(late)"""

# Every minute of every session is listed here, where the job only looks at minutes with trades.
GAP_REPORT_SQL = _with(RECORDS) + """
, sessions AS (
    SELECT DISTINCT trade_date, timezone('UTC', open_time) AS open_time, timezone('UTC', close_time) AS close_time FROM trading_hours
),
minutes AS (
    SELECT symbol, trade_date, unnest(generate_series(date_trunc('minute', open_time), close_time, INTERVAL '1 minute')) AS minute,
           open_time, close_time
    FROM sessions, (SELECT DISTINCT symbol FROM rec_trades)
),
marked AS (
    SELECT m.symbol, trade_date, minute, t.minute IS NULL AS gap,
           SUM(CASE WHEN t.minute IS NULL THEN 0 ELSE 1 END) OVER (PARTITION BY m.symbol, trade_date ORDER BY m.minute) AS run
    FROM minutes m LEFT JOIN (SELECT DISTINCT symbol, date_trunc('minute', trade_ts) AS minute FROM rec_trades) t USING (symbol, minute)
    WHERE m.minute >= open_time AND m.minute + INTERVAL '1 minute' <= close_time
),
runs AS (
    SELECT symbol, trade_date, COUNT(*) AS session_minutes, COUNT(*) FILTER (gap) AS gap_minutes, MIN(minute) FILTER (gap) AS start
    FROM marked GROUP BY symbol, trade_date, run
)
SELECT symbol, trade_date, CAST(SUM(session_minutes) AS BIGINT) AS session_minutes, CAST(SUM(gap_minutes) AS BIGINT) AS gap_minutes,
       MAX(gap_minutes) AS longest_gap_minutes,
       arg_max(start, (gap_minutes, -epoch(start))) FILTER (gap_minutes > 0) AS longest_gap_start
FROM runs GROUP BY 1, 2"""

# Query name to reference SQL.
BATCH_SQL = {
    "load_trade_lines": LOAD_TRADE_LINES_SQL,
    "clean_tick_records": CLEAN_TICK_RECORDS_SQL,
    "decode_record_envelope": DECODE_RECORD_ENVELOPE_SQL,
    "typed_tick_records": TYPED_TICK_RECORDS_SQL,
    "dedupe_tick_records": DEDUPE_TICK_RECORDS_SQL,
    "staged_ticks_typed": STAGED_TICKS_TYPED_SQL,
    "stage_raw_records": STAGE_RAW_RECORDS_SQL,
    "price_volume_range_bars": PRICE_VOLUME_RANGE_BARS_SQL,
    "bar_trade_span": BAR_TRADE_SPAN_SQL,
    "window_totals_1m": WINDOW_TOTALS_1M_SQL,
    "window_totals_5m": WINDOW_TOTALS_5M_SQL,
    "peak_price_time": PEAK_PRICE_TIME_SQL,
    "price_volume_ratio_bars": PRICE_VOLUME_RATIO_BARS_SQL,
    "instrument_vwap_bars": INSTRUMENT_VWAP_BARS_SQL,
    "record_window_statistics": RECORD_WINDOW_STATISTICS_SQL,
    "ohlcv_bars": OHLCV_BARS_SQL,
    "daily_instrument_totals": DAILY_INSTRUMENT_TOTALS_SQL,
    "staged_table_statistics": STAGED_TABLE_STATISTICS_SQL,
    "change_report": CHANGE_REPORT_SQL,
    "record_change_report": RECORD_CHANGE_REPORT_SQL,
    "price_alerts_previous_base": PRICE_ALERTS_PREVIOUS_BASE_SQL,
    "price_alerts_current_base": PRICE_ALERTS_CURRENT_BASE_SQL,
    "record_price_alerts": RECORD_PRICE_ALERTS_SQL,
    "ratio_alerts": RATIO_ALERTS_SQL,
    "previous_window_average": PREVIOUS_WINDOW_AVERAGE_SQL,
    "alert_counts_by_day": ALERT_COUNTS_BY_DAY_SQL,
    "file_stream_bar_reconciliation": FILE_STREAM_BAR_RECONCILIATION_SQL,
    "shard_arrival_counts": SHARD_ARRIVAL_COUNTS_SQL,
    "reject_reason_counts": REJECT_REASON_COUNTS_SQL,
    "feed_file_summary": FEED_FILE_SUMMARY_SQL,
    "redelivery_report": REDELIVERY_REPORT_SQL,
    "late_record_report": LATE_RECORD_REPORT_SQL,
    "change_report_lines": CHANGE_REPORT_LINES_SQL,
    "price_alert_lines": PRICE_ALERT_LINES_SQL,
    "totals_lines": TOTALS_LINES_SQL,
    "ratio_alert_lines": RATIO_ALERT_LINES_SQL,
    "archive_parsed_trades": ARCHIVE_PARSED_TRADES_SQL,
    "file_trade_reports": FILE_TRADE_REPORTS_SQL,
    "partitioned_trade_table": PARTITIONED_TRADE_TABLE_SQL,
    "register_trade_views": REGISTER_TRADE_VIEWS_SQL,
    "restore_trade_archive": RESTORE_TRADE_ARCHIVE_SQL,
    "ratio_alert_settings": RATIO_ALERT_SETTINGS_SQL,
    "late_trade_corrections": LATE_TRADE_CORRECTIONS_SQL,
    "gap_report": GAP_REPORT_SQL,
}

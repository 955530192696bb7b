"""Reference SQL in DuckDB, and rows as comparable multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def duck(data_dir: str):
    """DuckDB connection with the raw tables of ``data_dir`` as views under their names."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("tick_lines", "tick_records", "staged_ticks", "trading_hours"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def value_key(v):
    """Comparable text of one value: exact for doubles, UTC for times, hex for bytes."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else repr(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, bool):
        return str(v)
    if isinstance(v, int):
        return str(v)
    if isinstance(v, decimal.Decimal):
        return str(v)
    return str(v)


def bag(rows) -> Counter:
    """Rows as a multiset of comparable tuples."""
    return Counter(tuple(value_key(x) for x in r) for r in rows)

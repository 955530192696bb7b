"""The previous-bar step on a stream: a stateful processor keyed by instrument.

Spark rejects ``lag`` over a stream, so each key keeps its last emitted bar
in state (RocksDB, checkpointed with the query) and every new bar is paired
with it. Only closed bars reach this step, one row per key and window, so
the state is one small row per key and a micro-batch hands each key just the
bars that closed in it. The state never expires: "previous" means the
nearest earlier bar however long ago it closed, also across restarts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


# State store that transformWithState needs.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark) -> None:
    """Keep streaming state in RocksDB and checkpoint it as change logs.

    transformWithState needs RocksDB. With change-log checkpointing a
    micro-batch uploads only the keys it changed instead of a snapshot of
    every store, which keeps the commit cheap however large the state grows.
    Rows are not counted, as that would look up every key before it is written.
    """
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    for key, value in settings.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


class PreviousBar(StatefulProcessor):
    """Adds ``prev_<c>`` for each carried column ``c`` from the key's previous bar.

    Bars of one call are sorted by ``order`` first (a micro-batch may close
    several windows of a key at once); the state advances to the last bar
    whatever else the caller later does with the rows.
    """

    def __init__(self, carried: Sequence[T.StructField], order: str = "window_start"):
        self.carried = list(carried)
        self.order = order

    def init(self, handle: StatefulProcessorHandle) -> None:
        schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in self.carried])
        self.last = handle.getValueState("last_bar", schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        bars = pd.concat(list(rows), ignore_index=True).sort_values(self.order, kind="stable")
        bars = bars.reset_index(drop=True)
        before = self.last.get() if self.last.exists() else None
        for i, f in enumerate(self.carried):
            col = bars[f.name].astype(object)
            prev = col.shift(1)
            prev.iloc[0] = None if before is None else before[i]
            bars["prev_" + f.name] = prev.where(pd.notna(prev), None)
        tail = bars.iloc[-1]
        self.last.update(tuple(None if pd.isna(tail[f.name]) else tail[f.name] for f in self.carried))
        yield bars

    def close(self) -> None:
        pass


def with_previous_stream(bars: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("symbol",)) -> DataFrame:
    """Streaming counterpart of ``changes.with_previous`` over closed bars.

    Without keys, one constant key holds the series: the state is one row
    and each call receives only the bars closed in that micro-batch.
    """
    spark = bars.sparkSession
    # The processor travels by value, so workers need not import this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    use_rocksdb(spark)
    keys = list(keys)
    src = bars
    if not keys:
        src = bars.withColumn("_series", F.lit(0))
        keys = ["_series"]
    by_name = {f.name: f for f in src.schema.fields}
    carried = [by_name[c] for c in cols]
    out_schema = T.StructType(
        list(src.schema.fields) + [T.StructField("prev_" + f.name, f.dataType, True) for f in carried]
    )
    out = src.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=PreviousBar(carried),
        outputStructType=out_schema,
        outputMode="Append",
        timeMode="None",
    )
    return out.drop("_series") if "_series" in out.columns else out

"""tickstream: windowed analytics of trade feeds on Spark.

Loads and cleans trades from day-first text files, sharded record streams
and a staged table; aggregates them into tumbling-window bars; compares
each bar with the previous one to produce change reports and alerts; and
writes typed tables, quarantines, CSV tables and text reports. The same
DataFrame operators run in batch and in Structured Streaming.
"""

__version__ = "0.1.0"

"""daybook: daily time-series facts and signals on Spark.

The library rolls block-level records up into one row of metrics per series and
UTC day, turns landed price feeds (CSV dumps and JSON API responses) into daily
bars, keeps both stored tables current with idempotent loads and Structured
Streaming, and derives signals (changes, averages, percentile ranks, drawdowns,
streaks) for many series and many as-of dates in one Spark job.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions; no rows are collected to the driver, only a few scalars
(a cut-off count before a broadcast, the newest header time of a stream).

Modules: ``schemas`` (stored layouts), ``sources`` (landed feeds and stored
tables), ``functions`` (column helpers), ``operators`` (rollup, calendar,
signals), ``plans`` (loads, backtests, analyses), ``streaming`` and ``jobs``
(runnable jobs over a folder of tables).
"""

"""Calendar bookkeeping over the stored tables: cursors, pending days, holes,
coverage, staleness and per-day load status.

Date spines are built per series with ``sequence`` + ``explode``, which runs
inside the tasks that hold the series; nothing iterates over dates on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import utc_day
from daybook.sources.blocks import landing_order


def high_water_mark(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per series, the newest stored date (``cursor``): the load progress marker."""
    return df.groupBy(*keys).agg(F.max("date").alias("cursor"))


def pending_days(
    series: DataFrame, stored: DataFrame, keys: Sequence[str], end: dt.date
) -> DataFrame:
    """The days each series' daily load still has to fetch.

    ``series`` lists the series to load (one row per key). For a series with stored
    rows: every date after its newest stored date up to ``end``; for one with none:
    only ``end``. Holes before the cursor are not pending. The ``when`` guard
    matters: ``sequence`` counts backwards when the start is after the end.
    """
    keys = list(keys)
    cur = high_water_mark(stored, keys)
    s = series.select(*keys).distinct().join(cur, keys, "left")
    lo = F.coalesce(F.date_add("cursor", 1), F.lit(end))
    days = F.when(lo <= F.lit(end), F.sequence(lo, F.lit(end)))
    return s.select(*keys, F.explode(days).alias("date"))


def interior_holes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Dates strictly inside a series' stored span with no stored row, each with the
    length of its run of missing dates (``*keys, date, gap_len``).

    One ordered window: every stored row looks at the next stored date, and the
    dates between them are exploded.
    """
    keys = list(keys)
    d = df.select(*keys, "date").dropDuplicates([*keys, "date"])
    w = Window.partitionBy(*keys).orderBy("date")
    gaps = d.withColumn("_next", F.lead("date").over(w)).where(
        F.datediff("_next", "date") > 1
    )
    return gaps.select(
        *keys,
        F.explode(F.sequence(F.date_add("date", 1), F.date_sub("_next", 1))).alias("date"),
        (F.datediff("_next", "date") - 1).cast("int").alias("gap_len"),
    )


def series_label(table_name: str, keys: Sequence[str]) -> Column:
    """A series' label: the chain id in decimal, or ``venue|pair``."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws("|", *[F.col(k).cast("string") for k in keys])


def table_coverage(
    df: DataFrame, table_name: str, keys: Sequence[str], valued: str
) -> DataFrame:
    """First date, last date, row count and valued-row count of every series."""
    return df.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count(valued).alias("valued_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        series_label(table_name, keys).alias("series"),
        "first_date",
        "last_date",
        "rows",
        "valued_rows",
    )


def stale_series(
    df: DataFrame, table_name: str, keys: Sequence[str], end: dt.date, max_lag_days: int = 2
) -> DataFrame:
    """Series whose newest stored date lags the last complete day by more than
    ``max_lag_days`` (``days_behind`` is negative for a series ahead of it)."""
    behind = F.datediff(F.lit(end), F.col("last_date")).cast("int")
    return (
        df.groupBy(*keys)
        .agg(F.max("date").alias("last_date"))
        .select(
            F.lit(table_name).alias("table_name"),
            series_label(table_name, keys).alias("series"),
            "last_date",
            behind.alias("days_behind"),
        )
        .withColumn("stale", F.col("days_behind") > max_lag_days)
    )


def day_load_status(blocks: DataFrame, end: dt.date) -> DataFrame:
    """Per chain and day, from its first block's day to ``end``: whether the day's
    rollup can be loaded.

    ``status`` is ``ok`` when the day has blocks and all have statistics,
    ``failed`` when some lack them, ``empty`` without blocks. One bad block
    withholds its whole day while the other days load.
    """
    per_day = blocks.groupBy("chain_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("blocks"),
        F.count_if(~F.col("has_stats")).cast("int").alias("missing_stats"),
    )
    first = blocks.groupBy("chain_id").agg(utc_day(F.min("time")).alias("_first"))
    spine = first.select(
        "chain_id",
        F.explode(
            F.when(F.col("_first") <= F.lit(end), F.sequence("_first", F.lit(end)))
        ).alias("date"),
    )
    s = spine.join(per_day, ["chain_id", "date"], "left")
    status = (
        F.when(F.col("blocks").isNull(), "empty")
        .when(F.col("missing_stats") > 0, "failed")
        .otherwise("ok")
    )
    return s.select(
        "chain_id",
        "date",
        status.alias("status"),
        F.coalesce("blocks", F.lit(0)).alias("blocks"),
        F.coalesce("missing_stats", F.lit(0)).alias("missing_stats"),
    )


def mark_stored(df: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``stored``: whether the stored table holds the row's ``(*keys, date)``."""
    k = [*keys, "date"]
    marks = stored.select(*k).dropDuplicates(k).withColumn("stored", F.lit(True))
    return df.join(marks, k, "left").withColumn("stored", F.coalesce("stored", F.lit(False)))


def late_landings(headers: DataFrame, buffer_hours: int = 2) -> DataFrame:
    """Per chain and day, how many blocks first landed after the day was complete.

    A block is dated by the header time of its latest landing; its first landing
    is its least ``landed_at``. A block is late when it first landed after the
    day's end plus ``buffer_hours``.
    """
    per_block = (
        headers.withColumn("_order", landing_order(headers))
        .groupBy("chain_id", "height")
        .agg(F.max_by("time", "_order").alias("time"), F.min("landed_at").alias("first_landing"))
    )
    per_block = per_block.withColumn("date", utc_day("time"))
    complete_at = F.col("date").cast("timestamp_ntz") + F.expr(
        f"INTERVAL 1 DAY + INTERVAL {int(buffer_hours)} HOURS"
    )
    return per_block.groupBy("chain_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("blocks"),
        F.count_if(F.col("first_landing") > complete_at).cast("int").alias("late_blocks"),
        F.max("first_landing").alias("last_landing"),
    )

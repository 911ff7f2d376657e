"""Blocks of the days a load needs, taken from stored blocks or from the landed feeds.

A feed keeps every landing of every block. To load a few days, the headers whose time
lies in those days name the blocks (the newest landing of any such block is among
them); only their landings, and those of the first blocks of their retarget periods, are
then deduplicated. The named blocks are written out first, so the planner knows how few
they are and sends them to the feeds instead of shuffling the feeds.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import SECONDS_PER_DAY, utc_day
from daybook.operators.rollup import RETARGET_PERIOD
from daybook.sources.blocks import BLOCK_KEY, load_blocks
from daybook.sources.tables import work_dir


def _epoch(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY


def blocks_between(blocks: DataFrame, start: dt.date | None, end: dt.date) -> DataFrame:
    """Rows whose header time falls in the UTC days ``[start, end]``, filtered on
    the raw ``time`` column so Parquet statistics can prune the scan."""
    cond = F.col("time") < F.lit(_epoch(end + dt.timedelta(days=1)))
    if start is not None:
        cond = cond & (F.col("time") >= F.lit(_epoch(start)))
    return blocks.where(cond)


def pinned(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as they are now, written and read back.

    Later changes of the tables they came from do not reach them, and since the planner
    knows their size, joins broadcast them exactly when they are small enough.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class BlockFeeds:
    """The three landed block feeds."""

    headers: DataFrame
    stats: DataFrame
    readings: DataFrame

    def named(self, days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        """Keys of the blocks that a landed header puts on one of ``days``, and of the
        first blocks of their retarget periods."""
        on_days = blocks_between(self.headers, start, end).withColumn("date", utc_day("time"))
        on_days = on_days.join(days, ["chain_id", "date"], "left_semi").select(*BLOCK_KEY)
        first = F.col("height") - F.pmod("height", F.lit(RETARGET_PERIOD))
        return on_days.unionByName(on_days.select("chain_id", first.alias("height"))).distinct()

    def blocks(self, days: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
        """The typed blocks of :meth:`named`."""
        named = pinned(self.named(days, start, end), "named-blocks")
        low, high = named.agg(F.min("height"), F.max("height")).first()

        def landings(feed: DataFrame) -> DataFrame:
            near = feed.where(F.col("height").between(low, high)) if low is not None else feed.limit(0)
            return near.join(named, BLOCK_KEY, "left_semi")

        return load_blocks(landings(self.headers), landings(self.stats), landings(self.readings))


Blocks = DataFrame | BlockFeeds


def chains(source: Blocks) -> DataFrame:
    """``chain_id`` of every chain with blocks."""
    return (source.headers if isinstance(source, BlockFeeds) else source).select("chain_id").distinct()


def blocks_on(source: Blocks, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of the given ``(chain_id, date)`` days, and rows among which the first
    blocks of their retarget periods are found.

    ``days`` is read several times, so it should be ``pinned``.
    """
    low, high = days.agg(F.min("date"), F.max("date")).first()
    if low is None:
        low = high = dt.date(1970, 1, 1)
    found = source.blocks(days, low, high) if isinstance(source, BlockFeeds) else source
    return blocks_between(found, low, high).join(days, ["chain_id", "date"], "left_semi"), found

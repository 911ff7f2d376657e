"""Which blocks the landed feeds still lack, so that exactly those are fetched again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import utc_day
from daybook.sources.blocks import BLOCK_KEY, latest_landing

FEEDS = ("headers", "stats", "hash_rate")
# Heights are put in order within parts of this many, so that a long chain is spread over tasks.
PART = 1 << 16


def _part(height: str) -> Column:
    return F.floor(F.col(height) / PART)


def missing_runs(headers: DataFrame, stats: DataFrame, readings: DataFrame) -> DataFrame:
    """Unbroken runs of heights without a record: ``chain_id, feed, first_height, last_height``.

    A chain spans the least to the greatest height of any feed. Records without a chain
    or height are ignored.
    """
    landed = None
    for feed, records in zip(FEEDS, (headers, stats, readings), strict=True):
        own = records.select(*[F.col(k).cast("long") for k in BLOCK_KEY], F.lit(feed).alias("feed"))
        landed = own if landed is None else landed.unionByName(own)
    heights = landed.dropna().distinct().withColumn("part", _part("height"))

    in_part = Window.partitionBy("chain_id", "feed", "part").orderBy("height")
    within = heights.select("chain_id", "feed", F.col("height").alias("hi"), F.lead("height").over(in_part).alias("next"))

    # Runs that reach over the end of a part lie between the heights at the parts' ends,
    # with one height beyond either end of the span as a stop.
    parts = heights.groupBy("chain_id", "feed", "part").agg(F.min("height").alias("lo"), F.max("height").alias("hi"))
    stops = (
        parts.groupBy("chain_id")
        .agg(F.array(F.min("lo") - 1, F.max("hi") + 1).alias("stops"))
        .select("chain_id", "stops", F.explode(F.array(*map(F.lit, FEEDS))).alias("feed"))
        .select("chain_id", "feed", F.explode("stops").alias("lo"))
    )
    ends = parts.select("chain_id", "feed", "lo", "hi").unionByName(stops.withColumn("hi", F.col("lo")))
    in_chain = Window.partitionBy("chain_id", "feed").orderBy("lo")
    between = ends.select("chain_id", "feed", "hi", F.lead("lo").over(in_chain).alias("next"))

    return (
        within.unionByName(between)
        .where(F.col("next") > F.col("hi") + 1)
        .select("chain_id", "feed", (F.col("hi") + 1).alias("first_height"), (F.col("next") - 1).alias("last_height"))
    )


def _held_days(runs: DataFrame, headers: DataFrame, stats: DataFrame) -> DataFrame:
    """The days of each run's headers, for runs of missing statistics."""
    waiting = latest_landing(headers, ["time"]).join(stats.select(*BLOCK_KEY).distinct(), BLOCK_KEY, "left_anti")
    waiting = waiting.select(*BLOCK_KEY, utc_day("time").alias("date"), _part("height").alias("part")).dropna()
    # Every run has a mark in each part it touches; a header belongs to the last mark up to it.
    marks = runs.select(
        "chain_id", "first_height", F.explode(F.sequence(_part("first_height"), _part("last_height"))).alias("part")
    ).withColumn("height", F.greatest("first_height", F.col("part") * PART))
    up_to = Window.partitionBy("chain_id", "part").orderBy("height", F.col("date").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        waiting.unionByName(marks, allowMissingColumns=True)
        .withColumn("first_height", F.last("first_height", ignorenulls=True).over(up_to))
        .where(F.col("date").isNotNull())
        .groupBy("chain_id", "first_height")
        .agg(F.sort_array(F.collect_set("date")).alias("held_days"))
    )


def refetch_blocks(headers: DataFrame, stats: DataFrame, readings: DataFrame) -> DataFrame:
    """One row per chain, feed and run of missing heights, with its length in ``blocks``.

    A day cannot be rolled up while a block with a header lacks its statistics:
    ``held_days`` lists those days for runs of the feed ``stats`` and is empty for others.
    """
    runs = missing_runs(headers, stats, readings)
    days = _held_days(runs.where(F.col("feed") == "stats"), headers, stats).withColumn("feed", F.lit("stats"))
    return runs.join(days, ["chain_id", "feed", "first_height"], "left").select(
        "chain_id",
        "feed",
        "first_height",
        "last_height",
        (F.col("last_height") - F.col("first_height") + 1).alias("blocks"),
        F.coalesce("held_days", F.array().cast("array<date>")).alias("held_days"),
    )

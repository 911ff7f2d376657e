"""Rolls typed blocks up into one row of nine metrics per chain and UTC day.

A block belongs to the UTC day of its own header time; heights and times are not
monotonic together, so the day's closing block is its greatest *height*, which
need not be its latest time. Aggregation is ``groupBy(chain_id, date)``: a chain
holding most of the blocks still spreads over its days, and every aggregate but
the exact median combines map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.schemas import ROLLUP

# Difficulty retargets every 2,016 blocks, aiming at one block per 600 s; a
# projection needs at least 10 blocks into the period.
RETARGET_PERIOD = 2016
TARGET_SPACING = 600
MIN_PERIOD_BLOCKS = 10
# Block weight capacity.
WEIGHT_CAPACITY = 4_000_000
# Base units per coin.
UNITS_PER_COIN = 1e8


def _projection(t, t0, e, target_spacing: float) -> F.Column:
    pace = (t - t0).cast("double") / e
    return F.when(
        (e >= MIN_PERIOD_BLOCKS) & (t > t0), (F.lit(float(target_spacing)) / pace - 1.0) * 100.0
    )


def retarget_projection(
    blocks: DataFrame,
    period: int = RETARGET_PERIOD,
    target_spacing: float = TARGET_SPACING,
) -> DataFrame:
    """For every block, the projected difficulty change of its retarget period.

    With ``e = height mod period``, ``t`` the block's time and ``t0`` the time of
    the same chain's block at ``height - e``: ``(target / ((t - t0) / e) - 1) * 100``.
    NULL when ``e < 10``, ``t <= t0`` or the period's first block is absent. The
    lookup is an equi-join on ``(chain_id, period start)``, so each join key holds
    at most one period of blocks.
    """
    b = blocks.select("chain_id", "height", "time").withColumn(
        "e", F.pmod("height", F.lit(period))
    )
    starts = b.where(F.col("e") == 0).select(
        "chain_id", F.col("height").alias("start_height"), F.col("time").alias("t0")
    )
    joined = b.withColumn("start_height", F.col("height") - F.col("e")).join(
        starts, ["chain_id", "start_height"], "left"
    )
    return joined.select(
        "chain_id",
        "height",
        F.col("e").cast("int").alias("blocks_into_period"),
        _projection(F.col("time"), F.col("t0"), F.col("e"), target_spacing).alias("retarget_proj"),
    )


def retarget_accuracy(blocks: DataFrame, period: int = RETARGET_PERIOD) -> DataFrame:
    """How far the projected difficulty change lay from the real one, per chain and tenth
    of the retarget period.

    The real change compares the difficulty of the next period with this one's, each
    taken from its first block present. Blocks without a projection, in the newest period
    or in one whose difficulty is 0 do not count. Errors are in percentage points.
    """
    number = F.floor(F.col("height") / period)
    periods = blocks.groupBy("chain_id", number.alias("period")).agg(F.min_by("difficulty", "height").alias("difficulty"))
    after = periods.select("chain_id", (F.col("period") - 1).alias("period"), F.col("difficulty").alias("next"))
    actual = ((F.col("next") / F.col("difficulty") - 1) * 100).alias("actual")
    changes = periods.where("difficulty != 0").join(after, ["chain_id", "period"]).select("chain_id", "period", actual)
    projected = retarget_projection(blocks, period).where(F.col("retarget_proj").isNotNull()).withColumn("period", number)
    error = F.col("retarget_proj") - F.col("actual")
    tenth = F.floor(10 * F.col("blocks_into_period") / period).cast("int").alias("tenth")
    return projected.join(changes, ["chain_id", "period"]).groupBy("chain_id", tenth).agg(
        F.count(F.lit(1)).alias("blocks"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error")
    )


def closing_blocks(blocks: DataFrame) -> DataFrame:
    """Per chain and UTC day: the closing block (greatest height), its time and
    values, and the day's latest header time."""
    return blocks.groupBy("chain_id", "date").agg(
        F.max("height").alias("closing_height"),
        F.max_by("time", "height").alias("closing_time"),
        F.max("time").alias("latest_time"),
        (F.max_by("difficulty", "height") / 1e12).alias("difficulty_t"),
        (F.max_by("net_hashps", "height") / 1e18).alias("hash_rate_ehs"),
    )


def day_block_stats(blocks: DataFrame) -> DataFrame:
    """Per chain and day: the metric aggregates, the block count, the closing
    block, and how many blocks lack statistics."""
    return blocks.groupBy("chain_id", "date").agg(
        F.count(F.lit(1)).cast("int").alias("blocks_day"),
        F.count_if(~F.col("has_stats")).cast("int").alias("missing_stats"),
        F.avg("total_weight").alias("_mean_weight"),
        F.median("fee_p50").alias("p50_fee"),
        F.sum("totalfee").alias("_fees"),
        F.sum("subsidy").alias("_subsidy"),
        F.sum("txs").alias("_txs"),
        F.max("height").alias("closing_height"),
        F.max_by("time", "height").alias("closing_time"),
        F.max_by("difficulty", "height").alias("_difficulty"),
        F.max_by("net_hashps", "height").alias("_hashps"),
    )


def rollup_days(
    blocks: DataFrame,
    period: int = RETARGET_PERIOD,
    target_spacing: float = TARGET_SPACING,
    capacity: float = WEIGHT_CAPACITY,
    period_starts_from: DataFrame | None = None,
) -> DataFrame:
    """One row of nine metrics per chain and UTC day with blocks.

    A day with a block lacking statistics fails and gives no row, as does a day
    without blocks. The retarget projection is taken at the closing block, looking
    up the period's first block on any day (it can lie two weeks earlier). When
    ``blocks`` is cut to a date range, pass the whole block table as
    ``period_starts_from`` so those first blocks are still found.
    """
    days = day_block_stats(blocks).where(F.col("missing_stats") == 0)
    source = blocks if period_starts_from is None else period_starts_from
    starts = source.where(F.pmod("height", F.lit(period)) == 0).select(
        "chain_id", F.col("height").alias("start_height"), F.col("time").alias("t0")
    )
    e = F.pmod("closing_height", F.lit(period))
    days = days.withColumn("_e", e).withColumn("start_height", F.col("closing_height") - F.col("_e"))
    joined = days.join(starts, ["chain_id", "start_height"], "left")
    out = joined.select(
        "chain_id",
        "date",
        (F.col("_hashps") / 1e18).alias("hash_rate_ehs"),
        (F.col("_difficulty") / 1e12).alias("difficulty_t"),
        "blocks_day",
        (F.col("_mean_weight") / float(capacity) * 100.0).alias("block_fullness"),
        F.col("p50_fee").cast("double"),
        ((F.col("_fees") + F.col("_subsidy")) / UNITS_PER_COIN).alias("miner_rev"),
        (F.try_divide(F.col("_fees").cast("double"), F.col("_subsidy").cast("double")) * 100.0).alias(
            "fee_subsidy"
        ),
        (F.col("_txs") / 86400.0).alias("tx_rate"),
        _projection(F.col("closing_time"), F.col("t0"), F.col("_e"), target_spacing).alias(
            "retarget_proj"
        ),
    )
    return out.select(*[F.col(f.name).cast(f.dataType) for f in ROLLUP.fields])

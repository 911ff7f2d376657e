"""The typed block table, built from three landed feeds.

Each feed (headers, statistics, hash-rate readings) may land the same block more
than once. The newest landing counts: greatest ``landed_at``, then greatest
``record_id``. Deduplication is a ``groupBy(chain_id, height)`` with one
``max_by`` per column over a single packed landing order, so it runs as a hash
aggregate that combines map-side (a struct-valued ``max_by`` would force a sort
aggregate over every landing). The three deduplicated feeds are then joined on
the same key, so the joins reuse the aggregation's hash partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from daybook.functions.columns import utc_day
from daybook.schemas import BLOCKS, column_names

BLOCK_KEY = ["chain_id", "height"]
# Shift that makes any long record id non-negative, and the factor that places
# the landing time above it in one decimal(38, 0) number.
RECORD_ID_SHIFT = 2**63
LANDED_FACTOR = 10**20


def landing_order(feed: DataFrame) -> Column:
    """``(landed_at, record_id)`` as one number with the same order.

    Landing times are taken as microseconds since the epoch without any time zone
    conversion, so the order is the same in every session zone.
    """
    landed = F.col("landed_at")
    if isinstance(feed.schema["landed_at"].dataType, TimestampNTZType):
        micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), landed)
    else:
        micros = F.unix_micros(landed)
    shifted_id = F.col("record_id").cast("decimal(20,0)") + F.lit(Decimal(RECORD_ID_SHIFT))
    return micros.cast("decimal(18,0)") * F.lit(Decimal(LANDED_FACTOR)) + shifted_id


def latest_landing(feed: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``(chain_id, height)``: the landing with the greatest
    ``(landed_at, record_id)``, keeping ``columns`` (NULL values included)."""
    ordered = feed.withColumn("_order", landing_order(feed))
    return ordered.groupBy(*BLOCK_KEY).agg(*[F.max_by(c, "_order").alias(c) for c in columns])


def load_blocks(headers: DataFrame, stats: DataFrame, readings: DataFrame) -> DataFrame:
    """One typed row per block that has a header.

    Statistics and readings join on ``(chain_id, height)``; a missing record leaves
    its columns NULL (``has_stats`` false). Records without a header are dropped.
    ``date`` is the UTC day of the header time, whatever the height.
    """
    h = latest_landing(headers, ["time", "difficulty"])
    # Only the median of the percentile array is kept, before deduplication, so
    # every aggregated column has a fixed width.
    stats = stats.withColumn("fee_p50", F.get("feerate_percentiles", 2).cast("long"))
    s = latest_landing(stats, ["totalfee", "subsidy", "fee_p50", "total_weight", "txs"]).withColumn(
        "has_stats", F.lit(True)
    )
    r = latest_landing(readings, ["net_hashps"])
    joined = h.join(s, BLOCK_KEY, "left").join(r, BLOCK_KEY, "left")
    return joined.select(
        F.col("chain_id").cast("long"),
        F.col("height").cast("long"),
        F.col("time").cast("long"),
        utc_day("time").alias("date"),
        F.col("difficulty").cast("double"),
        F.col("totalfee").cast("long"),
        F.col("subsidy").cast("long"),
        F.col("fee_p50"),
        F.col("total_weight").cast("long"),
        F.col("txs").cast("long"),
        F.col("net_hashps").cast("double"),
        F.coalesce("has_stats", F.lit(False)).alias("has_stats"),
    ).select(*column_names(BLOCKS))


def header_blocks(headers: DataFrame, readings: DataFrame | None = None) -> DataFrame:
    """Deduplicated headers (and optionally hash readings) without the statistics feed."""
    h = latest_landing(headers, ["time", "difficulty"]).withColumn("date", utc_day("time"))
    if readings is None:
        return h
    return h.join(latest_landing(readings, ["net_hashps"]), BLOCK_KEY, "left")

"""Cross-table analyses over the stored daily tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import pct_change
from daybook.operators import signals as S
from daybook.plans.backtest import LOW_FEE_RATIO, signal_history
from daybook.schemas import ROLLUP_METRICS

# A detrended volume rank at or above this marks a volume panic.
PANIC_VOLUME_RANK = 95.0
# A hash-rate drawdown at or below this (percent) marks miner stress.
STRESS_DRAWDOWN_PCT = -10.0


def weekday_profile(
    df: DataFrame,
    value: str = "fee_subsidy",
    keys: Sequence[str] = ("chain_id",),
    days: int = S.RANK_DAYS,
    p: float = 0.1,
) -> DataFrame:
    """Per series and ISO weekday over the trailing window: count, mean and exact
    median of the values, how many lie below the window's ``p`` quantile, and that
    weekday's share of all such low days."""
    keys = list(keys)
    f = S.with_newest_anchor(df, keys)
    inw = (F.col("date") > F.date_sub("anchor", days)) & F.col(value).isNotNull()
    f = f.where(inw).withColumn("_p", F.percentile(value, F.lit(p)).over(Window.partitionBy(*keys)))
    f = f.withColumn("iso_weekday", (F.weekday("date") + 1).cast("int"))
    per_day = f.groupBy(*keys, "iso_weekday").agg(
        F.count(value).cast("int").alias("n"),
        F.avg(value).alias("mean"),
        F.median(value).alias("median"),
        F.count_if(F.col(value) < F.col("_p")).cast("int").alias("low_days"),
    )
    total = F.sum("low_days").over(Window.partitionBy(*keys))
    return per_day.withColumn("low_share", F.try_divide(F.col("low_days") * 100.0, total))


def miner_revenue_fiat(
    day_facts: DataFrame, bars: DataFrame, market: tuple[str, str] = ("harbor", "BTC/USD")
) -> DataFrame:
    """Every chain's daily facts aligned by date with one market's daily close,
    valuing miner revenue in fiat.

    The market side is a single series, at most one bar per calendar day after
    dropping copies, so its size is bounded by the calendar and it is broadcast.
    """
    venue, pair = market
    closes = (
        bars.where((F.col("venue") == venue) & (F.col("pair") == pair))
        .dropDuplicates(["date"])
        .select("date", "close")
    )
    return day_facts.join(F.broadcast(closes), "date").select(
        "chain_id",
        "date",
        "miner_rev",
        "fee_subsidy",
        "close",
        (F.col("miner_rev") * F.col("close")).alias("miner_rev_fiat"),
    )


def cross_domain_join(
    day_facts: DataFrame,
    bars: DataFrame,
    market: tuple[str, str] = ("harbor", "BTC/USD"),
    metrics: Sequence[str] = ROLLUP_METRICS,
) -> DataFrame:
    """Every chain's daily facts and one market's daily bar, aligned by date.

    Dates present on one side only are kept: a fact row without a bar keeps NULL bar
    columns, and a bar on a date with no fact row of any chain gives one row with
    ``chain_id`` NULL. Both sides drop repeated copies first. The market side has at
    most one bar per calendar day, so it is broadcast and the facts stay in place.
    """
    venue, pair = market
    market_bars = (
        bars.where((F.col("venue") == venue) & (F.col("pair") == pair))
        .dropDuplicates(["date"])
        .select("date", "close", "volume", "trades")
    )
    facts = day_facts.dropDuplicates(["chain_id", "date"])
    columns = ["chain_id", "date", *metrics, "close", "volume", "trades"]
    alone = market_bars.join(day_facts.select("date").distinct(), "date", "left_anti")
    return (
        facts.join(F.broadcast(market_bars), "date", "left")
        .select(*columns)
        .unionByName(alone, allowMissingColumns=True)
        .select(*columns)
    )


def long_format(df: DataFrame, metrics: Sequence[str] = ROLLUP_METRICS) -> DataFrame:
    """The daily rollup in long form: one ``(chain_id, date, metric, value)`` row per
    stored row and metric, NULLs kept, values as doubles."""
    wide = df.select("chain_id", "date", *[F.col(m).cast("double").alias(m) for m in metrics])
    return wide.unpivot(["chain_id", "date"], list(metrics), "metric", "value")


def regime_flags(
    day_facts: DataFrame,
    bars: DataFrame,
    market: tuple[str, str] = ("harbor", "BTC/USD"),
    low_fee_ratio: float = LOW_FEE_RATIO,
    stress_drawdown_pct: float = STRESS_DRAWDOWN_PCT,
    panic_volume_rank: float = PANIC_VOLUME_RANK,
) -> DataFrame:
    """Per chain and stored date, three regime flags from the look-ahead-free
    signal history:

    * ``low_demand``: fees below ``low_fee_ratio`` percent of the subsidy;
    * ``miner_stress``: hash rate at least ``-stress_drawdown_pct`` percent below its
      90-day high;
    * ``volume_panic``: the market's weekday-detrended volume rank, as it stood on
      that date (that of the newest bar by then), at or above ``panic_volume_rank``.

    A flag is NULL when its signal is unknown on that date.
    """
    venue, pair = market
    hist = signal_history(day_facts)
    ref = bars.where((F.col("venue") == venue) & (F.col("pair") == pair))
    ranks = S.detrended_rank_history(ref, "volume", ["venue", "pair"]).select(
        "venue", "pair", "date", F.struct("rank").alias("seen")
    )
    dates = day_facts.select(F.lit(venue).alias("venue"), F.lit(pair).alias("pair"), "date").distinct()
    # One row per calendar day of one market, each with the newest rank by then.
    by_then = Window.partitionBy("venue", "pair").orderBy("date")
    standing = (
        ranks.unionByName(dates, allowMissingColumns=True)
        .groupBy("venue", "pair", "date")
        .agg(F.max("seen").alias("seen"))
        .select("date", F.last("seen", ignorenulls=True).over(by_then)["rank"].alias("volume_rank"))
    )
    out = hist.join(F.broadcast(standing), "date", "left")
    return out.select(
        "chain_id",
        "date",
        "fee_subsidy",
        "fee_rank",
        "streak",
        "hash_drawdown",
        "volume_rank",
        (F.col("fee_subsidy") < low_fee_ratio).alias("low_demand"),
        (F.col("hash_drawdown") <= stress_drawdown_pct).alias("miner_stress"),
        (F.col("volume_rank") >= panic_volume_rank).alias("volume_panic"),
    )


def source_agreement(csv_bars: DataFrame, api_bars: DataFrame) -> DataFrame:
    """Compares two feeds of the same series on their dates (full outer join)."""
    k = ["venue", "pair", "date"]
    a = csv_bars.select(*k, *[F.col(c).alias(f"c_{c}") for c in ("close", "volume", "trades")]).withColumn(
        "in_csv", F.lit(True)
    )
    b = api_bars.select(*k, *[F.col(c).alias(f"j_{c}") for c in ("close", "volume", "trades")]).withColumn(
        "in_json", F.lit(True)
    )
    j = a.join(b, k, "full")
    both = F.col("in_csv").isNotNull() & F.col("in_json").isNotNull()
    return j.select(
        *k,
        F.coalesce("in_csv", F.lit(False)).alias("in_csv"),
        F.coalesce("in_json", F.lit(False)).alias("in_json"),
        F.when(both, pct_change("j_close", "c_close")).alias("close_diff_pct"),
        F.when(both, pct_change("j_volume", "c_volume")).alias("volume_diff_pct"),
        F.when(both, F.col("j_trades").eqNullSafe(F.col("c_trades"))).alias("trades_equal"),
    )

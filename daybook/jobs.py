"""Runnable jobs over a folder of landed and stored tables.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per name (``block_headers``, ``block_stats``, ``hash_readings``,
``candle_lines``, ``ohlc_responses``, ``day_facts``, ``bar_days``, ``cutoffs``),
and returns a lazy DataFrame. Jobs that load or merge never modify
``tables_dir``: they copy the stored table into a fresh folder under the
session's ``spark.checkpoint.dir``, run the load there, and return the table as
read back.

Loads decide which days are complete from a run time. ``RUN_TIME`` is the instant
the daily job is replayed at, so reruns over the same landed tables give the
same answer; every job accepts ``now=`` to evaluate at another instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.columns import last_complete_day
from daybook.operators import calendar as C
from daybook.operators import rollup as R
from daybook.operators import signals as S
from daybook.plans import analyses as A
from daybook.plans import backtest as B
from daybook.plans import audit
from daybook.plans import loads as L
from daybook.plans.feeds import BlockFeeds
from daybook.plans.refetch import refetch_blocks as find_missing_blocks
from daybook.schemas import BAR_KEYS, BARS, BLOCKS, CHAIN_KEYS, ROLLUP, ROLLUP_METRICS
from daybook.sources import blocks as SB
from daybook.sources import candles as SC
from daybook.sources import responses as SR
from daybook.sources import tables as T

# The instant the daily load is replayed at (UTC): 06:00 on 2025-01-01, so the
# last complete day is 2024-12-31.
RUN_TIME = dt.datetime(2025, 1, 1, 6, 0)
# Market series used to value revenue and to rank volume in backtests.
REFERENCE_MARKET = ("harbor", "BTC/USD")

CHAIN = list(CHAIN_KEYS)
BAR = list(BAR_KEYS)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed block table built from the three landed feeds."""
    return SB.load_blocks(
        table(spark, tables_dir, "block_headers"),
        table(spark, tables_dir, "block_stats"),
        table(spark, tables_dir, "hash_readings"),
    )


def feeds(spark: SparkSession, tables_dir: str) -> BlockFeeds:
    """The landed block feeds, for loads that need only some days."""
    return BlockFeeds(*(table(spark, tables_dir, name) for name in ("block_headers", "block_stats", "hash_readings")))


def refetch_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranges of heights that each feed lacks, with the days they hold up."""
    return find_missing_blocks(*(table(spark, tables_dir, name) for name in ("block_headers", "block_stats", "hash_readings")))


def _stage(spark: SparkSession, tables_dir: str, name: str, work: str, schema, keys) -> str:
    """Copies a stored table into the run's work folder; returns its path."""
    path = f"{work}/{name}"
    stored = table(spark, tables_dir, name).dropDuplicates([*keys, "date"])
    T.write_table(stored, path, schema)
    return path


# ------------------------------------------------------------------ block rollup


def load_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the typed block table (one row per block with a header, repeated
    landings dropped) and returns it as read back."""
    path = T.work_dir(spark, "blocks")
    b = blocks(spark, tables_dir).withColumn("month", F.date_trunc("month", "date").cast("date"))
    T.by_partition(b, "month").write.partitionBy("month").parquet(path)
    return spark.read.parquet(path).select(*[f.name for f in BLOCKS.fields])


def rollup_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rollup_days(blocks(spark, tables_dir))


def closing_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = SB.header_blocks(table(spark, tables_dir, "block_headers"), table(spark, tables_dir, "hash_readings"))
    return R.closing_blocks(b)


def retarget_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.retarget_projection(SB.header_blocks(table(spark, tables_dir, "block_headers")))


def retarget_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the projected difficulty change foretold the real one, by tenth of the period."""
    return R.retarget_accuracy(SB.header_blocks(table(spark, tables_dir, "block_headers")))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    ll = C.late_landings(table(spark, tables_dir, "block_headers"))
    return C.mark_stored(ll, table(spark, tables_dir, "day_facts"), CHAIN)


def load_status(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    st = L.load_status(blocks(spark, tables_dir), last_complete_day(now))
    return C.mark_stored(st, table(spark, tables_dir, "day_facts"), CHAIN)


# ----------------------------------------------------------------- rollup loads


def backfill_rollup(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    work = T.work_dir(spark, "backfill-rollup")
    path = _stage(spark, tables_dir, "day_facts", work, ROLLUP, CHAIN)
    L.backfill_rollup(spark, feeds(spark, tables_dir), path, now)
    return T.read_table(spark, path, ROLLUP)


def backfill_rollup_overwrite(
    spark: SparkSession,
    tables_dir: str,
    start: dt.date = dt.date(2024, 12, 1),
    end: dt.date = dt.date(2024, 12, 31),
    now: dt.datetime = RUN_TIME,
) -> DataFrame:
    work = T.work_dir(spark, "backfill-rollup-overwrite")
    path = _stage(spark, tables_dir, "day_facts", work, ROLLUP, CHAIN)
    L.backfill_rollup(
        spark, feeds(spark, tables_dir), path, now, start=start, end=end, resume=False
    )
    return T.read_table(spark, path, ROLLUP)


def daily_update_rollup(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    work = T.work_dir(spark, "daily-update-rollup")
    path = _stage(spark, tables_dir, "day_facts", work, ROLLUP, CHAIN)
    L.daily_update_rollup(spark, feeds(spark, tables_dir), path, now)
    return T.read_table(spark, path, ROLLUP)


def daily_update_dry_run(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """What the scheduled daily load would write, day by day; neither stored table changes."""
    facts, bars = (f"{tables_dir.rstrip('/')}/{name}.parquet" for name in ("day_facts", "bar_days"))
    r = L.daily_update_rollup(spark, feeds(spark, tables_dir), facts, now, dry_run=True)
    b = L.daily_update_bars(spark, table(spark, tables_dir, "ohlc_responses"), bars, now, dry_run=True)
    if b.error:
        raise T.LoadError(b.error)
    return L.daily_update_preview(r, b)


def backfill_report(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Runs the rollup backfill twice and accounts for both runs: days due, written and skipped per chain."""
    work = T.work_dir(spark, "backfill-report")
    path = _stage(spark, tables_dir, "day_facts", work, ROLLUP, CHAIN)
    runs = [L.backfill_report(spark, feeds(spark, tables_dir), path, now).withColumn("run", F.lit(run)) for run in (1, 2)]
    return runs[0].unionByName(runs[1]).select("run", "chain_id", "begin", "due", "written", "skipped", "outcome")


def reload_named_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads each chain's newest stored day again, as after late blocks, and returns the whole table."""
    work = T.work_dir(spark, "reload-named-day")
    path = _stage(spark, tables_dir, "day_facts", work, ROLLUP, CHAIN)
    newest = C.high_water_mark(T.read_table(spark, path, ROLLUP), CHAIN).select("chain_id", F.col("cursor").alias("date"))
    L.reload_days(spark, feeds(spark, tables_dir), path, newest)
    return T.read_table(spark, path, ROLLUP)


def backfill_audit(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Runs the rollup backfill, then compares every stored day with the rollup of all landed blocks."""
    landed = blocks(spark, tables_dir)
    stored = backfill_rollup(spark, tables_dir, now).join(landed.select("chain_id").distinct(), "chain_id", "left_semi")
    due = F.col("date") <= F.lit(last_complete_day(now))
    return audit.compare_days(stored.where(due), R.rollup_days(landed).where(due), [*CHAIN, "date"], ROLLUP_METRICS)


def repair_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = T.work_dir(spark, "repair-missing-days")
    path = _stage(spark, tables_dir, "day_facts", work, ROLLUP, CHAIN)
    return L.repair_missing_days(spark, blocks(spark, tables_dir), path).rows


def daily_update_report(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Runs the whole daily load (rollups, then bars) and returns its status report.
    A bar failure is reported, never raised."""
    work = T.work_dir(spark, "daily-update")
    rollups = _stage(spark, tables_dir, "day_facts", work, ROLLUP, CHAIN)
    bars = _stage(spark, tables_dir, "bar_days", work, BARS, BAR)
    r = L.daily_update_rollup(spark, feeds(spark, tables_dir), rollups, now, raise_on_failure=False)
    b = L.daily_update_bars(spark, table(spark, tables_dir, "ohlc_responses"), bars, now)
    if r.error:
        raise T.LoadError(r.error)
    return L.daily_update_report(r.status, b.status)


# -------------------------------------------------------------------- bar feeds


def parse_candle_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.parse_candle_lines(table(spark, tables_dir, "candle_lines"))


def candle_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.candle_line_rejects(table(spark, tables_dir, "candle_lines"))


def read_bars_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SC.read_bars_csv(table(spark, tables_dir, "candle_lines"))


def hourly_to_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bars summed from the landed files of hourly candles."""
    return SC.hourly_to_daily(table(spark, tables_dir, "candle_lines"))


def read_bars_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.read_bars_json(table(spark, tables_dir, "ohlc_responses"))


def rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SR.rejected_responses(table(spark, tables_dir, "ohlc_responses"))


def load_bars_csv(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    work = T.work_dir(spark, "load-bars-csv")
    path = _stage(spark, tables_dir, "bar_days", work, BARS, BAR)
    bars = SC.read_bars_csv(table(spark, tables_dir, "candle_lines"))
    L.load_new_bars(spark, bars, path, now)
    return T.read_table(spark, path, BARS)


def backfill_bars_json(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    work = T.work_dir(spark, "backfill-bars-json")
    path = _stage(spark, tables_dir, "bar_days", work, BARS, BAR)
    bars = SR.read_bars_json(table(spark, tables_dir, "ohlc_responses"), complete_only=True)
    L.load_new_bars(spark, bars, path, now)
    return T.read_table(spark, path, BARS)


def daily_update_bars(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    work = T.work_dir(spark, "daily-update-bars")
    path = _stage(spark, tables_dir, "bar_days", work, BARS, BAR)
    result = L.daily_update_bars(spark, table(spark, tables_dir, "ohlc_responses"), path, now)
    if result.error:
        raise T.LoadError(result.error)
    return T.read_table(spark, path, BARS)


def rebuild_bars(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """The bar table built anew: all history from the CSV dumps, then the newest days from the API responses."""
    path = f"{T.work_dir(spark, 'rebuild-bars')}/bar_days"
    history = SC.read_bars_csv(table(spark, tables_dir, "candle_lines"))
    L.rebuild_bars(spark, history, table(spark, tables_dir, "ohlc_responses"), path, now)
    return T.read_table(spark, path, BARS)


def source_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    csv = SC.read_bars_csv(table(spark, tables_dir, "candle_lines"))
    api = SR.read_bars_json(table(spark, tables_dir, "ohlc_responses"), complete_only=True)
    return A.source_agreement(csv, api)


# ------------------------------------------------------------ calendar and cursors


def pending_days(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    chains = table(spark, tables_dir, "block_headers").select("chain_id").distinct()
    return C.pending_days(chains, table(spark, tables_dir, "day_facts"), CHAIN, last_complete_day(now))


def pending_bar_days(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    series = (
        table(spark, tables_dir, "candle_lines")
        .select(*BAR)
        .unionByName(table(spark, tables_dir, "ohlc_responses").select(*BAR))
        .distinct()
    )
    return C.pending_days(series, table(spark, tables_dir, "bar_days"), BAR, last_complete_day(now))


def missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.interior_holes(table(spark, tables_dir, "day_facts"), CHAIN)


def missing_bar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.interior_holes(table(spark, tables_dir, "bar_days"), BAR)


def _coverage(df: DataFrame, name: str, keys: list[str], valued: str) -> DataFrame:
    # Repeated copies of a stored row count once.
    return C.table_coverage(df.dropDuplicates([*keys, "date"]), name, keys, valued)


def table_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _coverage(table(spark, tables_dir, "day_facts"), "day_facts", CHAIN, "fee_subsidy").unionByName(
        _coverage(table(spark, tables_dir, "bar_days"), "bar_days", BAR, "close")
    )


def stale_series(spark: SparkSession, tables_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    end = last_complete_day(now)
    return C.stale_series(table(spark, tables_dir, "day_facts"), "day_facts", CHAIN, end).unionByName(
        C.stale_series(table(spark, tables_dir, "bar_days"), "bar_days", BAR, end)
    )


def cutoff_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    cuts = B.cutoff_list(table(spark, tables_dir, "cutoffs"))
    return B.cutoff_anchors(
        cuts,
        [
            ("day_facts", table(spark, tables_dir, "day_facts"), CHAIN),
            ("bar_days", table(spark, tables_dir, "bar_days"), BAR),
        ],
    )


# ------------------------------------------------------------------ chain signals


def latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest(table(spark, tables_dir, "day_facts"), CHAIN)


def day_pace_retarget(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.day_pace_retarget(table(spark, tables_dir, "day_facts"), "blocks_day", CHAIN)


def hash_rate_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pct_change_asof(table(spark, tables_dir, "day_facts"), "hash_rate_ehs", CHAIN)


def tx_rate_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pct_change_asof(table(spark, tables_dir, "day_facts"), "tx_rate", CHAIN)


def hash_rate_7d_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pct_change_history(table(spark, tables_dir, "day_facts"), "hash_rate_ehs", CHAIN)


def moving_average_tx_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.moving_average(table(spark, tables_dir, "day_facts"), "tx_rate", CHAIN, 7, "ma7")


def tx_rate_28d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.range_mean(table(spark, tables_dir, "day_facts"), "tx_rate", CHAIN, 28, "tx_rate_28d")


def fee_subsidy_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.percentile_rank(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN)


def fee_subsidy_rank_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fee rank with the weekly cycle smoothed out: each day's ratio is first
    averaged over its trailing seven calendar days."""
    return S.smoothed_percentile_rank(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN)


def fee_subsidy_rank_smoothed_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven-day smoothed fee rank as it stood at every stored date."""
    return S.smoothed_rank_history(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN)


def metric_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every metric at once: the metrics are unpivoted and ranked with the
    metric as an extra group column, in one pass."""
    facts = S.series_rows(table(spark, tables_dir, "day_facts"), CHAIN)
    long = A.long_format(facts, ROLLUP_METRICS)
    frame = long.withColumn("anchor", F.max("date").over(S._by(CHAIN)))
    r = S.rank_on_frame(frame, [*CHAIN, "metric"], "value")
    return r.select(*CHAIN, "metric", F.col("anchor").alias("as_of"), "n", "current", "rank")


def hash_rate_drawdown_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 90-day hash-rate drawdown as it stood at every stored date."""
    return S.drawdown_history(table(spark, tables_dir, "day_facts"), "hash_rate_ehs", CHAIN)


def hash_rate_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drawdown_from_high(table(spark, tables_dir, "day_facts"), "hash_rate_ehs", CHAIN)


def apathy_streak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streak_below(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN, 1.0)


def fee_subsidy_p10(spark: SparkSession, tables_dir: str) -> DataFrame:
    q = S.window_quantile(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN, p=0.1)
    return q.select(*CHAIN, "as_of", "n", F.col("quantile").alias("p10"))


def apathy_streak_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.streak_below_quantile(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN, p=0.1)


def weekday_residual(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.weekday_residuals(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN)


def weekday_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.weekday_profile(table(spark, tables_dir, "day_facts"), "fee_subsidy", CHAIN)


# -------------------------------------------------------------------- bar signals


def latest_valid_closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.latest_valid(table(spark, tables_dir, "bar_days"), "close", BAR, 200)


def close_change_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.pct_change_asof(table(spark, tables_dir, "bar_days"), "close", BAR)


def sma200(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.simple_moving_average(table(spark, tables_dir, "bar_days"), "close", BAR, 200)


def sma200_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.sma_history(table(spark, tables_dir, "bar_days"), "close", BAR, 200)


def close_drawdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drawdown_from_high(table(spark, tables_dir, "bar_days"), "close", BAR)


def volume_rank_detrended(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.detrended_rank(table(spark, tables_dir, "bar_days"), "volume", BAR).select(
        *BAR, "as_of", "current", "n", "rank"
    )


def volume_rank_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.detrended_rank_history(table(spark, tables_dir, "bar_days"), "volume", BAR)


# ------------------------------------------------------------ backtests, analyses


def backtest_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.backtest_signals(
        table(spark, tables_dir, "day_facts"),
        table(spark, tables_dir, "bar_days"),
        table(spark, tables_dir, "cutoffs"),
        REFERENCE_MARKET,
    )


def detector_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each signal's values at labelled washouts and euphorias keep apart, per chain."""
    return B.detector_separation(backtest_signals(spark, tables_dir), table(spark, tables_dir, "day_facts"))


def signal_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.signal_history(table(spark, tables_dir, "day_facts"))


def regime_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.regime_flags(table(spark, tables_dir, "day_facts"), table(spark, tables_dir, "bar_days"), REFERENCE_MARKET)


def miner_revenue_fiat(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = table(spark, tables_dir, "day_facts").dropDuplicates([*CHAIN, "date"])
    return A.miner_revenue_fiat(facts, table(spark, tables_dir, "bar_days"), REFERENCE_MARKET)


def cross_domain_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily rollup of every chain side by side with the reference market's
    bars, dates on either side only kept."""
    return A.cross_domain_join(
        table(spark, tables_dir, "day_facts"), table(spark, tables_dir, "bar_days"), REFERENCE_MARKET
    )


def long_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts = table(spark, tables_dir, "day_facts").dropDuplicates([*CHAIN, "date"])
    return A.long_format(facts)

"""Properties over the test tables: no look-ahead in every-date signals, no
Python in any plan, and results that do not depend on the session time zone or
the number of shuffle partitions."""

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from daybook import jobs
from daybook.operators import signals as S
from daybook.plans import analyses as A
from daybook.plans import backtest as B
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


READ_ONLY_JOBS = [
    "parse_candle_lines",
    "read_bars_csv",
    "read_bars_json",
    "source_agreement",
    "rollup_days",
    "retarget_projection",
    "late_landings",
    "fee_subsidy_rank",
    "fee_subsidy_rank_smoothed",
    "metric_ranks",
    "volume_rank_detrended",
    "volume_rank_history",
    "apathy_streak_pct",
    "signal_history",
    "backtest_signals",
    "regime_flags",
    "weekday_profile",
    "cutoff_anchors",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plans_stay_in_the_jvm(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in text for node in PYTHON_NODES), name


@pytest.mark.parametrize("name", [n for n in READ_ONLY_JOBS if n != "backtest_signals"])
def test_keyed_work_never_runs_in_one_partition(spark, name):
    # Windows and aggregates partition by series keys; nothing is gathered into a
    # single partition.
    assert "SinglePartition" not in plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.fee_subsidy_rank(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<chain_id:bigint,date:date,fee_subsidy:double>" in text


def test_every_date_signals_equal_anchored_signals_on_truncated_input(spark):
    tables = data_dir("sf0.01")
    facts = jobs.table(spark, tables, "day_facts")
    history = {(r["chain_id"], r["date"]): r for r in B.signal_history(facts).collect()}
    dates = sorted({d for _, d in history})
    picks = [dates[len(dates) // 4], dates[len(dates) // 2], dates[-1]]
    for cut in picks:
        upto = facts.where(F.col("date") <= F.lit(cut))
        rank = {r["chain_id"]: r for r in S.percentile_rank(upto, "fee_subsidy", ["chain_id"]).collect()}
        dd = {r["chain_id"]: r for r in S.drawdown_from_high(upto, "hash_rate_ehs", ["chain_id"]).collect()}
        streak = {r["chain_id"]: r for r in S.streak_below(upto, "fee_subsidy", ["chain_id"], 1.0).collect()}
        pct = {r["chain_id"]: r for r in S.streak_below_quantile(upto, "fee_subsidy", ["chain_id"]).collect()}
        for chain, r in rank.items():
            if r["as_of"] != cut:
                continue
            h = history[(chain, cut)]
            assert h["fee_rank"] == pytest.approx(r["rank"]) if r["rank"] is not None else h["fee_rank"] is None
            want = dd[chain]["drawdown_pct"]
            assert h["hash_drawdown"] == pytest.approx(want) if want is not None else h["hash_drawdown"] is None
            assert h["streak"] == streak[chain]["streak"]
            assert h["fee_streak_pct"] == pct[chain]["streak"]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", ["rollup_days", "read_bars_json", "read_bars_csv", "signal_history", "late_landings"])
def test_results_do_not_depend_on_zone_or_partitions(spark, name):
    tables = data_dir("odd")
    base = _rows(getattr(jobs, name)(spark, tables))
    zone = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        assert _rows(getattr(jobs, name)(spark, tables)) == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.shuffle.partitions", parts)


def test_regime_flags_follow_their_signals(spark):
    tables = data_dir("sf0.01")
    flags = jobs.regime_flags(spark, tables).collect()
    history = {(r["chain_id"], r["date"]): r for r in jobs.signal_history(spark, tables).collect()}
    venue, pair = jobs.REFERENCE_MARKET
    volume = {
        r["date"]: r["rank"]
        for r in jobs.volume_rank_history(spark, tables).collect()
        if (r["venue"], r["pair"]) == (venue, pair)
    }
    assert len(flags) == len(history)
    # The rank of the newest bar by each date.
    for date in sorted({d for _, d in history} - set(volume)):
        earlier = [d for d in volume if d < date]
        volume[date] = volume[max(earlier)] if earlier else None

    def flag(value, test):
        return None if value is None else test(value)

    for f in flags:
        h = history[(f["chain_id"], f["date"])]
        assert f["fee_rank"] == h["fee_rank"] and f["hash_drawdown"] == h["hash_drawdown"]
        assert f["volume_rank"] == volume.get(f["date"])
        assert f["low_demand"] == flag(h["fee_subsidy"], lambda v: v < B.LOW_FEE_RATIO)
        assert f["miner_stress"] == flag(h["hash_drawdown"], lambda v: v <= A.STRESS_DRAWDOWN_PCT)
        assert f["volume_panic"] == flag(volume.get(f["date"]), lambda v: v >= A.PANIC_VOLUME_RANK)
    assert any(f["low_demand"] for f in flags) and any(f["low_demand"] is False for f in flags)


def test_backtest_ignores_rows_after_each_cutoff(spark):
    tables = data_dir("sf0.01")
    facts = jobs.table(spark, tables, "day_facts")
    cuts = jobs.table(spark, tables, "cutoffs")
    bars = jobs.table(spark, tables, "bar_days")
    full = B.backtest_signals(facts, bars, cuts)
    first_cut = cuts.agg(F.min("as_of")).first()[0] + dt.timedelta(days=400)
    later = facts.where(F.col("date") > F.lit(first_cut)).withColumn("fee_subsidy", F.lit(1e9))
    changed = B.backtest_signals(facts.where(F.col("date") <= F.lit(first_cut)).unionByName(later), bars, cuts)
    keep = (F.col("as_of") <= F.lit(first_cut)) & (F.col("regime") != "latest")
    assert _rows(full.where(keep)) == _rows(changed.where(keep))

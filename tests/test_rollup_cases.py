"""Rollup cases worked out by hand, each on the few blocks it needs."""

import datetime as dt
from typing import NamedTuple

import pytest

from daybook.operators import rollup as R
from daybook.sources.blocks import load_blocks

DAY = dt.date(2017, 8, 9)
MIDNIGHT = 1502236800  # 2017-08-09 00:00:00 UTC
LANDED = dt.datetime(2017, 8, 20)
HEADERS = "record_id long, chain_id long, height long, block_hash string, time long, difficulty double, landed_at timestamp_ntz"
STATS = (
    "record_id long, chain_id long, height long, totalfee long, subsidy long, "
    "feerate_percentiles array<long>, total_weight long, txs long, landed_at timestamp_ntz"
)
READINGS = "record_id long, chain_id long, height long, lookback_blocks int, net_hashps double, landed_at timestamp_ntz"


class Block(NamedTuple):
    height: int
    time: int
    fee: int = 3_000_000
    subsidy: int = 1_250_000_000
    p50: int = 6
    weight: int = 2_000_000
    txs: int = 800
    difficulty: float = 2.5e12
    hashps: float = 4e18


def landed(spark, blocks, missing=()):
    """The three feeds of ``blocks``; heights in ``missing`` land without statistics."""
    headers = [(b.height, 7, b.height, f"{b.height:064x}", b.time, b.difficulty, LANDED) for b in blocks]
    stats = [
        (b.height, 7, b.height, b.fee, b.subsidy, [0, b.p50 - 1, b.p50, b.p50 + 3, 90], b.weight, b.txs, LANDED)
        for b in blocks
        if b.height not in missing
    ]
    readings = [(b.height, 7, b.height, 1008, b.hashps, LANDED) for b in blocks]
    return tuple(spark.createDataFrame(rows, schema) for rows, schema in ((headers, HEADERS), (stats, STATS), (readings, READINGS)))


def typed(spark, blocks, missing=()):
    """The block table of ``blocks``."""
    return load_blocks(*landed(spark, blocks, missing))


def consecutive(per_day, first_day=DAY):
    """Blocks of consecutive days with ``per_day`` blocks each, heights from 0, fees growing with height."""
    start = MIDNIGHT + (first_day - DAY).days * 86400
    times = [start + day * 86400 + k * 86400 // n for day, n in enumerate(per_day) for k in range(n)]
    return [Block(h, t, fee=1_000_000 * (h + 1)) for h, t in enumerate(times)]


def chain(spark, per_day, first_day=DAY, missing=()):
    """The block table of ``consecutive`` days."""
    return typed(spark, consecutive(per_day, first_day), missing)


def day_row(df, day=DAY):
    rows = df.where(df.date == day).collect()
    assert len(rows) == 1, rows
    return rows[0]


# Four blocks on the day and one on either side. The greatest height is not the latest.
FOUR = [
    Block(5000, MIDNIGHT - 1),
    Block(5001, MIDNIGHT, fee=30_000_000, p50=4, weight=3_000_000, txs=1700),
    Block(5002, MIDNIGHT + 9_000, fee=10_000_000, p50=12, weight=2_000_000, txs=900),
    Block(5003, MIDNIGHT + 61_000, fee=70_000_000, p50=7, weight=4_000_000, txs=2600),
    Block(5004, MIDNIGHT + 20_000, fee=40_000_000, p50=9, weight=1_000_000, txs=560, difficulty=3.25e12, hashps=7e18),
    Block(5005, MIDNIGHT + 86_400),
]


def test_rollup_of_a_day(spark):
    r = day_row(R.rollup_days(typed(spark, FOUR)))
    assert r["blocks_day"] == 4
    assert r["block_fullness"] == pytest.approx(62.5)  # mean weight 2.5 of 4 million
    assert r["p50_fee"] == pytest.approx(8.0)  # between 7 and 9
    assert r["fee_subsidy"] == pytest.approx(3.0)  # 1.5 of 50 coins
    assert r["miner_rev"] == pytest.approx(51.5)
    assert r["tx_rate"] == pytest.approx(5760 / 86400)
    assert (r["difficulty_t"], r["hash_rate_ehs"]) == (pytest.approx(3.25), pytest.approx(7.0))


def test_closing_block_is_the_greatest_height(spark):
    r = day_row(R.closing_blocks(typed(spark, FOUR)))
    assert (r["closing_height"], r["closing_time"], r["latest_time"]) == (5004, MIDNIGHT + 20_000, MIDNIGHT + 61_000)


def test_projection_looks_up_the_period_start_on_an_earlier_day(spark):
    # 25 blocks in 120,000 seconds: 4,800 each, eight times the target.
    blocks = typed(spark, [Block(4032, MIDNIGHT - 100_000), Block(4057, MIDNIGHT + 20_000)])
    assert day_row(R.rollup_days(blocks))["retarget_proj"] == pytest.approx(-87.5)


def test_day_without_blocks_gives_no_row(spark):
    assert {r["date"] for r in R.rollup_days(chain(spark, [2, 0, 1])).collect()} == {DAY, DAY + dt.timedelta(days=2)}


def test_projection_needs_ten_blocks_into_the_period(spark):
    blocks = typed(spark, [Block(2016 + k, MIDNIGHT + 480 * k) for k in range(11)])
    proj = {r["height"]: r["retarget_proj"] for r in R.retarget_projection(blocks).collect()}
    assert proj[2025] is None
    assert proj[2026] == pytest.approx(25.0)


def test_projection_needs_time_to_have_passed(spark):
    blocks = typed(spark, [Block(2016, MIDNIGHT + 50), Block(2030, MIDNIGHT + 50)])
    assert {r["retarget_proj"] for r in R.retarget_projection(blocks).collect()} == {None}


def test_zero_subsidy_gives_null_ratio(spark):
    r = day_row(R.rollup_days(typed(spark, [Block(1, MIDNIGHT, subsidy=0), Block(2, MIDNIGHT + 5, subsidy=0)])))
    assert r["fee_subsidy"] is None and r["miner_rev"] == pytest.approx(0.06)


def test_block_without_statistics_withholds_its_day(spark):
    rolls = R.rollup_days(chain(spark, [3, 4], missing={5}))
    assert [r["date"] for r in rolls.collect()] == [DAY]


def test_newest_landing_wins(spark):
    early, late = dt.datetime(2017, 8, 21), dt.datetime(2017, 8, 22)
    headers = spark.createDataFrame([(1, 7, 9, "aa", 100, 1.0, early), (2, 7, 9, "aa", 100, 2.0, late)], HEADERS)
    readings = spark.createDataFrame([(3, 7, 9, 1008, None, late), (4, 7, 9, 1008, 5.0, late)], READINGS)
    (row,) = load_blocks(headers, spark.createDataFrame([], STATS), readings).collect()
    assert row["difficulty"] == 2.0
    # Same landing time: the greater record id wins.
    assert row["net_hashps"] == 5.0
    assert row["has_stats"] is False


def test_day_is_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
        assert day_row(R.rollup_days(typed(spark, FOUR)))["blocks_day"] == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)

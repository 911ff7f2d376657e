"""Stored tables and loads: whole-row upserts, payload routing, complete days,
cursors and the daily rollup load, on small tables built in the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.functions.columns import last_complete_day
from daybook.operators import calendar as C
from daybook.plans import loads as L
from daybook.schemas import BAR_KEYS, BARS, ROLLUP
from daybook.sources import tables as T
from daybook.sources.snapshots import route_domain
from tests.test_rollup_cases import chain

KEY = [*BAR_KEYS, "date"]
D = dt.date(2024, 7, 1)


def bars(spark, rows):
    return spark.createDataFrame(rows, BARS)


def test_one_date_written_twice_keeps_the_second(spark):
    path = T.work_dir(spark, "t") + "/bars"
    batch = spark.createDataFrame(
        [("v", "p", D, 1.0, 1.0, 1, 0), ("v", "p", D, 2.0, 2.0, 2, 1)],
        "venue string, pair string, date date, close double, volume double, trades long, _seq int",
    )
    assert T.upsert(spark, path, batch, BARS, KEY, order=["_seq"]) == 2
    (row,) = T.read_table(spark, path, BARS).collect()
    assert row["close"] == 2.0


def test_upsert_replaces_the_whole_row(spark):
    path = T.work_dir(spark, "t") + "/bars"
    T.write_table(bars(spark, [("v", "p", D, 1.0, 10.0, 5), ("v", "p", D + dt.timedelta(days=1), 3.0, 30.0, 7)]), path, BARS)
    T.upsert(spark, path, bars(spark, [("v", "p", D, 2.0, None, None)]), BARS, KEY)
    rows = {r["date"]: r for r in T.read_table(spark, path, BARS).collect()}
    assert (rows[D]["close"], rows[D]["volume"], rows[D]["trades"]) == (2.0, None, None)
    assert rows[D + dt.timedelta(days=1)]["volume"] == 30.0


def test_upsert_twice_changes_nothing(spark):
    path = T.work_dir(spark, "t") + "/bars"
    T.write_table(bars(spark, [("v", "p", D, 1.0, 10.0, 5)]), path, BARS)
    batch = bars(spark, [("v", "p", D, 2.0, None, None), ("v", "p", dt.date(2023, 1, 1), 4.0, 1.0, 1)])
    T.upsert(spark, path, batch, BARS, KEY)
    once = sorted(T.read_table(spark, path, BARS).collect())
    T.upsert(spark, path, batch, BARS, KEY)
    assert sorted(T.read_table(spark, path, BARS).collect()) == once


def test_upsert_rewrites_only_touched_years(spark):
    path = T.work_dir(spark, "t") + "/bars"
    T.write_table(bars(spark, [("v", "p", dt.date(2020, 1, 1), 1.0, 1.0, 1), ("v", "p", D, 1.0, 1.0, 1)]), path, BARS)
    before = set(spark.read.parquet(path + "/year=2020").inputFiles())
    T.upsert(spark, path, bars(spark, [("v", "p", D, 2.0, None, None)]), BARS, KEY)
    assert set(spark.read.parquet(path + "/year=2020").inputFiles()) == before


def test_routing_fills_absent_metrics_and_skips_absent_domains(spark):
    payloads = spark.createDataFrame(
        [("v", "p", D, (5.0,), None), ("v", "p", D + dt.timedelta(days=1), None, (1.0, 2.0))],
        "venue string, pair string, date date, btc struct<close:double>, "
        "onchain struct<fee_subsidy:double,unknown_metric:double>",
    )
    (bar,) = route_domain(payloads, "btc", BARS, BAR_KEYS).collect()
    assert (bar["date"], bar["close"], bar["volume"], bar["trades"]) == (D, 5.0, None, None)
    rolled = route_domain(payloads.withColumn("chain_id", F.lit(1).cast("long")), "onchain", ROLLUP, ["chain_id"])
    (row,) = rolled.collect()
    assert row["fee_subsidy"] == 1.0 and row["hash_rate_ehs"] is None
    assert "unknown_metric" not in rolled.columns


@pytest.mark.parametrize(
    "now,expected",
    [
        (dt.datetime(2023, 3, 1, 2, 0), dt.date(2023, 2, 28)),
        (dt.datetime(2023, 3, 1, 1, 59), dt.date(2023, 2, 27)),
        (dt.datetime(2024, 1, 1, 23, 0), dt.date(2023, 12, 31)),
    ],
)
def test_last_complete_day(now, expected):
    assert last_complete_day(now) == expected


@pytest.mark.parametrize(
    "stored_through,expected",
    [
        (None, [dt.date(2022, 11, 6)]),
        (dt.date(2022, 11, 1), [dt.date(2022, 11, d) for d in (2, 3, 4, 5, 6)]),
        (dt.date(2022, 11, 6), []),
        (dt.date(2022, 11, 9), []),
    ],
)
def test_pending_days(spark, stored_through, expected):
    series = spark.createDataFrame([(1,)], "chain_id long")
    rows = [] if stored_through is None else [(1, stored_through), (1, stored_through - dt.timedelta(days=9))]
    stored = spark.createDataFrame(rows, "chain_id long, date date")
    got = C.pending_days(series, stored, ["chain_id"], dt.date(2022, 11, 6)).orderBy("date").collect()
    assert [r["date"] for r in got] == expected


def test_interior_holes(spark):
    stored = spark.createDataFrame([(1, D), (1, D + dt.timedelta(days=3)), (2, D)], "chain_id long, date date")
    holes = C.interior_holes(stored, ["chain_id"]).orderBy("date").collect()
    assert [(r["chain_id"], r["date"]) for r in holes] == [(1, D + dt.timedelta(days=1)), (1, D + dt.timedelta(days=2))]


# Five days of blocks, 2021-03-10 to 2021-03-14, all complete at NOW.
DAYS = [dt.date(2021, 3, 10) + dt.timedelta(days=i) for i in range(5)]
PER_DAY = [6, 4, 5, 3, 7]
NOW = dt.datetime(2021, 3, 15, 12, 0)


def test_daily_load_resumes_after_the_cursor_and_isolates_failed_days(spark):
    # Height 12 lies on the third day.
    blocks = chain(spark, PER_DAY, DAYS[0], missing={12})
    path = T.work_dir(spark, "daily") + "/day_facts"
    assert L.backfill_rollup(spark, blocks, path, NOW, start=DAYS[0], end=DAYS[0]).written == 1
    result = L.daily_update_rollup(spark, blocks, path, NOW)
    status = {r["date"]: r["status"] for r in result.status.collect()}
    assert status == {DAYS[1]: "written", DAYS[2]: "failed", DAYS[3]: "written", DAYS[4]: "written"}
    stored = sorted(r["date"] for r in T.read_table(spark, path, ROLLUP).collect())
    assert stored == [DAYS[0], DAYS[1], DAYS[3], DAYS[4]]
    # The failed day is before the new cursor, so a rerun adds nothing.
    assert L.daily_update_rollup(spark, blocks, path, NOW).written == 0
    assert T.read_table(spark, path, ROLLUP).count() == 4


def test_a_named_day_replaces_its_stored_row(spark):
    path = T.work_dir(spark, "named") + "/day_facts"
    L.backfill_rollup(spark, chain(spark, PER_DAY, DAYS[0]), path, NOW, start=DAYS[0])
    L.daily_update_rollup(spark, chain(spark, [6, 9], DAYS[0]), path, NOW, day=DAYS[1])
    counts = {r["date"]: r["blocks_day"] for r in T.read_table(spark, path, ROLLUP).collect()}
    assert [counts[d] for d in DAYS] == [6, 9, 5, 3, 7]


def test_daily_load_fails_when_no_due_day_can_be_written(spark):
    path = T.work_dir(spark, "failing") + "/day_facts"
    with pytest.raises(T.LoadError):
        L.daily_update_rollup(spark, chain(spark, PER_DAY, DAYS[0], missing={20}), path, NOW)


def test_backfill_with_resume_off_replaces_rows(spark):
    path = T.work_dir(spark, "backfill") + "/day_facts"
    stale = spark.createDataFrame([(7, DAYS[1])], "chain_id long, date date")
    T.write_table(stale.select("chain_id", "date", *[F.lit(None).alias(c) for c in ROLLUP.fieldNames()[2:]]), path, ROLLUP)
    L.backfill_rollup(spark, chain(spark, PER_DAY, DAYS[0]), path, NOW, start=DAYS[1], end=DAYS[1], resume=False)
    (row,) = T.read_table(spark, path, ROLLUP).collect()
    assert row["blocks_day"] == 4


def test_backfill_with_start_after_end_succeeds_empty(spark):
    path = T.work_dir(spark, "backfill") + "/day_facts"
    assert L.backfill_rollup(spark, chain(spark, [2]), path, NOW, start=DAYS[3], end=DAYS[2]).written == 0


def test_backfill_dry_run_writes_nothing(spark):
    path = T.work_dir(spark, "dry") + "/day_facts"
    result = L.backfill_rollup(spark, chain(spark, PER_DAY, DAYS[0]), path, NOW, start=DAYS[1], dry_run=True)
    assert result.written == 0 and result.rows.count() == 4
    assert T.read_table(spark, path, ROLLUP).count() == 0


def bar_source(spark):
    """Twelve bars, 2019-05-27 to 2019-06-07."""
    days = [dt.date(2019, 5, 27) + dt.timedelta(days=i) for i in range(12)]
    return bars(spark, [("v", "p", d, 20.0 + i * i, 1.0, 1) for i, d in enumerate(days)])


def test_bar_backfill_takes_all_history_up_to_the_last_complete_day(spark):
    path = T.work_dir(spark, "bars") + "/bar_days"
    assert L.load_new_bars(spark, bar_source(spark), path, dt.datetime(2019, 6, 3, 9, 0)).written == 7
    assert max(r["date"] for r in T.read_table(spark, path, BARS).collect()) == dt.date(2019, 6, 2)


def test_bar_backfill_clips_to_start_and_end(spark):
    path = T.work_dir(spark, "bars") + "/bar_days"
    result = L.load_new_bars(
        spark, bar_source(spark), path, dt.datetime(2019, 9, 1), start=dt.date(2019, 5, 30), end=dt.date(2019, 6, 4)
    )
    assert result.written == 6


def test_bar_backfill_without_bars_in_range_fails(spark):
    path = T.work_dir(spark, "bars") + "/bar_days"
    with pytest.raises(T.LoadError):
        L.load_new_bars(spark, bar_source(spark), path, dt.datetime(2019, 9, 1), start=dt.date(2019, 7, 1))


def test_bar_backfill_resumes_after_the_cursor(spark):
    path = T.work_dir(spark, "bars") + "/bar_days"
    T.write_table(bars(spark, [("v", "p", dt.date(2019, 6, 1), 99.0, None, None)]), path, BARS)
    assert L.load_new_bars(spark, bar_source(spark), path, dt.datetime(2019, 9, 1)).written == 6
    rows = {r["date"]: r["close"] for r in T.read_table(spark, path, BARS).collect()}
    assert rows[dt.date(2019, 6, 1)] == 99.0 and dt.date(2019, 5, 31) not in rows


def test_a_failing_bar_source_leaves_its_pending_days_in_the_report(spark):
    path = T.work_dir(spark, "bars") + "/bar_days"
    T.write_table(bars(spark, [("v", "p", dt.date(2019, 6, 1), 99.0, None, None)]), path, BARS)
    # Responses without their bodies cannot be read.
    responses = spark.createDataFrame([("v", "p")], "venue string, pair string")
    result = L.daily_update_bars(spark, responses, path, dt.datetime(2019, 6, 4, 9, 0))
    assert result.error and result.written == 0
    assert sorted((r["date"].day, r["status"]) for r in result.status.collect()) == [(2, "missing"), (3, "missing")]

"""Loads from the landed feeds, their dry run and report, reloads, audits and evaluations, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from daybook.operators import rollup as R
from daybook.plans import audit
from daybook.plans import backtest as B
from daybook.plans import loads as L
from daybook.plans import refetch
from daybook.plans.feeds import BlockFeeds, blocks_on, pinned
from daybook.schemas import BARS, BARS_WITH_ORIGIN, ROLLUP
from daybook.sources import tables as T
from daybook.streaming import bars as SBR
from tests.test_rollup_cases import Block, chain, consecutive, landed, typed

DAYS = [dt.date(2018, 11, 27) + dt.timedelta(days=i) for i in range(6)]
PER_DAY = [3, 5, 2, 4, 0, 6]
NOW = dt.datetime(2018, 12, 3, 4, 0)  # the last complete day is the sixth


def feeds(spark, missing=(), per_day=PER_DAY):
    return BlockFeeds(*landed(spark, consecutive(per_day, DAYS[0]), missing))


def stored(spark, path):
    return {r["date"]: r for r in T.read_table(spark, path, ROLLUP).collect()}


def test_a_day_loaded_from_the_feeds_equals_its_rollup(spark):
    source = feeds(spark)
    days = spark.createDataFrame([(7, DAYS[1]), (7, DAYS[4])], "chain_id long, date date")
    rolls, status = L.plan_rollups(source, pinned(days, "days"))
    expected = R.rollup_days(chain(spark, PER_DAY, DAYS[0])).where(F.col("date") == F.lit(DAYS[1]))
    assert rolls.collect() == expected.collect()
    assert {r["date"]: r["status"] for r in status.collect()} == {DAYS[1]: "written", DAYS[4]: "empty"}


def test_a_block_that_landed_again_on_another_day_is_loaded_there_only(spark):
    headers, stats, readings = landed(spark, consecutive(PER_DAY, DAYS[0]))
    # Height 3, the second day's first block, lands again with a time on the third day.
    again = headers.where("height = 3").withColumns({"record_id": F.lit(99).cast("long"), "time": F.col("time") + 86_400})
    source = BlockFeeds(headers.unionByName(again.withColumn("landed_at", F.expr("landed_at + interval 1 hour"))), stats, readings)
    days = pinned(spark.createDataFrame([(7, d) for d in DAYS[1:3]], "chain_id long, date date"), "days")
    counts = {r["date"]: r["blocks_day"] for r in L.plan_rollups(source, days)[0].collect()}
    assert counts == {DAYS[1]: 4, DAYS[2]: 3}


def test_loading_one_day_shuffles_no_feed(spark):
    work = T.work_dir(spark, "feeds")
    frames = []
    for name, frame in zip(("headers", "stats", "readings"), landed(spark, consecutive(PER_DAY, DAYS[0])), strict=True):
        frame.write.parquet(f"{work}/{name}")
        frames.append(spark.read.parquet(f"{work}/{name}"))
    day = pinned(spark.createDataFrame([(7, DAYS[5])], "chain_id long, date date"), "days")
    plan = blocks_on(BlockFeeds(*frames), day)[1]._jdf.queryExecution().executedPlan().toString().splitlines()
    # Going down the plan, each scan of a feed meets the broadcast of the named blocks before any exchange.
    above, scans = [], 0
    for line in plan:
        if "FileScan" in line and "landed_at" in line:
            scans += 1
            nearest = [x for x in above if "Exchange" in x or "BroadcastHashJoin" in x][-1]
            assert "BroadcastHashJoin" in nearest and "LeftSemi" in nearest
            assert "GreaterThanOrEqual(height" in line
        above.append(line)
    assert scans == 3


def test_backfill_report_accounts_for_each_run(spark):
    path = T.work_dir(spark, "report") + "/day_facts"
    source = feeds(spark, missing={6})  # on the second day
    report = lambda: L.backfill_report(spark, source, path, NOW, start=DAYS[0]).collect()
    (first,) = report()
    assert tuple(first) == (7, DAYS[0], 6, 4, [DAYS[1], DAYS[4]], "loaded")
    (second,) = report()
    assert tuple(second) == (7, DAYS[5] + dt.timedelta(days=1), 0, 0, [], "nothing_due")


def test_backfill_report_of_a_run_that_writes_nothing(spark):
    path = T.work_dir(spark, "report") + "/day_facts"
    T.write_table(R.rollup_days(chain(spark, [3], DAYS[0])), path, ROLLUP)
    (row,) = L.backfill_report(spark, feeds(spark, per_day=[3]), path, NOW, start=DAYS[0]).collect()
    assert tuple(row) == (7, DAYS[1], 5, 0, DAYS[1:], "failed")


def test_the_preview_shows_exactly_what_the_load_adds(spark):
    path = T.work_dir(spark, "preview") + "/day_facts"
    T.write_table(R.rollup_days(chain(spark, [3], DAYS[0])), path, ROLLUP)
    bars_path = T.work_dir(spark, "preview") + "/bar_days"
    T.write_table(spark.createDataFrame([("v", "p", DAYS[3], 5.0, None, None)], BARS), bars_path, BARS)
    midnight = int(dt.datetime(2018, 12, 1, tzinfo=dt.timezone.utc).timestamp())
    body = f'{{"error":[],"result":{{"PP":[[{midnight},"1","1","1","44.5","1","7",3]]}}}}'
    responses = spark.createDataFrame([(1, "v", "p", NOW, body)], "response_id long, venue string, pair string, fetched_at timestamp_ntz, body string")
    source = feeds(spark, missing={6})
    preview = L.daily_update_preview(
        L.daily_update_rollup(spark, source, path, NOW, dry_run=True), L.daily_update_bars(spark, responses, bars_path, NOW, dry_run=True)
    )
    rows = sorted((tuple(r) for r in preview.collect()), key=lambda r: (r[0], r[2]))
    assert rows == [
        ("bars", "v|p", DAYS[4], True, None, 44.5),
        ("bars", "v|p", DAYS[5], False, None, None),
        ("rollup", "7", DAYS[1], False, None, None),
        ("rollup", "7", DAYS[2], True, 2, None),
        ("rollup", "7", DAYS[3], True, 4, None),
        ("rollup", "7", DAYS[4], False, None, None),
        ("rollup", "7", DAYS[5], True, 6, None),
    ]
    assert set(stored(spark, path)) == {DAYS[0]} and T.read_table(spark, bars_path, BARS).count() == 1
    L.daily_update_rollup(spark, source, path, NOW)
    assert set(stored(spark, path)) == {DAYS[0], DAYS[2], DAYS[3], DAYS[5]}


def test_reloading_named_days_replaces_only_days_with_a_rollup(spark):
    path = T.work_dir(spark, "reload") + "/day_facts"
    old = spark.createDataFrame([(c, d, 1.5) for c in (7, 8) for d in DAYS[:3]], "chain_id long, date date, tx_rate double")
    blank = {f.name: F.lit(None).cast(f.dataType) for f in ROLLUP.fields if f.name not in old.columns}
    T.write_table(old.withColumns(blank), path, ROLLUP)
    # Chain 7 has blocks, but the second day fails; chain 8 has none.
    named = spark.createDataFrame([(7, DAYS[1]), (7, DAYS[2]), (8, DAYS[2])], "chain_id long, date date")
    for _ in range(2):
        assert L.reload_days(spark, feeds(spark, missing={6}), path, named).written == 1
        rows = T.read_table(spark, path, ROLLUP).where("tx_rate != 1.5 or blocks_day is not null").collect()
        assert [(r["chain_id"], r["date"], r["blocks_day"]) for r in rows] == [(7, DAYS[2], 2)]
        assert T.read_table(spark, path, ROLLUP).count() == 6
    with pytest.raises(T.LoadError):
        L.reload_days(spark, feeds(spark, missing={6}), path, named.where(F.col("date") == F.lit(DAYS[1])))


def test_audit_tells_four_states_apart(spark):
    schema = "k long, date date, a double, b int"
    table = spark.createDataFrame([(1, DAYS[0], 2.0, None), (1, DAYS[1], 2.0, 5), (1, DAYS[2], None, 5), (1, DAYS[3], 1.0, 1)], schema)
    now = spark.createDataFrame(
        [(1, DAYS[0], 2.0 + 1e-9, None), (1, DAYS[1], 2.0 + 1e-8, None), (1, DAYS[2], 0.0, 5), (1, DAYS[4], 1.0, 1)], schema
    )
    found = audit.compare_days(table, now, ["k", "date"], ["a", "b"]).collect()
    assert {r["date"]: (r["state"], r["differing"]) for r in found} == {
        DAYS[0]: ("equal", []),
        DAYS[1]: ("differs", ["a", "b"]),
        DAYS[2]: ("differs", ["a"]),
        DAYS[3]: ("unsupported", []),
        DAYS[4]: ("missing", []),
    }


def test_rebuilt_bars_keep_the_history_and_end_with_api_bars(spark):
    path = T.work_dir(spark, "rebuild") + "/bar_days"
    T.write_table(spark.createDataFrame([("old", "p", DAYS[0], 1.0, None, None)], BARS), path, BARS)
    # A hole on the second day; the fourth is the newest of the history.
    history = spark.createDataFrame([("v", "p", DAYS[i], 10.0 + i, 1.0, 1) for i in (0, 2, 3)] + [("v", "p", dt.date(2018, 12, 3), 99.0, None, None)], BARS)
    seconds = lambda d: (d - dt.date(1970, 1, 1)).days * 86_400
    candles = ",".join(f'[{seconds(d)},"1","1","1","{50 + i}","1","7",3]' for i, d in enumerate(DAYS))
    row = lambda venue, body: (1, venue, "p", NOW, body)
    responses = spark.createDataFrame(
        [row("v", f'{{"error":[],"result":{{"PP":[{candles}]}}}}'), row("w", f'{{"error":[],"result":{{"PP":[{candles}]}}}}'), row("x", '{"error":["down"],"result":{}}')],
        "response_id long, venue string, pair string, fetched_at timestamp_ntz, body string",
    )
    expected = {("v", DAYS[0], 10.0), ("v", DAYS[2], 12.0), ("v", DAYS[3], 13.0), ("v", DAYS[4], 54.0), ("v", DAYS[5], 55.0), ("w", DAYS[5], 55.0)}
    for _ in range(2):
        L.rebuild_bars(spark, history, responses, path, NOW)
        assert {(r["venue"], r["date"], r["close"]) for r in T.read_table(spark, path, BARS).collect()} == expected
    assert L.rebuild_bars(spark, history, responses.drop("body"), path, NOW).error
    assert T.read_table(spark, path, BARS).count() == 3


def test_projection_error_by_tenth_of_the_period(spark):
    # Periods of 20 blocks at a steady 500 s: the projection is 20 % from the tenth block on.
    # Difficulty then rises by 25 %, the third period is missing and the fourth is the newest.
    blocks = [Block(h, 1_000_000 + 500 * h, difficulty=d) for first, d in ((0, 4.0), (20, 5.0), (60, 9.0)) for h in range(first, first + 20)]
    found = R.retarget_accuracy(typed(spark, blocks), period=20).collect()
    assert sorted((r["chain_id"], r["tenth"], r["blocks"]) for r in found) == [(7, t, 2) for t in range(5, 10)]
    for r in found:
        assert r["mean_error"] == pytest.approx(-5.0) and r["mean_abs_error"] == pytest.approx(5.0)


@pytest.mark.parametrize(
    ("washouts", "euphorias", "expected"),
    [
        ([1.0, 2.0], [2.5, 4.0], True),
        ([6.0, None], [2.5, 4.0], True),
        ([1.0, 2.5], [2.5, 4.0], False),
        ([1.0, 9.0], [2.5, 4.0], False),
        ([1.0], [None], None),
        ([], [], None),
    ],
)
def test_separation_of_labelled_values(spark, washouts, euphorias, expected):
    values = [("washout", v) for v in washouts] + [("euphoria", v) for v in euphorias] + [("latest", 3.0)]
    rows = [(regime, DAYS[0] + dt.timedelta(days=i), 7, v, None, None, None, None) for i, (regime, v) in enumerate(values)]
    signals = spark.createDataFrame(rows, "regime string, as_of date, chain_id long, " + ", ".join(f"{s} double" for s in B.SIGNALS))
    facts = spark.createDataFrame([(7,), (8,)], "chain_id long")
    found = {(r["chain_id"], r["signal"]): r for r in B.detector_separation(signals, facts).collect()}
    assert len(found) == 10
    row = found[7, "fee_subsidy"]
    assert row["separates"] is expected
    assert row["washout_n"] == len([v for v in washouts if v is not None])
    assert found[8, "fee_subsidy"]["washout_n"] == 0 and found[8, "fee_subsidy"]["separates"] is None


def test_bars_with_an_origin_come_out_the_same_in_any_order(spark):
    bar = lambda day, close, hour, response: ("v", "p", DAYS[day], close, None, None, dt.datetime(2018, 12, 3, hour), response)
    batches = [[bar(1, 30.0, 3, 9), bar(2, 31.0, 3, 9)], [bar(1, 10.0, 1, 2), bar(0, 11.0, 1, 2)], [bar(1, 20.0, 3, 8), bar(3, 21.0, 3, 8)]]
    start = [("v", "p", DAYS[0], 1.0, 1.0, 1, None, None), ("v", "q", DAYS[0], 2.0, 1.0, 1, None, None)]
    results = []
    for order in ([0, 1, 2], [2, 1, 0, 0], [1, 0, 2, 1]):
        path = T.work_dir(spark, "any-order") + "/bar_days"
        T.write_table(spark.createDataFrame(start, BARS_WITH_ORIGIN), path, BARS_WITH_ORIGIN)
        for k in order:
            SBR.merge_by_origin(spark, path, spark.createDataFrame(batches[k], BARS_WITH_ORIGIN))
        results.append({(r["pair"], r["date"]): (r["close"], r["response_id"]) for r in T.read_table(spark, path, BARS_WITH_ORIGIN).collect()})
    assert results[0] == results[1] == results[2]
    assert results[0] == {
        ("p", DAYS[0]): (11.0, 2), ("p", DAYS[1]): (30.0, 9), ("p", DAYS[2]): (31.0, 9), ("p", DAYS[3]): (21.0, 8), ("q", DAYS[0]): (2.0, None)
    }


def test_missing_heights_are_listed_with_the_days_they_hold_up(spark):
    edge = refetch.PART
    day = lambda n: 1_543_000_000 // 86400 * 86400 + 86400 * n
    landed_at = dt.datetime(2018, 12, 3)
    header = [(1, edge - 2, day(0)), (1, edge - 1, day(1)), (1, edge, day(1)), (1, edge + 1, day(0)), (1, edge + 4, day(3)), (2, 5, day(0))]
    headers = spark.createDataFrame([(i, landed_at, *h) for i, h in enumerate(header + header[:1])], "record_id long, landed_at timestamp_ntz, chain_id long, height long, time long")
    only = lambda rows: spark.createDataFrame(rows, "chain_id long, height long")
    stats = only([(1, edge - 2), (1, edge + 4), (1, edge + 4), (None, 3)])
    readings = only([(1, h) for h in range(edge - 3, edge + 5)] + [(2, 5)])
    date = lambda n: dt.date(1970, 1, 1) + dt.timedelta(days=day(n) // 86400)
    rows = {tuple(r)[:5]: r["held_days"] for r in refetch.refetch_blocks(headers, stats, readings).collect()}
    assert rows == {
        (1, "headers", edge - 3, edge - 3, 1): [],
        (1, "headers", edge + 2, edge + 3, 2): [],
        (1, "stats", edge - 3, edge - 3, 1): [],
        (1, "stats", edge - 1, edge + 3, 5): [date(0), date(1)],
        (2, "stats", 5, 5, 1): [date(0)],
    }

"""Structured Streaming loads over small landing folders written by the test:
late records re-emit their day, restarts resume from the checkpoint without
duplicates, error responses go to quarantine."""

import datetime as dt
import os
from urllib.parse import urlparse

from pyspark.sql import functions as F

from daybook.schemas import BARS
from daybook.sources import tables as T
from daybook.streaming import bars as SBR
from daybook.streaming import blocks as SBL

DAY = dt.date(2023, 8, 16)
DAY_START = (DAY - dt.date(1970, 1, 1)).days * 86400
HEADERS = "record_id long, chain_id long, height long, block_hash string, time long, difficulty double, landed_at timestamp_ntz"
STATS = (
    "record_id long, chain_id long, height long, totalfee long, subsidy long, "
    "feerate_percentiles array<long>, total_weight long, txs long, landed_at timestamp_ntz"
)
READINGS = "record_id long, chain_id long, height long, lookback_blocks int, net_hashps double, landed_at timestamp_ntz"


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def header(h, t, landed):
    return (h, 1, h, "ab" * 32, t, 1e12, landed)


def stat(h, landed, rid=None, fee=100):
    return (rid or 10_000 + h, 1, h, fee, 1000, [1, 2, 3, 4, 5], 2_000_000, 10, landed)


def reading(h, landed):
    return (20_000 + h, 1, h, 1008, 1e18, landed)


def run_blocks(spark, work, store):
    stream = SBL.block_feed_stream(
        spark,
        f"{work}/headers",
        f"{work}/stats",
        f"{work}/readings",
        spark.createDataFrame([], HEADERS).schema,
        spark.createDataFrame([], STATS).schema,
        spark.createDataFrame([], READINGS).schema,
        max_files_per_trigger=1,
    )
    SBL.run_block_stream(stream, store, f"{work}/checkpoint", rollup=True)


def test_block_stream_reemits_a_day_on_late_statistics_and_survives_restart(spark):
    work = T.work_dir(spark, "stream-test")
    store = SBL.BlockStore(f"{work}/store")
    first = dt.datetime(2023, 8, 17, 12)
    # Blocks every hour from 2023-08-16 00:00 to 2023-08-17 23:00; block 5 lands
    # without statistics at first.
    heights = range(48)
    land(spark, [header(h, DAY_START + h * 3600, first) for h in heights], HEADERS, f"{work}/headers")
    land(spark, [stat(h, first) for h in heights if h != 5], STATS, f"{work}/stats")
    land(spark, [reading(h, first) for h in heights], READINGS, f"{work}/readings")
    run_blocks(spark, work, store)
    # The newest header is 2023-08-17 23:00, so only 2023-08-16 is complete, and
    # it is withheld because block 5 has no statistics.
    assert store.read_rollup(spark).count() == 0

    later = dt.datetime(2023, 8, 18, 12)
    land(spark, [stat(5, later)], STATS, f"{work}/stats")
    land(spark, [header(48, DAY_START + 50 * 3600, later)], HEADERS, f"{work}/headers")
    land(spark, [stat(48, later)], STATS, f"{work}/stats")
    run_blocks(spark, work, store)
    rows = {r["date"]: r for r in store.read_rollup(spark).collect()}
    # 2023-08-18 02:00 has been seen: both days are complete now.
    assert set(rows) == {DAY, DAY + dt.timedelta(days=1)}
    assert rows[DAY]["blocks_day"] == 24

    # A repeated landing of a block with a changed fee replaces it and re-emits its day.
    land(spark, [stat(3, later + dt.timedelta(hours=1), rid=99_999, fee=1100)], STATS, f"{work}/stats")
    run_blocks(spark, work, store)
    rolled = store.read_rollup(spark)
    assert rolled.count() == 2
    (day,) = rolled.where(F.col("date") == DAY).collect()
    assert day["fee_subsidy"] == (23 * 100 + 1100) / (24 * 1000) * 100
    blocks = spark.read.parquet(store.blocks)
    assert blocks.count() == 49
    assert blocks.groupBy("chain_id", "height").count().where("count > 1").count() == 0

    # A late header without statistics withholds its day again, until they land.
    latest = later + dt.timedelta(hours=2)
    land(spark, [header(49, DAY_START + 1800, latest)], HEADERS, f"{work}/headers")
    run_blocks(spark, work, store)
    assert [r["date"] for r in store.read_rollup(spark).collect()] == [DAY + dt.timedelta(days=1)]
    land(spark, [stat(49, latest)], STATS, f"{work}/stats")
    run_blocks(spark, work, store)
    assert {r["date"]: r["blocks_day"] for r in store.read_rollup(spark).collect()}[DAY] == 25


def response(rid, fetched, body):
    return (rid, "harbor", "BTC/USD", fetched, body)


RESPONSES = "response_id long, venue string, pair string, fetched_at timestamp_ntz, body string"


def candle(day, close):
    ts = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    return f'[{ts},"1","1","1","{close}","1","7",3]'


def test_bar_stream_newest_response_wins_and_quarantines_errors(spark):
    work = T.work_dir(spark, "bar-stream-test")
    bars_path = f"{work}/bar_days"
    stored = [("harbor", "BTC/USD", dt.date(2023, 8, 15), 50.0, 1.0, 1), ("other", "ETH/USD", dt.date(2023, 8, 15), 5.0, 1.0, 1)]
    T.write_table(spark.createDataFrame(stored, BARS), bars_path, BARS)
    store = SBR.BarStore(work, bars_path)
    d1, d2, d3 = dt.date(2023, 8, 15), dt.date(2023, 8, 16), dt.date(2023, 8, 17)
    fetched = dt.datetime(2023, 8, 17, 1, 0)  # 2023-08-16 is still open two hours earlier
    body = '{"error":[],"result":{"XBT":[' + candle(d1, 100) + "," + candle(d2, 101) + '],"last":1}}'
    land(spark, [response(1, fetched, body)], RESPONSES, f"{work}/landing")
    land(spark, [response(2, fetched, '{"error":["EService:Unavailable"],"result":{}}')], RESPONSES, f"{work}/landing")

    def run():
        stream = SBR.response_stream(spark, f"{work}/landing", spark.createDataFrame([], RESPONSES).schema, 1)
        SBR.run_bar_stream(stream, store, f"{work}/checkpoint")

    run()
    got = {(r["venue"], r["date"]): r["close"] for r in T.read_table(spark, bars_path, BARS).collect()}
    assert got == {("harbor", d1): 100.0, ("other", d1): 5.0}

    body = '{"error":[],"result":{"XBT":[' + candle(d2, 102) + "," + candle(d3, 103) + "]}}"
    land(spark, [response(3, dt.datetime(2023, 8, 18, 3, 0), body)], RESPONSES, f"{work}/landing")
    run()
    run()
    got = {(r["venue"], r["date"]): r["close"] for r in T.read_table(spark, bars_path, BARS).collect()}
    assert got == {("harbor", d1): 100.0, ("harbor", d2): 102.0, ("harbor", d3): 103.0, ("other", d1): 5.0}
    assert [r["response_id"] for r in spark.read.parquet(store.quarantine).collect()] == [2]


def test_days_closed_by_a_failed_batch_are_emitted_on_its_replay(spark):
    work = T.work_dir(spark, "stream-replay-test")
    store = SBL.BlockStore(f"{work}/store")
    first = dt.datetime(2023, 8, 18, 0)
    heights = range(48)
    land(spark, [header(h, DAY_START + h * 3600, first) for h in heights], HEADERS, f"{work}/headers")
    land(spark, [stat(h, first) for h in heights], STATS, f"{work}/stats")
    land(spark, [reading(h, first) for h in heights], READINGS, f"{work}/readings")
    run_blocks(spark, work, store)
    assert [r["date"] for r in store.read_rollup(spark).collect()] == [DAY]

    # A block of the next retarget period, two days later, closes 2023-08-17
    # without touching its period. Its batch merges and rebuilds, then fails
    # before emitting; the stream later replays it.
    later = dt.datetime(2023, 8, 20, 0)
    far = [header(2100, DAY_START + 75 * 3600, later)]
    batch = SBL.as_landings(spark.createDataFrame(far, HEADERS), SBL.HEADERS).unionByName(
        SBL.as_landings(spark.createDataFrame([stat(2100, later)], STATS), SBL.STATS)
    )
    touched = SBL.merge_landings(spark, store, batch)
    SBL.rebuild_blocks(spark, store, touched)
    land(spark, far, HEADERS, f"{work}/headers")
    land(spark, [stat(2100, later)], STATS, f"{work}/stats")
    run_blocks(spark, work, store)
    dates = sorted(r["date"] for r in store.read_rollup(spark).collect())
    assert dates == [DAY, DAY + dt.timedelta(days=1)]


def test_a_day_that_loses_its_only_block_loses_its_row(spark):
    work = T.work_dir(spark, "stream-move-test")
    store = SBL.BlockStore(f"{work}/store")
    first = dt.datetime(2023, 8, 20)
    # One block on the first day, three on the next, one much later that closes both.
    times = {0: 50_000, 1: 90_000, 2: 91_000, 3: 92_000, 4: 5 * 86_400}
    land(spark, [header(h, DAY_START + t, first) for h, t in times.items()], HEADERS, f"{work}/headers")
    land(spark, [stat(h, first) for h in times], STATS, f"{work}/stats")
    land(spark, [reading(0, first)], READINGS, f"{work}/readings")
    run_blocks(spark, work, store)
    counts = lambda: {(r["date"] - DAY).days: r["blocks_day"] for r in store.read_rollup(spark).collect()}
    assert counts() == {0: 1, 1: 3}

    # The first block's header lands again with a time on the second day.
    again = (99, 1, 0, "cd" * 32, DAY_START + 89_000, 1e12, dt.datetime(2023, 8, 21))
    land(spark, [again], HEADERS, f"{work}/headers")
    run_blocks(spark, work, store)
    assert counts() == {1: 4}


def test_a_day_left_by_a_failed_batch_is_withdrawn_on_its_replay(spark):
    work = T.work_dir(spark, "stream-move-replay-test")
    store = SBL.BlockStore(f"{work}/store")
    store.create(spark)
    write = SBL.block_batch_writer(store, rollup=True)
    landed = dt.datetime(2023, 8, 20)
    feed = lambda rows, schema, name: SBL.as_landings(spark.createDataFrame(rows, schema), name)
    heads = [header(h, DAY_START + t, landed) for h, t in {0: 50_000, 1: 90_000, 2: 5 * 86_400}.items()]
    write(feed(heads, HEADERS, SBL.HEADERS).unionByName(feed([stat(h, landed) for h in range(3)], STATS, SBL.STATS)), 0)
    moved = feed([(99, 1, 0, "cd" * 32, DAY_START + 89_000, 1e12, dt.datetime(2023, 8, 21))], HEADERS, SBL.HEADERS)
    # Batch 1 rebuilds the blocks and fails before it emits; then it runs again.
    SBL.rebuild_blocks(spark, store, SBL.merge_landings(spark, store, moved), 1)
    write(moved, 1)
    assert [(r["date"], r["blocks_day"]) for r in store.read_rollup(spark).collect()] == [(DAY + dt.timedelta(days=1), 2)]


def test_blocks_are_read_by_partition(spark):
    store = SBL.BlockStore(T.work_dir(spark, "stream-plan-test"))
    store.create(spark)
    blank = [F.lit(None).cast(f.dataType).alias(f.name) for f in SBL.BLOCKS.fields]
    rows = spark.range(2, 4).select(*blank, F.col("id").alias("period"))
    rows.write.mode("append").partitionBy("period").parquet(store.blocks)
    plan = store.read_blocks(spark, [3, 4])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [period" in plan


def test_landings_are_written_once_and_the_newest_counts(spark):
    store = SBL.BlockStore(T.work_dir(spark, "stream-landings-test"))
    store.create(spark)
    folders = lambda: sorted(os.listdir(urlparse(store.root).path))
    tables = folders()
    landed = dt.datetime(2023, 8, 20)
    for fee, hours in ((1, 1), (3, 3), (2, 2), (3, 3)):
        rows = [stat(7, landed + dt.timedelta(hours=hours), rid=hours, fee=fee)]
        batch = SBL.as_landings(spark.createDataFrame(rows, STATS), SBL.STATS).unionByName(
            SBL.as_landings(spark.createDataFrame([header(7, DAY_START, landed)], HEADERS), SBL.HEADERS)
        )
        touched = SBL.merge_landings(spark, store, batch)
        # No second copy of the landings lies beside the tables.
        assert folders() == tables
    SBL.rebuild_blocks(spark, store, touched)
    assert [r["totalfee"] for r in store.read_blocks(spark, [0]).collect()] == [3]

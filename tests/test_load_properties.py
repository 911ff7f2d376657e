"""Load properties on a small chain built in the test: a backfill resumed in two
steps equals one full backfill, and the daily load agrees with the backfill."""

import datetime as dt

from daybook.plans import loads as L
from daybook.schemas import ROLLUP
from daybook.sources import tables as T
from tests.test_rollup_cases import chain

NOW = dt.datetime(2021, 3, 15, 12, 0)
START = dt.date(2021, 3, 10)


def blocks(spark):
    return chain(spark, [6, 4, 5, 3, 7], START)


def stored(spark, path):
    return sorted(tuple(r) for r in T.read_table(spark, path, ROLLUP).collect())


def test_resumed_backfill_equals_a_full_one(spark):
    b = blocks(spark)
    full = T.work_dir(spark, "full") + "/day_facts"
    L.backfill_rollup(spark, b, full, NOW, start=START)
    parts = T.work_dir(spark, "parts") + "/day_facts"
    L.backfill_rollup(spark, b, parts, NOW, start=START, end=dt.date(2021, 3, 12))
    L.backfill_rollup(spark, b, parts, NOW, start=START)
    assert stored(spark, parts) == stored(spark, full)
    assert len(stored(spark, full)) == 5
    # A rerun adds nothing.
    L.backfill_rollup(spark, b, parts, NOW, start=START)
    assert stored(spark, parts) == stored(spark, full)


def test_daily_loads_agree_with_the_backfill(spark):
    b = blocks(spark)
    full = T.work_dir(spark, "full") + "/day_facts"
    L.backfill_rollup(spark, b, full, NOW, start=START)
    daily = T.work_dir(spark, "daily") + "/day_facts"
    L.backfill_rollup(spark, b, daily, NOW, start=START, end=START)
    for day in range(1, 5):
        # Replay the scheduled load at 02:00 UTC on each following day.
        L.daily_update_rollup(spark, b, daily, dt.datetime(2021, 3, 11, 2, 0) + dt.timedelta(days=day))
    assert stored(spark, daily) == stored(spark, full)

"""Incremental, idempotent loads of the two stored daily tables.

The rules follow a daily batch job that runs two hours after each UTC day ends:

* a day is loaded only once complete (``last_complete_day``);
* each series resumes after its own newest stored date (its cursor), so gap
  filling only moves forward and earlier holes stay until ``repair_missing_days``;
* a failed or empty day is recorded and skipped while the other days load;
* a rerun adds nothing: new rows are anti-joined against the stored keys, and
  overwrites replace whole rows of the touched year partitions only.

Every rollup load first lists the days it is due to load, per chain, then plans their
rows (``plan_rollups``), then writes them; a dry run stops before the last step. Blocks
come either as a typed block table or as the landed feeds (``BlockFeeds``), of which only
the due days' landings are deduplicated.

Each load returns a ``LoadResult`` with the rows it wrote (or would write, in a
dry run) and their count; the stored table is re-read by callers that need it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.functions.columns import last_complete_day
from daybook.operators.calendar import (
    day_load_status,
    high_water_mark,
    interior_holes,
    pending_days,
    series_label,
)
from daybook.operators.rollup import rollup_days
from daybook.plans.feeds import Blocks, blocks_on, chains, pinned
from daybook.schemas import BAR_KEYS, BARS, CHAIN_KEYS, ROLLUP
from daybook.sources.responses import read_bars_json
from daybook.sources.tables import LoadError, append_new, read_table, upsert, write_table

# Row key of the stored daily rollup and of the bar table.
ROLLUP_KEY = [*CHAIN_KEYS, "date"]
BAR_KEY = [*BAR_KEYS, "date"]
# Default first day of a rollup backfill.
ROLLUP_START = dt.date(2016, 1, 1)


@dataclass
class LoadResult:
    written: int
    rows: DataFrame | None = None
    status: DataFrame | None = None
    error: str | None = None


def _finish(
    spark: SparkSession,
    path: str,
    rows: DataFrame,
    schema: StructType,
    keys: list[str],
    *,
    replace: bool,
    dry_run: bool,
    fail_when_empty: bool,
    due: Callable[[], bool],
) -> LoadResult:
    """Writes ``rows``. Writing none fails only if ``due`` tells that some were due."""
    if dry_run:
        n = rows.count()
        if n == 0 and fail_when_empty and due():
            raise LoadError("the range yields no rows")
        return LoadResult(written=0, rows=rows)
    if replace:
        n = upsert(spark, path, rows, schema, keys)
    else:
        n = append_new(spark, path, rows, schema, keys)
    if n == 0 and fail_when_empty and due():
        raise LoadError("the range yields no rows")
    return LoadResult(written=n, rows=rows)


def backfill_begins(blocks: Blocks, stored: DataFrame, start: dt.date) -> DataFrame:
    """The day each chain's backfill begins: ``start``, or the day after its newest stored date if later."""
    begin = F.greatest(F.lit(start), F.date_add("cursor", 1))
    return chains(blocks).join(high_water_mark(stored, CHAIN_KEYS), "chain_id", "left").select("chain_id", begin.alias("begin"))


def backfill_rollup(
    spark: SparkSession,
    blocks: Blocks,
    path: str,
    now: dt.datetime,
    start: dt.date = ROLLUP_START,
    end: dt.date | None = None,
    resume: bool = True,
    dry_run: bool = False,
    fail_when_empty: bool = True,
) -> LoadResult:
    """Loads rollup history of every chain with blocks into the table at ``path``.

    With ``resume`` each chain begins at the later of ``start`` and its newest
    stored date + 1, and new days are appended; without it every day in
    ``[start, end]`` whose rollup exists replaces its stored row whole. Failed and
    empty days are skipped and stand in the result's ``status`` with all others that
    were due. ``end`` defaults to the last complete day at ``now``. A load with
    ``start > end`` succeeds and writes nothing; otherwise one whose range yields no
    rows fails, unless every chain is already stored up to ``end``.
    """
    end = end or last_complete_day(now)
    if start > end:
        return LoadResult(written=0)
    stored = read_table(spark, path, ROLLUP)
    begins = backfill_begins(blocks, stored if resume else stored.limit(0), start)
    dates = F.when(F.col("begin") <= F.lit(end), F.sequence("begin", F.lit(end)))
    due = begins.select("chain_id", F.explode(dates).alias("date"))
    due = pinned(due, "due-days")
    rolls, status = plan_rollups(blocks, due)
    result = _finish(
        spark,
        path,
        rolls,
        ROLLUP,
        ROLLUP_KEY,
        replace=not resume,
        dry_run=dry_run,
        fail_when_empty=fail_when_empty,
        due=lambda: chains(blocks).isEmpty() or not due.isEmpty(),
    )
    result.status = status
    return result


def backfill_report(
    spark: SparkSession, blocks: Blocks, path: str, now: dt.datetime, start: dt.date = ROLLUP_START, end: dt.date | None = None
) -> DataFrame:
    """Runs the backfill and accounts for it: per chain the day it began, how many days
    were due and written, which were skipped, and the ``outcome``.

    A skipped day had no blocks or a block without statistics; to load it later, name it
    in ``reload_days`` or repair the table's holes. A chain with nothing due is a
    success (``nothing_due``), one whose due days were all skipped has ``failed``.
    """
    end = end or last_complete_day(now)
    begins = backfill_begins(blocks, read_table(spark, path, ROLLUP), start)
    begins = pinned(begins, "begins")
    status = backfill_rollup(spark, blocks, path, now, start, end, fail_when_empty=False).status
    days = begins.select("chain_id", "begin") if status is None else begins.join(status, "chain_id", "left")
    written = F.col("status") == "written" if status is not None else F.lit(False)
    date = F.col("date") if status is not None else F.lit(None).cast("date")
    skipped = F.sort_array(F.collect_list(F.when(~written, date)))
    counted = days.groupBy("chain_id", "begin").agg(
        F.count(date).cast("int").alias("due"), F.count_if(written).cast("int").alias("written"), skipped.alias("skipped")
    )
    outcome = F.when(F.col("due") == 0, "nothing_due").when(F.col("written") > 0, "loaded").otherwise("failed")
    return counted.withColumn("outcome", outcome)


def rollup_day_status(blocks: DataFrame, days: DataFrame) -> DataFrame:
    """Status of the given ``(chain_id, date)`` days: ``written`` when the rollup
    exists, ``failed`` when some block lacks statistics, ``empty`` without blocks."""
    per_day = blocks.groupBy("chain_id", "date").agg(
        F.count(F.lit(1)).alias("_blocks"), F.count_if(~F.col("has_stats")).alias("_missing")
    )
    s = days.join(per_day, ["chain_id", "date"], "left")
    status = (
        F.when(F.col("_blocks").isNull(), "empty")
        .when(F.col("_missing") > 0, "failed")
        .otherwise("written")
    )
    return s.select("chain_id", "date", status.alias("status"))


def plan_rollups(blocks: Blocks, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rollups of the given ``(chain_id, date)`` days that exist, and every day's status."""
    day_blocks, starts = blocks_on(blocks, days)
    return rollup_days(day_blocks, period_starts_from=starts), rollup_day_status(day_blocks, days)


def daily_update_rollup(
    spark: SparkSession,
    blocks: Blocks,
    path: str,
    now: dt.datetime,
    day: dt.date | None = None,
    raise_on_failure: bool = True,
    dry_run: bool = False,
) -> LoadResult:
    """The scheduled rollup load: each chain's pending complete days are appended.

    A chain's pending days run from its newest stored date + 1 to the last complete
    day; a chain with blocks but nothing stored gets only the last complete day.
    An explicit ``day`` loads just that day for every chain with blocks, complete
    or not. The load fails only when days were due and none was written; with
    ``raise_on_failure`` off the failure is returned in ``error`` instead. With
    ``dry_run`` the result holds the rows and statuses of the load, and nothing is
    written.
    """
    stored = read_table(spark, path, ROLLUP)
    if day is not None:
        pending = chains(blocks).select("chain_id", F.lit(day).alias("date"))
    else:
        pending = pending_days(chains(blocks), stored, CHAIN_KEYS, last_complete_day(now))
    # Pin the pending days before writing: re-deriving them afterwards from the
    # updated cursor would give a different list.
    pending = pinned(pending, "pending-days")
    rolls, status = plan_rollups(blocks, pending)
    if dry_run:
        return LoadResult(written=0, rows=rolls, status=status)
    # A named day replaces its stored row; the cursor's days are new.
    write = append_new if day is None else upsert
    n = write(spark, path, rolls, ROLLUP, ROLLUP_KEY)
    result = LoadResult(written=n, rows=rolls, status=status)
    if n == 0 and (due := pending.count()):
        result.error = f"{due} rollup days were due and none was written"
        if raise_on_failure:
            raise LoadError(result.error)
    return result


def reload_days(spark: SparkSession, blocks: Blocks, path: str, days: DataFrame) -> LoadResult:
    """Loads the named ``(chain_id, date)`` days again, each over its stored row.

    For days whose blocks landed late. The whole row is replaced, so a metric without a
    value now becomes NULL. A day without a rollup keeps the row it has, and no other
    row changes. Fails when days were named and none was written.
    """
    days = pinned(days.select("chain_id", "date").distinct(), "named-days")
    rolls, status = plan_rollups(blocks, days)
    n = upsert(spark, path, rolls, ROLLUP, ROLLUP_KEY)
    if n == 0 and (named := days.count()):
        raise LoadError(f"{named} days were named and none was written")
    return LoadResult(written=n, rows=rolls, status=status)


def repair_missing_days(spark: SparkSession, blocks: DataFrame, path: str) -> LoadResult:
    """Fills interior holes of the stored rollup for which a rollup now exists.

    Holes are dates strictly between a chain's first and last stored dates; the
    repaired rows are inserted and returned.
    """
    stored = read_table(spark, path, ROLLUP)
    holes = interior_holes(stored, CHAIN_KEYS).select("chain_id", "date")
    rolls = rollup_days(blocks).join(holes, ["chain_id", "date"], "left_semi")
    # Pin the repaired rows before inserting them; afterwards they are no holes.
    rolls = rolls.checkpoint(eager=True)
    n = append_new(spark, path, rolls, ROLLUP, ROLLUP_KEY)
    return LoadResult(written=n, rows=rolls)


def load_new_bars(
    spark: SparkSession,
    bars: DataFrame,
    path: str,
    now: dt.datetime,
    start: dt.date | None = None,
    end: dt.date | None = None,
    resume: bool = True,
    dry_run: bool = False,
) -> LoadResult:
    """Backfills the bar table from a bar source, clipped to ``[start, end]`` (no
    lower bound by default; ``end`` defaults to the last complete day). With
    ``resume`` only dates after each series' newest stored date are added. Fails
    when no bar falls in the range; a rerun that finds all of them stored succeeds."""
    end = end or last_complete_day(now)
    clipped = bars.where(F.col("date") <= F.lit(end))
    if start is not None:
        clipped = clipped.where(F.col("date") >= F.lit(start))
    in_range = clipped
    if resume:
        cur = high_water_mark(read_table(spark, path, BARS), BAR_KEYS)
        clipped = clipped.join(cur, list(BAR_KEYS), "left").where(
            F.col("cursor").isNull() | (F.col("date") > F.col("cursor"))
        ).drop("cursor")
    return _finish(
        spark,
        path,
        clipped,
        BARS,
        [*BAR_KEYS, "date"],
        replace=not resume,
        dry_run=dry_run,
        fail_when_empty=True,
        due=in_range.isEmpty,
    )


def bar_day_status(pending: DataFrame, bars: DataFrame) -> DataFrame:
    """``written`` for pending bar days with a counted candle, else ``missing``."""
    have = bars.select(*BAR_KEYS, "date").withColumn("_have", F.lit(True))
    s = pending.join(have, [*BAR_KEYS, "date"], "left")
    return s.select(
        *BAR_KEYS, "date", F.when(F.col("_have"), "written").otherwise("missing").alias("status")
    )


def daily_update_bars(
    spark: SparkSession, responses: DataFrame, path: str, now: dt.datetime, dry_run: bool = False
) -> LoadResult:
    """The scheduled bar load: each series' pending complete days from the landed
    API responses are appended; stored rows are never revised.

    A failure here is reported in the result, never raised, so it cannot fail the
    rollup load that runs beside it. Days found pending by then get status ``missing``.
    With ``dry_run`` nothing is written.
    """
    status = None
    try:
        end = last_complete_day(now)
        stored = read_table(spark, path, BARS)
        series = responses.select(*BAR_KEYS).distinct()
        pending = pending_days(series, stored, BAR_KEYS, end).checkpoint(eager=True)
        status = pending.select(*BAR_KEYS, "date", F.lit("missing").alias("status"))
        bars = read_bars_json(responses, complete_only=True).join(
            pending, [*BAR_KEYS, "date"], "left_semi"
        )
        bars = bars.checkpoint(eager=True)
        n = 0 if dry_run else append_new(spark, path, bars, BARS, [*BAR_KEYS, "date"])
        return LoadResult(written=n, rows=bars, status=bar_day_status(pending, bars))
    except Exception as exc:  # a bar source failure must not stop the daily job
        return LoadResult(written=0, status=status, error=f"{type(exc).__name__}: {exc}")


def daily_update_report(
    rollup_status: DataFrame, bar_status: DataFrame | None
) -> DataFrame:
    """One status row per pending rollup and bar day of a daily load."""
    r = rollup_status.select(
        F.lit("rollup").alias("domain"),
        series_label("day_facts", CHAIN_KEYS).alias("series"),
        "date",
        "status",
    )
    if bar_status is None:
        return r
    b = bar_status.select(
        F.lit("bars").alias("domain"),
        series_label("bar_days", BAR_KEYS).alias("series"),
        "date",
        "status",
    )
    return r.unionByName(b)


def daily_update_preview(rollups: LoadResult, bars: LoadResult) -> DataFrame:
    """What two dry runs would write: one row per pending day with its block count or close."""
    r = rollups.status.join(rollups.rows.select("chain_id", "date", "blocks_day"), ["chain_id", "date"], "left").select(
        F.lit("rollup").alias("domain"),
        series_label("day_facts", CHAIN_KEYS).alias("series"),
        "date",
        F.col("blocks_day").isNotNull().alias("would_write"),
        F.col("blocks_day").alias("blocks"),
        F.lit(None).cast("double").alias("close"),
    )
    b = bars.status.join(bars.rows.select(*BAR_KEY, "close"), BAR_KEY, "left").select(
        F.lit("bars").alias("domain"),
        series_label("bar_days", BAR_KEYS).alias("series"),
        "date",
        F.col("close").isNotNull().alias("would_write"),
        F.lit(None).cast("int").alias("blocks"),
        "close",
    )
    return r.unionByName(b)


def rebuild_bars(spark: SparkSession, history: DataFrame, responses: DataFrame, path: str, now: dt.datetime) -> LoadResult:
    """Builds the bar table anew, as after a change of its layout.

    The ``history`` bars up to the last complete day replace the whole table. Then the
    scheduled load adds each series' newer days from the API responses, so an API bar
    never replaces one of the history and never fills a hole before its newest date. If
    the API source fails, the history stays and the result names the error.
    """
    write_table(history.where(F.col("date") <= F.lit(last_complete_day(now))), path, BARS)
    return daily_update_bars(spark, responses, path, now)


def load_status(blocks: DataFrame, end: dt.date) -> DataFrame:
    """Per chain and day up to ``end``: whether its rollup could be loaded."""
    return day_load_status(blocks, end)

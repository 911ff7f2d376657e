"""Streaming block ingest and daily rollup.

The three landed feeds are read as one stream (a union of three file sources
normalised to one schema), so a single checkpoint tracks them. Each micro-batch
is merged in ``foreachBatch``:

1. its landings are added to a landings table;
2. the block rows of every touched retarget period are rebuilt from the newest
   landing of each ``(feed, chain_id, height)`` (greatest ``landed_at``, then
   ``record_id``, across old and new rows, so replays and late or repeated landings
   change nothing) and swapped in with dynamic partition overwrite. A statistics or
   hash record landing before or after its header joins it either way;
3. the days that those blocks lie on, or lay on before, are logged, since a new
   landing of a header can move its block to another day;
4. optionally, the daily rollup of every *complete* day logged by the batch, and
   of every day closed since the last recorded emission, is recomputed from the
   block table and upserted. A day is complete once the newest header time seen
   in the stream is ``lateness`` past its end; late rows for an emitted day
   re-emit it, replacing its row whole, so each day appears once with all its
   blocks. A day that can no longer be rolled up, because a late header has no
   statistics yet or because all its blocks have moved to other days, is stored
   without metrics and left out by ``read_rollup``. The emitted-through day, the
   newest header time seen and the first batch with unfinished days are kept in a
   one-row state table, updated from the touched periods only (no scan of the
   whole history per batch) and recorded only after the upsert, so a batch that
   fails midway and is replayed emits everything it closes.

Tables are partitioned by retarget period (``height div 2016``); a period holds
about two weeks of one chain's blocks, so no partition grows with history. A batch
reads only the periods it touches and those of the days it rolls up: the period
numbers, a few per batch, are given to the reader as a partition filter. The log tells
which periods a day's blocks lie in.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from daybook.functions.columns import SECONDS_PER_DAY, utc_day
from daybook.operators.rollup import RETARGET_PERIOD, rollup_days
from daybook.schemas import BLOCKS, ROLLUP
from daybook.sources.blocks import latest_landing, load_blocks
from daybook.sources.tables import by_partition, read_table, upsert

LANDING = StructType(
    [
        StructField("feed", StringType(), False),
        StructField("record_id", LongType()),
        StructField("chain_id", LongType()),
        StructField("height", LongType()),
        StructField("landed_at", TimestampNTZType()),
        StructField("time", LongType()),
        StructField("difficulty", DoubleType()),
        StructField("totalfee", LongType()),
        StructField("subsidy", LongType()),
        StructField("feerate_percentiles", ArrayType(LongType())),
        StructField("total_weight", LongType()),
        StructField("txs", LongType()),
        StructField("net_hashps", DoubleType()),
    ]
)

HEADERS = "headers"
STATS = "stats"
READINGS = "readings"


def as_landings(df: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed (``headers``, ``stats`` or ``readings``) in the common
    ``LANDING`` layout, absent columns NULL."""
    cols = []
    for f in LANDING.fields:
        if f.name == "feed":
            cols.append(F.lit(feed).alias("feed"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def block_feed_stream(
    spark: SparkSession,
    headers_path: str,
    stats_path: str,
    readings_path: str,
    headers_schema: StructType,
    stats_schema: StructType,
    readings_schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The three landed feeds (folders of Parquet files) as one streaming DataFrame
    with the ``LANDING`` schema."""

    def read(path, schema):
        r = spark.readStream.schema(schema)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    return (
        as_landings(read(headers_path, headers_schema), HEADERS)
        .unionByName(as_landings(read(stats_path, stats_schema), STATS))
        .unionByName(as_landings(read(readings_path, readings_schema), READINGS))
    )


# Stored layouts of the landings and block tables, partitioned by retarget period.
STORED_LANDINGS = StructType([*LANDING.fields, StructField("period", LongType())])
STORED_BLOCKS = StructType([*BLOCKS.fields, StructField("period", LongType())])
# The days that a batch's blocks lie on or lay on before, by batch, and the periods of
# every day's blocks, by month.
CHANGED_DAYS = StructType(
    [StructField("chain_id", LongType()), StructField("date", DateType()), StructField("batch", LongType())]
)
DAY_PERIODS = StructType(
    [
        StructField("chain_id", LongType()),
        StructField("date", DateType()),
        StructField("period", LongType()),
        StructField("month", DateType()),
    ]
)
# Emission state: the newest day whose rollup has been emitted, the newest header time
# seen so far and the first batch that logged a day not emitted yet.
EMITTED = StructType(
    [StructField("through", DateType()), StructField("newest_time", LongType()), StructField("open_from", LongType())]
)


@dataclass
class BlockStore:
    """Folder layout of the streamed block tables."""

    root: str

    def create(self, spark: SparkSession) -> None:
        """Creates the empty landings and block tables unless they exist."""
        for path, schema in ((self.landings, STORED_LANDINGS), (self.blocks, STORED_BLOCKS)):
            spark.createDataFrame([], schema).write.mode("ignore").partitionBy("period").parquet(path)
        spark.createDataFrame([], CHANGED_DAYS).write.mode("ignore").partitionBy("batch").parquet(self.changed_days)
        spark.createDataFrame([], DAY_PERIODS).write.mode("ignore").partitionBy("month").parquet(self.day_periods)
        spark.createDataFrame([], EMITTED).write.mode("ignore").parquet(self.emitted)

    def read_landings(self, spark: SparkSession, periods: list[int]) -> DataFrame:
        """The landings of some retarget periods; no other partition is read."""
        return spark.read.schema(STORED_LANDINGS).parquet(self.landings).where(F.col("period").isin(periods))

    def read_blocks(self, spark: SparkSession, periods: list[int]) -> DataFrame:
        """The blocks of some retarget periods; no other partition is read."""
        return spark.read.schema(STORED_BLOCKS).parquet(self.blocks).where(F.col("period").isin(periods))

    def read_rollup(self, spark: SparkSession) -> DataFrame:
        """The emitted days that have a rollup."""
        return read_table(spark, self.rollup, ROLLUP).where("blocks_day is not null")

    @property
    def landings(self) -> str:
        return f"{self.root}/landings"

    @property
    def blocks(self) -> str:
        return f"{self.root}/blocks"

    @property
    def changed_days(self) -> str:
        return f"{self.root}/changed_days"

    @property
    def day_periods(self) -> str:
        return f"{self.root}/day_periods"

    @property
    def rollup(self) -> str:
        return f"{self.root}/day_facts"

    @property
    def emitted(self) -> str:
        return f"{self.root}/emitted_through"

    def emitted_state(self, spark: SparkSession) -> tuple[dt.date | None, int | None, int | None]:
        """The newest emitted day, the newest header time and the first batch with
        unfinished days, as recorded by the last batch that completed its emission
        (None before the first)."""
        row = spark.read.schema(EMITTED).parquet(self.emitted).agg(
            F.max("through"), F.max("newest_time"), F.max("open_from")
        ).first()
        return row[0], row[1], row[2]

    def record_emitted(
        self, spark: SparkSession, through: dt.date | None, newest_time: int | None, open_from: int | None
    ) -> None:
        state = spark.createDataFrame([(through, newest_time, open_from)], EMITTED)
        state.write.mode("overwrite").parquet(self.emitted)


def _period(height: str) -> F.Column:
    return F.floor(F.col(height) / RETARGET_PERIOD).cast("long")


def periods_of(days: DataFrame) -> list[int]:
    """The distinct retarget periods of some rows: one per 2,016 heights at most, so a short list."""
    return [r["period"] for r in days.select("period").distinct().collect()]


def merge_landings(spark: SparkSession, store: BlockStore, batch: DataFrame) -> DataFrame:
    """Adds a batch of landings to the stored ones; returns the touched ``(chain_id, period)`` keys.

    All landings are kept, and the newest of a block is picked when its row is built, so
    a replay changes nothing. The touched keys are persisted (they are recomputed from the
    micro-batch's own files if an executor is lost); the caller unpersists them.
    """
    fresh = batch.withColumn("period", _period("height"))
    touched = fresh.select("chain_id", "period").distinct().persist()
    old = store.read_landings(spark, periods_of(touched))
    # A dynamic overwrite replaces partitions only once all new files are written, so it
    # may read the partitions that it replaces.
    (
        by_partition(old.unionByName(fresh), "period")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(store.landings)
    )
    return touched


def log_days(spark: SparkSession, store: BlockStore, touched: DataFrame, periods: list[int], batch_id: int) -> None:
    """Logs the days of the touched periods' blocks, both as stored and as landed now.

    This runs before the block table changes, so a batch that fails in between still
    knows the days its blocks have left. A replay adds the same rows again, which
    changes nothing.
    """
    before = store.read_blocks(spark, periods).select("chain_id", "period", "date")
    headers = latest_landing(store.read_landings(spark, periods).where(F.col("feed") == HEADERS), ["time"])
    days = before.unionByName(headers.select("chain_id", _period("height").alias("period"), utc_day("time").alias("date")))
    days = days.where(F.col("date").isNotNull()).join(touched, ["chain_id", "period"], "left_semi").distinct().persist()
    changed = days.select("chain_id", "date", F.lit(batch_id).cast("long").alias("batch")).distinct()
    changed.coalesce(1).write.mode("append").partitionBy("batch").parquet(store.changed_days)
    months = days.withColumn("month", F.trunc("date", "month"))
    by_partition(months, "month").write.mode("append").partitionBy("month").parquet(store.day_periods)
    days.unpersist()


def rebuild_blocks(spark: SparkSession, store: BlockStore, touched: DataFrame, batch_id: int = 0) -> None:
    """Rebuilds the block rows of the touched periods from the landings, replacing
    those periods of the block table (dynamic partition overwrite)."""
    periods = periods_of(touched)
    log_days(spark, store, touched, periods, batch_id)
    landings = store.read_landings(spark, periods)

    def feed(name: str) -> DataFrame:
        return landings.where(F.col("feed") == name)

    rows = load_blocks(feed(HEADERS), feed(STATS), feed(READINGS)).withColumn(
        "period", _period("height")
    )
    (
        by_partition(rows, "period")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("period")
        .parquet(store.blocks)
    )


def complete_through(newest_header_time: int | None, lateness_seconds: int) -> dt.date | None:
    """The newest day complete once a header time ``lateness`` past its end is seen."""
    if newest_header_time is None:
        return None
    last = (newest_header_time - lateness_seconds) // SECONDS_PER_DAY - 1
    return dt.date(1970, 1, 1) + dt.timedelta(days=int(last))


def newest_header_time(spark: SparkSession, store: BlockStore, touched: DataFrame, seen: int | None) -> int | None:
    """The newest header time seen: the one seen before, or a newer one in the
    rebuilt periods. Only the touched periods are read."""
    batch_newest = store.read_blocks(spark, periods_of(touched)).agg(F.max("time")).first()[0]
    known = [t for t in (seen, batch_newest) if t is not None]
    return max(known) if known else None


def emit_complete_days(
    spark: SparkSession,
    store: BlockStore,
    batch_id: int,
    previous_watermark: dt.date | None,
    newest: int | None,
    open_from: int | None,
    lateness_seconds: int,
) -> tuple[dt.date | None, int]:
    """Upserts the rollups of complete days logged by the batch or closed since
    ``previous_watermark``, given the newest header time seen; returns the newest
    complete day and the first batch with days left open."""
    first = min(batch_id, batch_id if open_from is None else open_from)
    through = complete_through(newest, lateness_seconds)
    if through is None:
        return None, first
    logged = spark.read.schema(CHANGED_DAYS).parquet(store.changed_days).where(F.col("batch") >= first)
    left_open = logged.where(F.col("date") > F.lit(through)).agg(F.min("batch")).first()[0]
    due = F.col("batch") == batch_id
    if previous_watermark is None:
        due = F.lit(True)
    elif previous_watermark < through:
        due = due | (F.col("date") > F.lit(previous_watermark))
    days = logged.where(due & (F.col("date") <= F.lit(through))).select("chain_id", "date").distinct().persist()
    low, high = days.agg(F.min("date"), F.max("date")).first()
    if low is not None:
        index = spark.read.schema(DAY_PERIODS).parquet(store.day_periods)
        index = index.where(F.col("month").between(F.lit(low.replace(day=1)), F.lit(high)))
        periods = periods_of(index.join(days, ["chain_id", "date"], "left_semi"))
        # A period's first block lies in the same period as the day's closing block.
        blocks = store.read_blocks(spark, periods).select(*BLOCKS.fieldNames())
        rolls = rollup_days(blocks.join(days, ["chain_id", "date"], "left_semi"), period_starts_from=blocks)
        # A day without a rollup replaces the row it may have had.
        upsert(spark, store.rollup, days.join(rolls, ["chain_id", "date"], "left"), ROLLUP, ["chain_id", "date"])
    days.unpersist()
    return through, batch_id + 1 if left_open is None else left_open


def block_batch_writer(store: BlockStore, rollup: bool = False, lateness_hours: int = 2):
    """The ``foreachBatch`` function of the block stream."""
    lateness = lateness_hours * 3600

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        touched = merge_landings(spark, store, batch)
        rebuild_blocks(spark, store, touched, batch_id)
        if rollup:
            # The emitted watermark is recorded only after the upsert, so a batch
            # that fails midway re-emits every day it would have closed.
            previous, seen, open_from = store.emitted_state(spark)
            newest = newest_header_time(spark, store, touched, seen)
            through, open_from = emit_complete_days(spark, store, batch_id, previous, newest, open_from, lateness)
            if previous is not None and (through is None or through < previous):
                through = previous
            store.record_emitted(spark, through, newest, open_from)
        touched.unpersist()

    return write


def run_block_stream(
    feeds: DataFrame,
    store: BlockStore,
    checkpoint: str,
    rollup: bool = False,
    lateness_hours: int = 2,
) -> None:
    """Processes every landed file available now, then stops. Rerunning with the
    same checkpoint resumes after the files already processed."""
    store.create(feeds.sparkSession)
    query = (
        feeds.writeStream.foreachBatch(block_batch_writer(store, rollup, lateness_hours))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

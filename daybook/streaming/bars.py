"""Streaming bar upsert from landed API responses.

Responses land as files and are read as a stream in arrival order. In each
micro-batch, responses with a non-empty error list go to a quarantine table;
the others give candles, of which only those of days already complete at fetch
time count. Per ``(venue, pair, date)`` the newest response wins (latest
``fetched_at``, then greater ``response_id``, then later array position), and
its bar replaces the stored row whole. Replaying a batch rewrites the same rows.

By default responses must arrive in fetch order, so that a later batch always holds
newer responses than an earlier one. A store that keeps each bar's origin
(``any_order``) needs no order: a bar is only replaced by one of the same or a newer
response, so late or repeated responses leave the same table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daybook.schemas import BAR_KEYS, BARS, BARS_WITH_ORIGIN
from daybook.sources.responses import (
    complete_candles,
    newest_response_bars,
    rejected_responses,
    response_candles,
)
from daybook.sources.tables import read_table, upsert


@dataclass
class BarStore:
    root: str
    bars_path: str
    any_order: bool = False

    @property
    def quarantine(self) -> str:
        return f"{self.root}/rejected_responses"


def merge_by_origin(spark: SparkSession, path: str, bars: DataFrame) -> None:
    """Upserts bars with their origin, except where the stored bar is of a newer response.

    A stored bar without an origin is older than any response.
    """
    keys = [*BAR_KEYS, "date"]
    years = [r[0] for r in bars.select(F.year("date")).distinct().collect()]  # bounded by the calendar
    held = read_table(spark, path, BARS_WITH_ORIGIN, years).where("fetched_at is not null")
    held = held.select(*keys, F.struct("fetched_at", "response_id").alias("_held"))
    newer = bars.join(held, keys, "left").where(
        F.col("_held").isNull() | (F.struct("fetched_at", "response_id") >= F.col("_held"))
    )
    upsert(spark, path, newer.drop("_held"), BARS_WITH_ORIGIN, keys)


def response_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def bar_batch_writer(store: BarStore, buffer_hours: int = 2):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch.isEmpty():
            return
        batch = batch.persist()
        rejected = rejected_responses(batch).withColumn("batch_id", F.lit(batch_id))
        # Overwrite this batch's own quarantine partition, so a replay does not
        # duplicate it.
        (
            rejected.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(store.quarantine)
        )
        candles = complete_candles(response_candles(batch), buffer_hours)
        if store.any_order:
            merge_by_origin(spark, store.bars_path, newest_response_bars(candles, with_origin=True))
        else:
            upsert(spark, store.bars_path, newest_response_bars(candles), BARS, [*BAR_KEYS, "date"])
        batch.unpersist()

    return write


def run_bar_stream(responses: DataFrame, store: BarStore, checkpoint: str) -> None:
    """Processes every response file available now, then stops; a rerun with the
    same checkpoint resumes after the files already processed."""
    query = (
        responses.writeStream.foreachBatch(bar_batch_writer(store))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

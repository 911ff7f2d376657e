"""Stored daily tables as Parquet, with idempotent whole-row upserts.

Tables are partitioned by ``year`` of ``date``: few enough partitions to avoid tiny
files, fine enough that a load rewrites only the years it touches. Plain Parquet
has no ``MERGE``, so an upsert reads the touched partitions, replaces the matching
rows with an anti-join plus union, stages the result, and swaps it in with
dynamic partition overwrite. Untouched partitions are never rewritten.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from daybook.schemas import CURRENT_VERSION, SCHEMA_VERSION, column_names

PARTITION = "year"


class LoadError(RuntimeError):
    """A load that must report failure (nothing to write, a failed write, ...)."""


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for tables and checkpoints of one run.

    It lies under the shared folder the session names in ``spark.checkpoint.dir``
    (or the one set with ``SparkContext.setCheckpointDir``). Only a local session
    with neither gets a private temporary folder, so a cluster never writes to a
    machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise LoadError("set spark.checkpoint.dir to a shared folder for table work")
        import tempfile

        root = tempfile.mkdtemp(prefix="daybook-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return f"{root.rstrip('/')}/daybook/{name}-{uuid.uuid4().hex}"


def create_table(
    spark: SparkSession, path: str, schema: StructType, partition: str | None = PARTITION
) -> None:
    """Creates an empty table at ``path`` unless one is stored there already (save
    mode ``ignore``), so later reads and merges find it."""
    empty = spark.createDataFrame([], schema)
    if partition == PARTITION:
        empty = _with_partition(empty)
    writer = empty.write.mode("ignore")
    if partition is not None:
        writer = writer.partitionBy(partition)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType, years: list[int] | None = None) -> DataFrame:
    """The stored table at ``path`` with exactly ``schema``'s columns; an empty typed
    DataFrame when nothing is stored there yet. The schema is given to the reader,
    so an empty table needs no files to infer it from. With ``years`` only those
    partitions are read."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if years is not None and PARTITION in df.columns:
        df = df.where(F.col(PARTITION).isin(years))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def _with_partition(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION, F.year("date"))


def by_partition(df: DataFrame, column: str = PARTITION) -> DataFrame:
    """Groups rows by their table partition before a partitioned write, so each
    partition gets few files. With adaptive execution a large partition is still
    split over several tasks and small ones are packed together."""
    return df.hint("rebalance", column)


def write_table(df: DataFrame, path: str, schema: StructType, mode: str = "overwrite") -> None:
    """Writes a whole table (or appends) partitioned by year."""
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    by_partition(_with_partition(out)).write.mode(mode).partitionBy(PARTITION).parquet(path)


def ensure_version(spark: SparkSession, root: str, now: dt.datetime | None = None) -> None:
    """Records the current layout version under ``root/schema_version`` when no
    version, or a lower one, is stored."""
    path = f"{root.rstrip('/')}/schema_version"
    create_table(spark, path, SCHEMA_VERSION, partition=None)
    stored = read_table(spark, path, SCHEMA_VERSION).agg(F.max("version")).first()[0]
    if stored is None or stored < CURRENT_VERSION:
        at = (now or dt.datetime.now(dt.timezone.utc)).replace(tzinfo=None)
        spark.createDataFrame([(CURRENT_VERSION, at)], SCHEMA_VERSION).write.mode(
            "append"
        ).parquet(path)


def last_wins(batch: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Of several batch items for one key, keeps the one greatest in ``order``."""
    value_cols = [c for c in batch.columns if c not in keys and c not in order]
    w = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("w")
    return batch.groupBy(*keys).agg(w).select(*keys, "w.*")


def upsert(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    schema: StructType,
    keys: list[str],
    order: list[str] | None = None,
    staging_root: str | None = None,
) -> int:
    """Merges ``batch`` into the table at ``path``, replacing whole rows by ``keys``.

    Of duplicate keys in the batch the one greatest in ``order`` wins (the batch
    must carry those columns). Only the year partitions the batch touches are
    rewritten. Returns the number of batch items (before deduplication). Rerunning
    with the same batch leaves the table unchanged.
    """
    create_table(spark, path, schema)
    stage = f"{(staging_root or path).rstrip('/')}-staging-{uuid.uuid4().hex}"
    # Stage the raw batch once, counting its items as it is written; it is read
    # back with its known schema (an empty batch leaves no files to infer one from).
    obs = Observation("upsert")
    batch.observe(obs, F.count(F.lit(1)).alias("items")).write.mode("overwrite").parquet(stage + "/batch")
    n_items = int(obs.get.get("items", 0))
    items = spark.read.schema(batch.schema).parquet(stage + "/batch")
    names = column_names(schema)
    deduped = last_wins(items, keys, order) if order else items.dropDuplicates(keys)
    # The deduplicated rows are used three times; if a cached block is lost they
    # are recomputed from the staged batch.
    new = _with_partition(deduped.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])).persist()
    # Distinct years: bounded by the calendar, whatever the batch size.
    years = [r[PARTITION] for r in new.select(PARTITION).distinct().collect()]
    old = _with_partition(read_table(spark, path, schema, years))
    merged = old.join(new.select(*keys), keys, "left_anti").unionByName(new.select(*names, PARTITION))
    by_partition(merged).write.mode("overwrite").partitionBy(PARTITION).parquet(stage + "/merged")
    new.unpersist()
    (
        spark.read.schema(merged.schema)
        .parquet(stage + "/merged")
        .select(*names, PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(path)
    )
    return n_items


def append_new(
    spark: SparkSession, path: str, rows: DataFrame, schema: StructType, keys: list[str]
) -> int:
    """Adds rows whose key is not stored yet; stored rows are never revised.

    A rerun adds nothing. Returns the number of rows added.
    """
    stored = read_table(spark, path, schema).select(*keys)
    fresh = rows.join(stored, keys, "left_anti")
    obs = Observation("append")
    # The count is observed on top of the plan, after the rebalance, so it is
    # taken from the rows actually written.
    out = by_partition(
        _with_partition(fresh.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    ).observe(obs, F.count(F.lit(1)).alias("rows"))
    out.write.mode("append").partitionBy(PARTITION).parquet(path)
    return int(obs.get.get("rows", 0))

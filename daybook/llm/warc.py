"""Write pages as WARC archives and read archives back, checking the chain of records.

An archive is text to Spark's writer: each record ends with two line ends, so these
are the separator between rows. Reading splits files wherever a record seems to begin.
The opening line of a record can also stand inside a payload, so every piece names the
place where its record ends by its own length field, and only pieces on the chain of
records from the start of the file count. The chain is followed by pointer jumping:
each step doubles the number of records jumped over. What lies between two records of
the chain is part of the first one's payload.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.staging import stage
from daybook.sources.tables import work_dir

LINE = "\r\n"
CLOSE = LINE * 2
MAGIC = f"WARC/1.0{LINE}"
BETWEEN = CLOSE + MAGIC
LEAST_BYTES = 100  # equal payloads of at least this size are stored once
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_DATE = "2000-01-01T00:00:00Z"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(LINE)), F.lit(""))


def write(pages: DataFrame, date: str = _DATE, records_per_file: int = 20_000) -> str:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns the folder.

    Of equal payloads of at least ``LEAST_BYTES`` the smallest ``page_id`` is a
    response and the others revisit it. Null payloads are empty, null urls are left
    out. Rows with a null ``page_id`` are responses. Rows that repeat a ``page_id`` have
    a record each; those that repeat the smallest one of equal payloads are all responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    own = own.withColumn("digest", F.sha2("payload", 256))
    large = own.where(F.octet_length("payload") >= LEAST_BYTES).select("page_id", "digest")
    groups = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(groups, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    revisits = stage(revisits, "revisits")

    known = own.join(revisits, ["page_id", "digest"], "left")
    revisit = F.col("refers_to").isNotNull()
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    url = F.regexp_replace("url", r"[^\x21-\x7E]", "%20")
    record = F.concat(
        F.lit(MAGIC),
        _line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", url),
        _line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
        _line("WARC-Profile", F.when(revisit, F.lit(PROFILE))),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("X-Payload-Length", F.octet_length("payload")),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.octet_length(body)),
        F.lit(LINE),
        body,
    )
    path = f"{work_dir(pages.sparkSession, 'warc')}/archive"
    known.select(record.alias("value")).write.option("lineSep", CLOSE).option("maxRecordsPerFile", records_per_file).text(path)
    return path


def _follow(key: tuple, pieces: pa.Table) -> pa.Table:
    """Mark the pieces of one file that begin a record, and name for each piece the record it is part of."""
    start = pieces.column("start").to_numpy()
    order = np.argsort(start)
    start, end = start[order], pieces.column("end").to_numpy()[order]
    n = len(start)
    following = np.searchsorted(start, end)  # n: the end of the file, or no record there
    following = np.append(np.where((following < n) & (start[np.minimum(following, n - 1)] == end), following, n), n)
    reached = np.zeros(n + 1, dtype=bool)
    reached[0] = True
    while not reached[following[np.flatnonzero(reached)]].all():
        reached[following[np.flatnonzero(reached)]] = True
        following = following[following]
    owner = np.maximum.accumulate(np.where(reached[:n], np.arange(n), 0))
    return pa.table({"file": pieces.column("file").take(pa.array(order)), "start": start, "is_record": reached[:n], "record": start[owner]})


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """Text between possible record starts, with the file, its split and the order in it."""
    rows = spark.read.option("lineSep", BETWEEN).text(path)
    return rows.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").cast("binary").alias("data"),
    )


def _placed(pieces: DataFrame) -> DataFrame:
    """Add ``start``, the byte of the file where each piece begins. Needs ``size``, the bytes of a piece."""
    far = F.col("size") + len(BETWEEN)
    splits = pieces.groupBy("file", "split").agg(F.sum(far).alias("all"))
    before = splits.select("file", "split", F.expr("sum(all) over (partition by file order by split) - all").alias("before"))
    inner = pieces.withColumn("inner", F.expr(f"sum(size + {len(BETWEEN)}) over (partition by file, split order by place) - size - {len(BETWEEN)}"))
    return inner.join(before, ["file", "split"]).withColumn("start", F.col("before") + F.col("inner")).drop("before", "inner")


def read(spark: SparkSession, path: str) -> DataFrame:
    """Records of all archives in a folder: ``page_id``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to``.

    Bytes and digest of a response are measured on the payload read; those of a
    revisit, which has none, are the ones it states.
    """
    head = F.substring_index(F.col("data").cast("string"), CLOSE, 1)
    field = lambda name: F.regexp_extract("head", rf"(?:^|\n){name}: ([^\r]*)", 1)
    number = lambda name: field(name).try_cast("long")
    pieces = _pieces(spark, path).withColumn("head", head).withColumn("head_size", F.octet_length("head") + len(CLOSE))
    found = pieces.withColumn("length", number("Content-Length")).select(
        "file",
        "split",
        "place",
        F.octet_length("data").alias("size"),
        "head_size",
        "length",
        F.expr("sha2(substring(data, head_size + 1, cast(length as int)), 256)").alias("digest"),
        field("WARC-Type").alias("record_type"),
        F.regexp_extract("head", r"WARC-Record-ID: <urn:page:(-?\d*)>", 1).try_cast("long").alias("page_id"),
        F.regexp_extract("head", r"WARC-Refers-To: <urn:page:(-?\d+)>", 1).try_cast("long").alias("refers_to"),
        number("X-Payload-Length").alias("stated_bytes"),
        F.regexp_extract("head", r"WARC-Payload-Digest: sha256:([0-9a-f]{64})", 1).alias("stated_digest"),
    )
    found = stage(_placed(stage(found, "pieces")), "placed")
    end = F.col("start") + F.col("head_size") + F.coalesce("length", F.lit(0)) + len(BETWEEN)
    chain = found.select("file", "start", end.alias("end")).groupBy("file").applyInArrow(
        _follow, "file string, start long, is_record boolean, record long"
    )
    marked = stage(found.join(chain, ["file", "start"]), "chained")

    # Payloads that hold the start of a record were cut there; these few are joined again.
    cut = marked.where(~F.col("is_record")).select("file", "record").distinct()
    digest = F.col("digest")
    records = marked.where("is_record")
    if not cut.isEmpty():
        wanted = marked.join(cut, ["file", "record"], "left_semi").select("file", "start", "record")
        again = _pieces(spark, path).join(cut.select("file").distinct(), "file", "left_semi").withColumn("size", F.octet_length("data"))
        parts = _placed(again).join(wanted, ["file", "start"])
        text = F.array_sort(F.collect_list(F.struct("start", F.col("data").cast("string").alias("text"))))
        whole = parts.groupBy("file", "record").agg(F.array_join(F.transform(text, lambda p: p["text"]), BETWEEN).alias("text"))
        whole = whole.select("file", F.col("record").alias("start"), F.col("text").cast("binary").alias("whole"))
        records = records.join(whole, ["file", "start"], "left")
        digest = F.when(F.col("whole").isNull(), digest).otherwise(
            F.expr("sha2(substring(whole, head_size + 1, cast(length as int)), 256)")
        )
    revisit = F.col("record_type") == "revisit"
    return records.select(
        "page_id",
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("length")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(digest).alias("payload_digest"),
        "record_type",
        "refers_to",
    )

"""Landed JSON API responses, one row per fetch.

A body is ``{"error": [...], "result": {PAIRCODE: [candles], "last": ts}}``. Each
candle is ``[ts, open, high, low, close, vwap, volume, count]`` with numbers and
strings mixed. The pair code is whatever key of ``result`` comes first other than
``last``. The candle array is parsed as variants, which keep apart an array and a string
that looks like one, then each candle by itself, so a bad one never spoils its response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import finite_number, utc_day, utc_day_of_timestamp

ENVELOPE = "struct<error:array<string>,result:map<string,string>>"

# Field positions of a JSON candle.
JSON_TS, JSON_CLOSE, JSON_VOLUME, JSON_COUNT = 0, 4, 6, 7


def _envelope(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_env", F.from_json("body", ENVELOPE))


def _has_error():
    return F.coalesce(F.size(F.col("_env.error")) > 0, F.lit(False))


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses whose error list is non-empty; they give no bars."""
    return (
        _envelope(responses)
        .where(_has_error())
        .select("response_id", "venue", "pair", "fetched_at", F.col("_env.error").alias("errors"))
    )


def response_candles(responses: DataFrame) -> DataFrame:
    """Every usable candle of every error-free response, with its provenance.

    Columns: ``venue, pair, response_id, fetched_at, pos, ts, date, close, volume,
    trades``. Non-array elements and candles whose ts or close is not a finite
    number are skipped; a bad volume or count becomes NULL.
    """
    env = _envelope(responses).where(~_has_error())
    entries = F.filter(F.map_entries("_env.result"), lambda e: e["key"] != F.lit("last"))
    candles = env.select(
        "venue",
        "pair",
        "response_id",
        "fetched_at",
        F.from_json(F.get(entries, 0)["value"], "array<variant>").alias("_candles"),
    )
    exploded = candles.select(
        "venue",
        "pair",
        "response_id",
        "fetched_at",
        F.posexplode("_candles").alias("pos", "_raw"),
    ).withColumn("_c", F.try_variant_get("_raw", "$", "array<string>"))
    ts = finite_number(F.get("_c", JSON_TS)).try_cast("long")
    typed = exploded.where(F.col("_c").isNotNull()).select(
        "venue",
        "pair",
        "response_id",
        "fetched_at",
        "pos",
        ts.alias("ts"),
        finite_number(F.get("_c", JSON_CLOSE)).alias("close"),
        finite_number(F.get("_c", JSON_VOLUME)).alias("volume"),
        finite_number(F.get("_c", JSON_COUNT)).try_cast("long").alias("trades"),
    )
    dated = typed.withColumn("date", utc_day("ts"))
    return dated.where(F.col("date").isNotNull() & F.col("close").isNotNull())


def complete_candles(candles: DataFrame, buffer_hours: int = 2) -> DataFrame:
    """Keeps candles of days already complete when their response was fetched:
    ``date <= date(fetched_at - buffer) - 1``. The newest candle of a response is
    the day still open at fetch time."""
    cutoff = F.date_sub(
        utc_day_of_timestamp(F.col("fetched_at") - F.expr(f"INTERVAL {int(buffer_hours)} HOURS")), 1
    )
    return candles.where(F.col("date") <= cutoff)


def newest_response_bars(candles: DataFrame, with_origin: bool = False) -> DataFrame:
    """One bar per ``(venue, pair, date)``: the candle of the latest ``fetched_at``,
    then the greater ``response_id``, then the later array position. ``with_origin``
    adds that response's ``fetched_at`` and ``response_id``."""
    order = ["fetched_at", "response_id"]
    values = ["close", "volume", "trades", *(order if with_origin else [])]
    winner = F.max_by(F.struct(*values), F.struct(*order, "pos")).alias("w")
    return candles.groupBy("venue", "pair", "date").agg(winner).select("venue", "pair", "date", *[f"w.{v}" for v in values])


def read_bars_json(responses: DataFrame, complete_only: bool = False) -> DataFrame:
    """Daily bars from landed API responses, newest response winning per date.

    With ``complete_only`` a candle counts only if its day was complete when its
    response was fetched; otherwise unfinished days are kept.
    """
    candles = response_candles(responses)
    if complete_only:
        candles = complete_candles(candles)
    return newest_response_bars(candles)

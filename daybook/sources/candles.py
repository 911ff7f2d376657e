"""CSV candle dumps, landed one row per text line.

A line holds ``ts,open,high,low,close,volume,trades`` with no quoting. Parsing is
lenient row by row: a line with fewer than five fields, a timestamp that is not a
finite number, or a close that is not a finite number gives no bar (header, blank
and junk lines included); a bad volume or count becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import finite_number, utc_day

# Field positions of a CSV candle.
CSV_TS, CSV_CLOSE, CSV_VOLUME, CSV_TRADES = 0, 4, 5, 6
MIN_FIELDS = 5


# White space stripped from both ends of a line: space, tab, line feed, carriage
# return, vertical tab and form feed.
LINE_SPACE = " \t\n\r\x0b\x0c"
# A landed file, and the seconds between hourly candles.
FILE = ["venue", "pair", "file_name"]
HOUR = 3600


def _fields(line: str = "line"):
    # A character trim, not a regular expression: the optimizer may evaluate this
    # expression once per field when it moves the reject filter below it.
    stripped = F.trim(F.col(line), F.lit(LINE_SPACE))
    return F.split(stripped, ",", -1)


def split_candle_lines(lines: DataFrame) -> DataFrame:
    """Adds ``n_fields``, ``ts_num``, ``close``, ``volume``, ``trades`` and ``reason``
    (NULL for an accepted line; else ``short``, ``bad_ts`` or ``bad_close``)."""
    fields = _fields()
    parsed = lines.withColumn("_f", fields).select(
        "*",
        F.size("_f").alias("n_fields"),
        finite_number(F.get("_f", CSV_TS)).alias("ts_num"),
        finite_number(F.get("_f", CSV_CLOSE)).alias("close"),
        finite_number(F.get("_f", CSV_VOLUME)).alias("volume"),
        finite_number(F.get("_f", CSV_TRADES)).try_cast("long").alias("trades"),
    )
    reason = (
        F.when(F.col("n_fields") < MIN_FIELDS, "short")
        .when(F.col("ts_num").isNull() | utc_day(F.col("ts_num").try_cast("long")).isNull(), "bad_ts")
        .when(F.col("close").isNull(), "bad_close")
    )
    return parsed.withColumn("reason", reason).drop("_f")


def parse_candle_lines(lines: DataFrame) -> DataFrame:
    """One typed candle per accepted line: ``line_id, venue, pair, ts, date, close,
    volume, trades``. ``ts`` is truncated to whole seconds, ``date`` is its UTC day."""
    p = split_candle_lines(lines).where(F.col("reason").isNull())
    ts = F.col("ts_num").try_cast("long")
    return p.select(
        "line_id",
        "venue",
        "pair",
        ts.alias("ts"),
        utc_day(ts).alias("date"),
        "close",
        "volume",
        "trades",
    )


def candle_line_rejects(lines: DataFrame) -> DataFrame:
    """The lines that give no bar, with the reason and the line as landed."""
    return (
        split_candle_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("line_id", "file_name", "line_no", "reason", F.col("line").alias("raw"))
    )


def read_bars_csv(lines: DataFrame) -> DataFrame:
    """One daily bar per ``(venue, pair, date)``: the last accepted line wins, lines
    ordered by ``(landed_at, file_name, line_no)``. Sub-daily candles are not summed.

    The winner is a ``max_by`` aggregate, so it combines map-side before the shuffle
    and a series holding a large share of lines still spreads over its dates.
    """
    p = split_candle_lines(lines).where(F.col("reason").isNull())
    ts = F.col("ts_num").try_cast("long")
    winner = F.max_by(
        F.struct("close", "volume", "trades"),
        F.struct("landed_at", "file_name", "line_no"),
    ).alias("w")
    return (
        p.withColumn("date", utc_day(ts))
        .groupBy("venue", "pair", "date")
        .agg(winner)
        .select("venue", "pair", "date", "w.close", "w.volume", "w.trades")
    )


def _hourly_files(candles: DataFrame) -> DataFrame:
    """The files whose closest two candle times lie an hour apart.

    Times are compared within and between neighbouring clock hours only, so no task
    has to put a whole file in order.
    """
    hour = F.floor(F.col("ts") / HOUR)
    own = F.struct(hour.alias("hour"), F.col("ts").alias("own"), F.lit(None).cast("long").alias("before"))
    following = F.struct((hour + 1).alias("hour"), F.lit(None).cast("long").alias("own"), F.col("ts").alias("before"))
    met = (
        candles.select(*FILE, F.inline(F.array(own, following)))
        # Dealt out before they are grouped: hardly any rows share an hour of a file, so a
        # task that grouped what it reads would only hold all of it.
        .repartition(*FILE, "hour")
        .groupBy(*FILE, "hour")
        .agg(F.min("own").alias("lo"), F.max("own").alias("hi"), F.max("before").alias("before"))
    )
    within = F.when(F.col("hi") > F.col("lo"), F.col("hi") - F.col("lo"))
    closest = F.least(within, F.col("lo") - F.col("before"))  # NULLs are skipped
    return met.groupBy(*FILE).agg(F.min(closest).alias("closest")).where(F.col("closest") == HOUR).drop("closest")


def hourly_to_daily(lines: DataFrame) -> DataFrame:
    """Daily bars with the whole day's volume and trades, from the files of hourly candles.

    Of a candle that landed more than once the last accepted line counts, in the order
    of :func:`read_bars_csv`; files that overlap are never added up. ``close`` is that of
    the day's last candle. ``hours`` counts its candles and ``volume_hours`` those with a
    volume, so that incomplete days show. Sums are NULL when no candle has a value.
    """
    accepted = split_candle_lines(lines).where(F.col("reason").isNull())
    candles = accepted.withColumn("ts", F.col("ts_num").try_cast("long"))
    c, h = candles.alias("c"), _hourly_files(candles).alias("h")
    same_file = [F.col(f"c.{k}").eqNullSafe(F.col(f"h.{k}")) for k in FILE]
    winner = F.max_by(F.struct("close", "volume", "trades"), F.struct("landed_at", "file_name", "line_no"))
    # One shuffle by day serves both groupings, and no task sorts a whole piece of the input.
    return (
        c.join(h, same_file, "left_semi")
        .select("venue", "pair", utc_day("ts").alias("date"), "ts", "close", "volume", "trades", "landed_at", "file_name", "line_no")
        .repartition("venue", "pair", "date")
        .groupBy("venue", "pair", "date", "ts")
        .agg(winner.alias("w"))
        .groupBy("venue", "pair", "date")
        .agg(
            F.max_by("w.close", "ts").alias("close"),
            F.sum("w.volume").alias("volume"),
            F.sum("w.trades").alias("trades"),
            F.count("*").cast("int").alias("hours"),
            F.count("w.volume").cast("int").alias("volume_hours"),
        )
    )

"""Signals over daily series: changes, averages, ranks, drawdowns and streaks.

Two forms exist for most signals:

* **anchored** (``percentile_rank``, ``drawdown_from_high``, ...): one row per
  series, evaluated at its anchor, the newest stored date. These are written over
  an *anchored frame*: the series' rows plus an ``anchor`` date column and any
  number of group columns, so the same code evaluates at labelled cut-offs (see
  ``daybook.plans.backtest``). A window partitioned by the group computes what
  the aggregate needs first (anchor, current value, threshold) and a ``groupBy``
  on the same columns follows, so each signal costs one shuffle.
* **every-date** (``rank_history``, ...): one row per stored date, as the signal
  stood at that date, from range frames over ``unix_date(date)``. Adding later
  rows never changes an earlier row's values.

Daily tables hold at most one row per series and date, so per-series work is
bounded by the calendar, not by data volume. Duplicate copies of a row are
dropped first (``series_rows``), co-partitioned with the windows that follow.

Windows are half-open: ``days`` back from the anchor means ``anchor - days <
date <= anchor``. Ranks compare exactly and count the current row in ``n``, so
the highest of 100 distinct values ranks 99.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import iso_weekday, pct_change

MIN_ROWS = 30
RANK_DAYS = 730
DRAWDOWN_DAYS = 90
BLOCKS_PER_DAY = 144
TIE_DIGITS = 9


def _c(v: str | Column) -> Column:
    return F.col(v) if isinstance(v, str) else v


def series_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``(*keys, date)``, dropping repeated copies.

    The rows are hash-partitioned by the series keys first, which also satisfies
    the windows and aggregates by series that follow, so no further shuffle is
    needed.
    """
    keys = list(keys)
    if keys:
        df = df.repartition(*keys)
    return df.dropDuplicates([*keys, "date"])


def _ordered(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy(F.unix_date("date"))


def _by(group: Sequence[str]):
    return Window.partitionBy(*group)


def with_newest_anchor(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds ``anchor``: the series' newest stored date, whatever its metrics."""
    return series_rows(df, keys).withColumn("anchor", F.max("date").over(_by(keys)))


def _in_window(days: int) -> Column:
    return (F.col("date") > F.date_sub("anchor", days)) & (F.col("date") <= F.col("anchor"))


# ---------------------------------------------------------------- anchored frames


def rank_on_frame(
    frame: DataFrame,
    group: Sequence[str],
    value: str | Column,
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Percentile rank of the current value within ``days`` of each group's anchor.

    Returns ``*group, anchor, current, n, rank``. ``current`` is the value at the
    newest window row with a value; ``rank = 100 * count(v < current) / n``, NULL
    when ``n < min_rows``. An empty window gives ``current`` NULL and ``n`` 0.
    """
    v = _c(value)
    inw = _in_window(days) & v.isNotNull()
    f = frame.withColumn("_v", v).withColumn("_in", inw)
    f = f.withColumn("_cur", F.max_by("_v", F.when(F.col("_in"), F.col("date"))).over(_by(group)))
    n = F.count_if("_in")
    below = F.count_if(F.col("_in") & (F.col("_v") < F.col("_cur")))
    out = f.groupBy(*group).agg(
        F.max("anchor").alias("anchor"),
        F.first("_cur", ignorenulls=True).alias("current"),
        n.cast("int").alias("n"),
        below.alias("_below"),
    )
    return out.withColumn(
        "rank", F.when(F.col("n") >= min_rows, F.col("_below") * 100.0 / F.col("n"))
    ).drop("_below")


def drawdown_on_frame(
    frame: DataFrame,
    group: Sequence[str],
    value: str | Column,
    days: int = DRAWDOWN_DAYS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """How far the current value lies below the window's peak, in percent.

    Returns ``*group, anchor, n, peak, drawdown_pct``; NULL when ``n < min_rows`` or
    the peak is 0. A single aggregate, no window.
    """
    v = _c(value)
    inw = _in_window(days) & v.isNotNull()
    out = frame.groupBy(*group).agg(
        F.max("anchor").alias("anchor"),
        F.count_if(inw).cast("int").alias("n"),
        F.max(F.when(inw, v)).alias("peak"),
        F.max_by(v, F.when(inw, F.col("date"))).alias("_cur"),
    )
    dd = F.when(F.col("n") >= min_rows, pct_change(F.col("_cur"), F.col("peak")))
    return out.withColumn("drawdown_pct", dd).drop("_cur")


def quantile_on_frame(
    frame: DataFrame,
    group: Sequence[str],
    value: str | Column,
    days: int = RANK_DAYS,
    p: float = 0.1,
) -> DataFrame:
    """Linearly interpolated quantile ``p`` of the window's values (``*group, anchor,
    n, quantile``); NULL when the window is empty."""
    v = _c(value)
    inw = _in_window(days) & v.isNotNull()
    return frame.groupBy(*group).agg(
        F.max("anchor").alias("anchor"),
        F.count_if(inw).cast("int").alias("n"),
        F.percentile(F.when(inw, v), F.lit(p)).alias("quantile"),
    )


def streak_below_quantile_on_frame(
    frame: DataFrame,
    group: Sequence[str],
    value: str | Column,
    days: int = RANK_DAYS,
    p: float = 0.1,
) -> DataFrame:
    """The newest run of rows strictly below the anchor's own window quantile.

    The threshold is computed once, at the anchor, and applied to every earlier
    row. Rows are counted in date order, NULL rows included: a NULL or a value at
    or above the threshold ends the run, a missing date does not. No minimum row
    count. ``streak`` is NULL when the threshold is NULL. Returns ``*group, anchor,
    threshold, streak``.

    A quantile never exceeds the window's maximum, so the run always ends inside
    the window and frames restricted to the window give the same answer.
    """
    v = _c(value)
    inw = _in_window(days) & v.isNotNull()
    f = frame.withColumn("_v", v).withColumn(
        "_thr", F.percentile(F.when(inw, F.col("_v")), F.lit(p)).over(_by(group))
    )
    breaks = (F.col("date") <= F.col("anchor")) & (
        F.col("_v").isNull() | (F.col("_v") >= F.col("_thr"))
    )
    f = f.withColumn("_break", F.max(F.when(breaks, F.col("date"))).over(_by(group)))
    run = (F.col("date") <= F.col("anchor")) & (
        F.col("_break").isNull() | (F.col("date") > F.col("_break"))
    )
    out = f.groupBy(*group).agg(
        F.max("anchor").alias("anchor"),
        F.first("_thr", ignorenulls=True).alias("threshold"),
        F.count_if(run).cast("int").alias("_run"),
    )
    return out.withColumn(
        "streak", F.when(F.col("threshold").isNotNull(), F.col("_run"))
    ).drop("_run")


def weekday_residuals_on_frame(
    frame: DataFrame,
    group: Sequence[str],
    value: str | Column,
    days: int = RANK_DAYS,
    tie_digits: int | None = None,
) -> DataFrame:
    """Adds ``iso_weekday``, ``weekday_mean`` and ``residual`` to the window rows.

    ``weekday_mean`` is the mean of the window's values sharing the row's ISO
    weekday, so residuals change with the anchor. Rows outside the window, or
    without a value, get NULL. With ``tie_digits`` residuals are rounded, which
    makes ties repeatable across engines.
    """
    v = _c(value)
    inw = _in_window(days) & v.isNotNull()
    f = frame.withColumn("_v", v).withColumn("_in", inw).withColumn(
        "iso_weekday", iso_weekday("date")
    )
    f = f.withColumn(
        "weekday_mean",
        F.when(
            F.col("_in"),
            F.avg(F.when(F.col("_in"), F.col("_v"))).over(_by([*group, "iso_weekday"])),
        ),
    )
    res = F.when(F.col("_in"), F.col("_v") - F.col("weekday_mean"))
    if tie_digits is not None:
        res = F.round(res, tie_digits)
    return f.withColumn("residual", res)


def detrended_rank_on_frame(
    frame: DataFrame,
    group: Sequence[str],
    value: str | Column,
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
    tie_digits: int | None = TIE_DIGITS,
) -> DataFrame:
    """Percentile rank of the newest weekday residual among the window's residuals
    (``*group, anchor, current, n, rank``)."""
    r = weekday_residuals_on_frame(frame, group, value, days, tie_digits)
    r = r.withColumn("_rv", F.col("residual"))
    return rank_on_frame(r.drop("_v", "_in"), group, "_rv", days, min_rows)


# ------------------------------------------------------- newest-date (one per series)


def _as_of(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("anchor", "as_of")


def percentile_rank(
    df: DataFrame,
    value: str | Column,
    keys: Sequence[str] = (),
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Rank of each series' current value within the trailing ``days`` of its newest
    stored date (the anchor, even where the value is NULL)."""
    return _as_of(rank_on_frame(with_newest_anchor(df, keys), list(keys), value, days, min_rows))


def smoothed_percentile_rank(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    smooth_days: int = 7,
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
    tie_digits: int | None = TIE_DIGITS,
) -> DataFrame:
    """Rank of the newest smoothed value, where each valued row is first replaced
    by the mean of the values dated within its trailing ``smooth_days`` calendar
    days. Seven days hold one of each weekday, which cancels a weekly cycle.

    Smoothing runs before the window cut, so the oldest window rows average in
    older values. The anchor is the newest stored date, valued or not. Smoothed
    values are rounded to ``tie_digits`` so ties between equal means do not
    depend on summation order (``None`` keeps them raw).
    """
    keys = list(keys)
    v = F.col(value)
    smooth = F.avg(v).over(_ordered(keys).rangeBetween(-max(0, smooth_days - 1), 0))
    if tie_digits is not None:
        smooth = F.round(smooth, tie_digits)
    frame = with_newest_anchor(df, keys).withColumn("_smooth", F.when(v.isNotNull(), smooth))
    return _as_of(rank_on_frame(frame, keys, "_smooth", days, min_rows))


def drawdown_from_high(
    df: DataFrame,
    value: str | Column,
    keys: Sequence[str] = (),
    days: int = DRAWDOWN_DAYS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Distance of each series' current value below its trailing peak, in percent."""
    return _as_of(drawdown_on_frame(with_newest_anchor(df, keys), list(keys), value, days, min_rows))


def window_quantile(
    df: DataFrame,
    value: str | Column,
    keys: Sequence[str] = (),
    days: int = RANK_DAYS,
    p: float = 0.1,
) -> DataFrame:
    """Quantile ``p`` of each series' trailing window."""
    return _as_of(quantile_on_frame(with_newest_anchor(df, keys), list(keys), value, days, p))


def streak_below_quantile(
    df: DataFrame,
    value: str | Column,
    keys: Sequence[str] = (),
    days: int = RANK_DAYS,
    p: float = 0.1,
) -> DataFrame:
    """Newest run of rows below each series' own trailing quantile."""
    return _as_of(streak_below_quantile_on_frame(with_newest_anchor(df, keys), list(keys), value, days, p))


def detrended_rank(
    df: DataFrame,
    value: str | Column,
    keys: Sequence[str] = (),
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
    tie_digits: int | None = TIE_DIGITS,
) -> DataFrame:
    """Rank of the newest value after removing each weekday's window mean."""
    return _as_of(
        detrended_rank_on_frame(
            with_newest_anchor(df, keys), list(keys), value, days, min_rows, tie_digits
        )
    )


def weekday_residuals(
    df: DataFrame, value: str | Column, keys: Sequence[str] = (), days: int = RANK_DAYS
) -> DataFrame:
    """Each window row's value minus the window's mean for its ISO weekday
    (``*keys, date, iso_weekday, weekday_mean, residual``)."""
    keys = list(keys)
    r = weekday_residuals_on_frame(with_newest_anchor(df, keys), keys, value, days)
    return r.where(F.col("_in")).select(*keys, "date", "iso_weekday", "weekday_mean", "residual")


def streak_below(
    df: DataFrame, value: str | Column, keys: Sequence[str] = (), threshold: float = 1.0
) -> DataFrame:
    """Length of each series' newest run of rows strictly below ``threshold``.

    Streaks count rows: a NULL or a value at or above the threshold ends the run, a
    missing date does not. 0 when the newest row does not qualify.
    """
    keys = list(keys)
    v = _c(value)
    f = series_rows(df, keys)
    breaks = v.isNull() | (v >= F.lit(threshold))
    f = f.withColumn("_break", F.max(F.when(breaks, F.col("date"))).over(_by(keys)))
    run = F.col("_break").isNull() | (F.col("date") > F.col("_break"))
    return f.groupBy(*keys).agg(
        F.max("date").alias("as_of"), F.count_if(run).cast("int").alias("streak")
    )


def pct_change_asof(
    df: DataFrame, value: str | Column, keys: Sequence[str] = (), days: int = 7
) -> DataFrame:
    """Backward as-of change: ``(v - prev) / prev * 100``.

    The anchor is the newest date with a value; ``prev`` is the value at the newest
    valued date at least ``days`` before it, of any age. NULL without ``prev`` or
    when it is 0. Returns ``*keys, as_of, change_pct``.
    """
    keys = list(keys)
    v = _c(value)
    f = series_rows(df, keys).withColumn("_v", v)
    valued = F.col("_v").isNotNull()
    f = f.withColumn("_a", F.max(F.when(valued, F.col("date"))).over(_by(keys)))
    old = valued & (F.col("date") <= F.date_sub("_a", days))
    out = f.groupBy(*keys).agg(
        F.max("_a").alias("as_of"),
        F.max_by("_v", F.when(valued, F.col("date"))).alias("_cur"),
        F.max_by("_v", F.when(old, F.col("date"))).alias("_prev"),
    )
    return out.select(*keys, "as_of", pct_change("_cur", "_prev").alias("change_pct"))


def newest_valid(df: DataFrame, value: str | Column, keys: Sequence[str] = ()) -> DataFrame:
    """Per series, the newest date with a value and that value (``as_of, value``);
    both NULL for a series without values. A plain aggregate."""
    v = _c(value)
    valued_date = F.when(v.isNotNull(), F.col("date"))
    return df.groupBy(*keys).agg(
        F.max(valued_date).alias("as_of"), F.max_by(v, valued_date).alias("value")
    )


def day_pace_retarget(
    df: DataFrame,
    value: str = "blocks_day",
    keys: Sequence[str] = (),
    blocks_per_day: int = BLOCKS_PER_DAY,
) -> DataFrame:
    """How far the newest stored block count runs from the target pace, in percent."""
    nv = newest_valid(df, value, keys)
    pace = (F.col("value") / float(blocks_per_day) - 1.0) * 100.0
    return nv.select(*keys, "as_of", pace.alias("pace_pct"))


def latest(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The newest stored row of every series, copied whole (NULL metrics included)."""
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_valid(
    df: DataFrame, value: str, keys: Sequence[str] = (), n: int = 200
) -> DataFrame:
    """The newest ``n`` rows with a value per series, newest first, with ``recency``
    1, 2, ... (Spark plans this as a per-partition top-k before the window)."""
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    valued = series_rows(df.where(F.col(value).isNotNull()), keys)
    return (
        valued.withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= n)
        .select(*keys, "recency", "date", value)
    )


def simple_moving_average(
    df: DataFrame, value: str, keys: Sequence[str] = (), n: int = 200
) -> DataFrame:
    """Mean of each series' newest ``n`` values and the newest value's distance from
    it (``*keys, as_of, <value>, sma, sma_pct``); ``sma`` NULL with fewer values."""
    keys = list(keys)
    top = latest_valid(df, value, keys, n)
    out = top.groupBy(*keys).agg(
        F.max("date").alias("as_of"),
        F.max_by(value, "date").alias(value),
        F.avg(value).alias("_avg"),
        F.count(F.lit(1)).alias("_n"),
    )
    sma = F.when(F.col("_n") >= n, F.col("_avg"))
    return out.select(*keys, "as_of", value, sma.alias("sma")).withColumn(
        "sma_pct", pct_change(F.col(value), F.col("sma"))
    )


# ----------------------------------------------------------------- every-date forms


def moving_average(
    df: DataFrame, value: str, keys: Sequence[str] = (), window: int = 7, name: str = "ma"
) -> DataFrame:
    """Mean of the values in each row and the ``window - 1`` rows before it.

    Rows, not days: a missing date takes no slot, a NULL row takes one but is not
    averaged. Short leading frames are emitted.
    """
    keys = list(keys)
    w = _ordered(keys).rowsBetween(-(window - 1), 0)
    return series_rows(df, keys).select(*keys, "date", value, F.avg(value).over(w).alias(name))


def range_mean(
    df: DataFrame, value: str, keys: Sequence[str] = (), days: int = 28, name: str = "mean"
) -> DataFrame:
    """Mean of the values dated within the trailing ``days`` calendar days, for each
    row with a value."""
    keys = list(keys)
    w = _ordered(keys).rangeBetween(-max(0, days - 1), 0)
    valued = series_rows(df.where(F.col(value).isNotNull()), keys)
    return valued.select(*keys, "date", F.avg(value).over(w).alias(name))


def sma_history(df: DataFrame, value: str, keys: Sequence[str] = (), n: int = 200) -> DataFrame:
    """For every row with a value: the mean of it and the ``n - 1`` previous values
    (NULL with fewer), and the value's distance from that mean in percent."""
    keys = list(keys)
    w = _ordered(keys).rowsBetween(-(n - 1), 0)
    valued = series_rows(df.where(F.col(value).isNotNull()), keys)
    sma = F.when(F.count(value).over(w) >= n, F.avg(value).over(w))
    return valued.select(*keys, "date", value, sma.alias("sma")).select(
        *keys, "date", "sma", pct_change(F.col(value), F.col("sma")).alias("sma_pct")
    )


def pct_change_history(
    df: DataFrame, value: str, keys: Sequence[str] = (), days: int = 7
) -> DataFrame:
    """For every row with a value, its change against the newest value at least
    ``days`` older (an as-of self-join written as a range frame)."""
    keys = list(keys)
    w = _ordered(keys).rangeBetween(Window.unboundedPreceding, -days)
    valued = series_rows(df.where(F.col(value).isNotNull()), keys)
    prev = F.last(value, ignorenulls=True).over(w)
    return valued.select(*keys, "date", pct_change(F.col(value), prev).alias("change_pct"))


def rank_history_column(value: str | Column, keys: Sequence[str], days: int, min_rows: int) -> Column:
    """Every-date percentile rank as a column (rows must be one per date)."""
    w = _ordered(keys).rangeBetween(-(days - 1), 0)
    v = _c(value)
    vals = F.collect_list(v).over(w)
    cur = F.last(v, ignorenulls=True).over(w)
    n = F.size(vals)
    below = F.size(F.filter(vals, lambda x: x < cur))
    return F.when(n >= min_rows, below * 100.0 / n)


def drawdown_history_column(value: str | Column, keys: Sequence[str], days: int, min_rows: int) -> Column:
    w = _ordered(keys).rangeBetween(-(days - 1), 0)
    v = _c(value)
    n = F.count(v).over(w)
    return F.when(n >= min_rows, pct_change(F.last(v, ignorenulls=True).over(w), F.max(v).over(w)))


def drawdown_history(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    days: int = DRAWDOWN_DAYS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Every-date drawdown from the trailing high (``*keys, date, n, peak,
    drawdown_pct``), as each stored date would have seen it."""
    keys = list(keys)
    w = _ordered(keys).rangeBetween(-(days - 1), 0)
    v = F.col(value)
    return series_rows(df, keys).select(
        *keys,
        "date",
        F.count(v).over(w).cast("int").alias("n"),
        F.max(v).over(w).alias("peak"),
        drawdown_history_column(value, keys, days, min_rows).alias("drawdown_pct"),
    )


def streak_history_column(value: str | Column, keys: Sequence[str], threshold: float) -> Column:
    """Every-date streak below a fixed threshold: the row number minus that of the
    newest breaking row so far."""
    v = _c(value)
    rn = F.row_number().over(_ordered(keys))
    breaks = v.isNull() | (v >= F.lit(threshold))
    upto = _ordered(keys).rowsBetween(Window.unboundedPreceding, 0)
    last_break = F.max(F.when(breaks, F.row_number().over(_ordered(keys)))).over(upto)
    return (rn - F.coalesce(last_break, F.lit(0))).cast("int")


def with_streak_history(
    df: DataFrame, value: str | Column, keys: Sequence[str], threshold: float, name: str
) -> DataFrame:
    keys = list(keys)
    v = _c(value)
    f = df.withColumn("_rn", F.row_number().over(_ordered(keys)))
    breaks = v.isNull() | (v >= F.lit(threshold))
    upto = _ordered(keys).rowsBetween(Window.unboundedPreceding, 0)
    f = f.withColumn("_lb", F.max(F.when(breaks, F.col("_rn"))).over(upto))
    return f.withColumn(name, (F.col("_rn") - F.coalesce("_lb", F.lit(0))).cast("int")).drop(
        "_rn", "_lb"
    )


def with_streak_pct_history(
    df: DataFrame,
    value: str | Column,
    keys: Sequence[str],
    days: int,
    p: float,
    name: str,
    rank_name: str | None = None,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Every-date streak below the row's own trailing quantile (NULL rows kept).

    With ``rank_name`` the every-date percentile rank over the same frame is added
    too, from the same gathered rows, so the frame is collected once per row. Add
    other window columns before this one, not after it.
    """
    keys = list(keys)
    v = _c(value)
    w = _ordered(keys).rangeBetween(-(days - 1), 0)
    f = df.withColumns(
        {
            "_thr": F.percentile(v, F.lit(p)).over(w),
            "_n": F.count(v).over(w),
            "_cur": F.last(v, ignorenulls=True).over(w),
        }
    )
    # Gathered last: a window or sort above would hold every row with its whole frame.
    f = f.withColumn("_rows", F.collect_list(F.struct(F.col("date").alias("d"), v.alias("v"))).over(w))
    if rank_name is not None:
        below = F.size(F.filter("_rows", lambda s: s["v"] < F.col("_cur")))
        f = f.withColumn(rank_name, F.when(F.col("_n") >= min_rows, below * 100.0 / F.col("_n")))
    # The newest breaking date is its own column, evaluated once per row; inside
    # the counting lambda it would be re-evaluated for every element.
    breaking = F.filter("_rows", lambda s: s["v"].isNull() | (s["v"] >= F.col("_thr")))
    f = f.withColumn("_lb", F.array_max(F.transform(breaking, lambda s: s["d"])))
    run = F.size(F.filter("_rows", lambda s: F.col("_lb").isNull() | (s["d"] > F.col("_lb"))))
    return f.withColumn(name, F.when(F.col("_thr").isNotNull(), run).cast("int")).drop(
        "_thr", "_n", "_cur", "_rows", "_lb"
    )


def rank_history(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
) -> DataFrame:
    """Every-date percentile rank (``*keys, date, n, rank``)."""
    keys = list(keys)
    w = _ordered(keys).rangeBetween(-(days - 1), 0)
    f = series_rows(df, keys)
    return f.select(
        *keys,
        "date",
        F.count(value).over(w).cast("int").alias("n"),
        rank_history_column(value, keys, days, min_rows).alias("rank"),
    )


def smoothed_rank_history(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    smooth_days: int = 7,
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
    tie_digits: int | None = TIE_DIGITS,
) -> DataFrame:
    """Every-date rank of the smoothed value (``*keys, date, n, rank``): each
    valued row is first replaced by the mean of the values in its trailing
    ``smooth_days`` calendar days, then ranked as at every stored date. Both
    frames look back only, so later rows never change an earlier result."""
    keys = list(keys)
    v = F.col(value)
    smooth = F.avg(v).over(_ordered(keys).rangeBetween(-max(0, smooth_days - 1), 0))
    if tie_digits is not None:
        smooth = F.round(smooth, tie_digits)
    f = series_rows(df, keys).withColumn("_smooth", F.when(v.isNotNull(), smooth))
    w = _ordered(keys).rangeBetween(-(days - 1), 0)
    return f.select(
        *keys,
        "date",
        F.count("_smooth").over(w).cast("int").alias("n"),
        rank_history_column("_smooth", keys, days, min_rows).alias("rank"),
    )


def detrended_rank_history(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    days: int = RANK_DAYS,
    min_rows: int = MIN_ROWS,
    tie_digits: int | None = TIE_DIGITS,
) -> DataFrame:
    """Every-date weekday-detrended rank (``*keys, date, n, rank``).

    The seven weekday means of each row's frame are window sums and counts (one
    window pass); the frame's valued rows are gathered once per row as
    ``(weekday, value)`` pairs, turned into residuals in one pass, and compared
    with the newest residual in another.
    """
    keys = list(keys)
    w = _ordered(keys).rangeBetween(-(days - 1), 0)
    v = F.col(value)
    f = series_rows(df, keys).withColumn("_wd", iso_weekday("date"))
    pair = F.when(v.isNotNull(), F.struct(F.col("_wd").alias("wd"), v.alias("v")))
    means = [
        F.try_divide(
            F.sum(F.when(F.col("_wd") == d, v)).over(w),
            F.count(F.when(F.col("_wd") == d, v)).over(w).cast("double"),
        )
        for d in range(1, 8)
    ]
    f = f.withColumns({"_last": F.last(pair, ignorenulls=True).over(w), "_means": F.array(*means)})
    # Gathered last: a window or sort above would hold every row with its whole frame.
    f = f.withColumn("_rows", F.collect_list(pair).over(w))

    def _res(s):
        r = s["v"] - F.element_at("_means", s["wd"])
        return F.round(r, tie_digits) if tie_digits is not None else r

    f = f.withColumn("_res", F.transform("_rows", _res)).withColumn("_cur", _res(F.col("_last")))
    n = F.size("_res")
    below = F.size(F.filter("_res", lambda x: x < F.col("_cur")))
    return f.select(
        *keys,
        "date",
        n.cast("int").alias("n"),
        F.when(n >= min_rows, below * 100.0 / n).alias("rank"),
    )

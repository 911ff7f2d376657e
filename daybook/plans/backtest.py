"""Signals replayed as of past dates, with no look-ahead.

A cut-off shows the tables as they stood then: only rows dated on or before it
count, and each series' anchor is its newest such date. Anchors come from one
ordered window over stored dates and cut-offs, each anchor is joined to its own
window of rows, and each ``(cut-off, series)`` group is evaluated with the
anchored-frame signals in one window-and-aggregate pass.

``signal_history`` is the limit case, every stored date a cut-off, computed with
range frames over ``unix_date(date)`` instead of a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.functions.columns import pct_change
from daybook.operators import signals as S
from daybook.operators.calendar import series_label

# Fee-to-subsidy ratio below which demand counts as low (percent).
LOW_FEE_RATIO = 1.0


def cutoff_list(cutoffs: DataFrame, day_facts: DataFrame | None = None, label: str = "latest") -> DataFrame:
    """Distinct ``(regime, as_of)`` cut-offs, plus ``(label, newest stored date)``
    when ``day_facts`` is given."""
    cuts = cutoffs.select("regime", "as_of").distinct()
    if day_facts is not None:
        newest = day_facts.agg(F.max("date").alias("as_of")).where(F.col("as_of").isNotNull())
        cuts = cuts.unionByName(newest.select(F.lit(label).alias("regime"), "as_of"))
    return cuts


def _anchors(df: DataFrame, keys: Sequence[str], cuts: DataFrame) -> DataFrame:
    """For each series and cut-off, the newest stored date on or before the cut-off
    (``anchor``, NULL without one) and the dates stored by then (``rows_before``).

    Stored dates and cut-offs of a series stand in one order, so one window pass
    finds all anchors, however many cut-offs there are.
    """
    keys = list(keys)
    stored = df.select(*keys, "date").distinct()
    # One row per series and cut-off, which is what the result holds.
    asked = stored.select(*keys).distinct().crossJoin(cuts)
    both = stored.withColumn("_stored", F.lit(1)).unionByName(
        asked.withColumn("date", F.col("as_of")).withColumn("_stored", F.lit(0)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*keys).orderBy("date", F.desc("_stored")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        both.withColumn("anchor", F.max(F.when(F.col("_stored") == 1, F.col("date"))).over(so_far))
        .withColumn("rows_before", F.sum("_stored").over(so_far))
        .where(F.col("_stored") == 0)
        .select("regime", "as_of", *keys, "anchor", "rows_before")
    )


def as_of_frame(
    df: DataFrame, keys: Sequence[str], cuts: DataFrame, lookback_days: int | None = None
) -> DataFrame:
    """Rows of ``df`` as they stood at each cut-off, with ``anchor`` per group
    ``(regime, as_of, *keys)``: the series' newest stored date on or before the
    cut-off. Groups without rows by the cut-off are absent.

    With ``lookback_days`` only rows dated in ``(anchor - lookback_days, anchor]``
    are kept: the anchors are found first from the dates alone, then each anchor
    is joined to its own window of rows, so the frame grows with cut-offs times
    the window rather than cut-offs times the whole history.
    """
    keys = list(keys)
    rows = S.series_rows(df, keys)
    group = ["regime", "as_of", *keys]
    anchors = _anchors(rows, keys, cuts).where(F.col("anchor").isNotNull()).select(*group, "anchor")
    a = anchors.alias("a")
    r = rows.alias("r")
    cond = [F.col(f"a.{k}") == F.col(f"r.{k}") for k in keys] + [F.col("r.date") <= F.col("a.anchor")]
    if lookback_days is not None:
        cond.append(F.col("r.date") > F.date_sub(F.col("a.anchor"), lookback_days))
    return r.join(a, cond).select("a.regime", "a.as_of", "r.*", "a.anchor")


def series_without_rows(df: DataFrame, keys: Sequence[str], cuts: DataFrame) -> DataFrame:
    """``(regime, as_of, *keys)`` for the series whose first stored date is after
    the cut-off."""
    return _anchors(df, keys, cuts).where(F.col("anchor").isNull()).select("regime", "as_of", *keys)


def cutoff_anchors(
    cuts: DataFrame, tables: Sequence[tuple[str, DataFrame, Sequence[str]]]
) -> DataFrame:
    """For each cut-off and series of each table: the newest stored date on or
    before the cut-off (``anchor``, NULL without one) and the rows stored by then."""
    out = None
    for name, df, keys in tables:
        keys = list(keys)
        part = _anchors(df, keys, cuts).select(
            "regime",
            "as_of",
            F.lit(name).alias("table_name"),
            series_label(name, keys).alias("series"),
            "anchor",
            "rows_before",
        )
        out = part if out is None else out.unionByName(part)
    return out


def chain_signals_on_frame(frame: DataFrame, group: Sequence[str]) -> DataFrame:
    """The four chain signals of a backtest in one pass over an anchored frame.

    Returns ``*group, anchor, fee_subsidy, fee_rank, fee_streak_pct,
    hash_drawdown``: the anchor row's ``fee_subsidy``; its 730-day percentile rank;
    the streak below the 730-day 10th percentile; the 90-day hash-rate drawdown.
    """
    group = list(group)
    w = Window.partitionBy(*group)
    fee = F.col("fee_subsidy")
    in730 = (F.col("date") > F.date_sub("anchor", S.RANK_DAYS)) & fee.isNotNull()
    in90 = (F.col("date") > F.date_sub("anchor", S.DRAWDOWN_DAYS)) & F.col("hash_rate_ehs").isNotNull()
    f = (
        frame.withColumn("_in730", in730)
        .withColumn("_cur", F.max_by(fee, F.when(F.col("_in730"), F.col("date"))).over(w))
        .withColumn("_thr", F.percentile(F.when(F.col("_in730"), fee), F.lit(0.1)).over(w))
    )
    breaks = fee.isNull() | (fee >= F.col("_thr"))
    f = f.withColumn("_break", F.max(F.when(breaks, F.col("date"))).over(w))
    run = F.col("_break").isNull() | (F.col("date") > F.col("_break"))
    agg = f.groupBy(*group).agg(
        F.max("anchor").alias("anchor"),
        F.max_by(fee, F.col("date")).alias("fee_subsidy"),
        F.count_if("_in730").alias("_n"),
        F.count_if(F.col("_in730") & (fee < F.col("_cur"))).alias("_below"),
        F.first("_thr", ignorenulls=True).alias("_thr"),
        F.count_if(run).alias("_run"),
        F.count_if(in90).alias("_n90"),
        F.max(F.when(in90, F.col("hash_rate_ehs"))).alias("_peak"),
        F.max_by("hash_rate_ehs", F.when(in90, F.col("date"))).alias("_hcur"),
    )
    return agg.select(
        *group,
        "anchor",
        "fee_subsidy",
        F.when(F.col("_n") >= S.MIN_ROWS, F.col("_below") * 100.0 / F.col("_n")).alias("fee_rank"),
        F.when(F.col("_thr").isNotNull(), F.col("_run")).cast("int").alias("fee_streak_pct"),
        F.when(F.col("_n90") >= S.MIN_ROWS, pct_change("_hcur", "_peak")).alias("hash_drawdown"),
    )


def backtest_signals(
    day_facts: DataFrame,
    bars: DataFrame,
    cutoffs: DataFrame,
    volume_series: tuple[str, str] = ("harbor", "BTC/USD"),
    chain_keys: Sequence[str] = ("chain_id",),
) -> DataFrame:
    """Five signals at every labelled cut-off and at the newest stored date, for
    every chain, using only data up to each cut-off.

    The volume rank is the weekday-detrended rank of one reference bar series,
    anchored on its own newest bar by the cut-off and shared by all chains of a
    cut-off. A chain with no rows by the cut-off keeps its row with NULL signals.
    """
    keys = list(chain_keys)
    cuts = cutoff_list(cutoffs, day_facts)
    group = ["regime", "as_of", *keys]
    frame = as_of_frame(day_facts, keys, cuts, lookback_days=S.RANK_DAYS)
    chains = chain_signals_on_frame(frame, group)
    empty = series_without_rows(day_facts, keys, cuts)
    chains = chains.unionByName(empty, allowMissingColumns=True)


    venue, pair = volume_series
    ref = bars.where((F.col("venue") == venue) & (F.col("pair") == pair))
    vol_frame = as_of_frame(ref, ["venue", "pair"], cuts, lookback_days=S.RANK_DAYS)
    vol = S.detrended_rank_on_frame(vol_frame, ["regime", "as_of", "venue", "pair"], "volume").select(
        "regime", "as_of", F.col("rank").alias("volume_rank")
    )
    return chains.join(vol, ["regime", "as_of"], "left").select(
        "regime",
        "as_of",
        *keys,
        "anchor",
        "fee_subsidy",
        "fee_rank",
        "fee_streak_pct",
        "hash_drawdown",
        "volume_rank",
    )


SIGNALS = ("fee_subsidy", "fee_rank", "fee_streak_pct", "hash_drawdown", "volume_rank")


def detector_separation(signals: DataFrame, day_facts: DataFrame) -> DataFrame:
    """Judges each signal of ``backtest_signals`` as a washout detector, per chain.

    Gives the number and range of its values at washout and at euphoria cut-offs, and
    whether all of one kind lie strictly below all of the other (``separates``, NULL when
    either has no value). Every chain of ``day_facts`` has a row for every signal.
    """
    kinds = ("washout", "euphoria")
    long = (
        signals.where(F.col("regime").isin(*kinds))
        .dropDuplicates(["regime", "as_of", "chain_id"])
        .select("chain_id", "regime", *[F.col(s).cast("double") for s in SIGNALS])
        .unpivot(["chain_id", "regime"], list(SIGNALS), "signal", "value")
    )
    value = {kind: F.when(F.col("regime") == kind, F.col("value")) for kind in kinds}
    aggregates = [
        f(value[kind]).alias(f"{kind}_{name}") for kind in kinds for name, f in (("n", F.count), ("min", F.min), ("max", F.max))
    ]
    named = F.explode(F.array(*[F.lit(s) for s in SIGNALS])).alias("signal")
    every = day_facts.select("chain_id").distinct().select("chain_id", named)
    found = every.join(long.groupBy("chain_id", "signal").agg(*aggregates), ["chain_id", "signal"], "left")
    apart = (F.col("washout_max") < F.col("euphoria_min")) | (F.col("washout_min") > F.col("euphoria_max"))
    counts = {f"{kind}_n": F.coalesce(f"{kind}_n", F.lit(0)).cast("int") for kind in kinds}
    return found.withColumns(counts).withColumn("separates", apart)


def signal_history(day_facts: DataFrame, keys: Sequence[str] = ("chain_id",)) -> DataFrame:
    """A look-ahead-free feature table: for every stored ``(chain, date)``, the chain
    signals as if the stored rows ended at that date.

    All windows share one partitioning and ordering (by chain, by day number), so
    the whole table costs one shuffle and one sort.
    """
    keys = list(keys)
    f = S.series_rows(day_facts, keys)
    f = f.select(
        *keys,
        "date",
        "fee_subsidy",
        S.drawdown_history_column("hash_rate_ehs", keys, S.DRAWDOWN_DAYS, S.MIN_ROWS).alias(
            "hash_drawdown"
        ),
    )
    f = S.with_streak_history(f, "fee_subsidy", keys, LOW_FEE_RATIO, "streak")
    f = S.with_streak_pct_history(
        f, "fee_subsidy", keys, S.RANK_DAYS, 0.1, "fee_streak_pct", rank_name="fee_rank", min_rows=S.MIN_ROWS
    )
    return f.select(
        *keys, "date", "fee_subsidy", "fee_rank", "fee_streak_pct", "hash_drawdown", "streak"
    )

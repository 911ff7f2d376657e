"""Each job with reference SQL returns the same rows as DuckDB running that SQL
over the same tables, at two scales and on the odd-rows copy."""

import pytest

from daybook import jobs
from daybook import sql as reference_sql
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

# Key columns of each job's result.
KEYS = {
    "latest": ["chain_id"],
    "fee_subsidy_rank": ["chain_id"],
    "fee_subsidy_rank_smoothed": ["chain_id"],
    "fee_subsidy_rank_smoothed_history": ["chain_id", "date"],
    "metric_ranks": ["chain_id", "metric"],
    "hash_rate_drawdown": ["chain_id"],
    "hash_rate_drawdown_history": ["chain_id", "date"],
    "close_drawdown": ["venue", "pair"],
    "apathy_streak": ["chain_id"],
    "fee_subsidy_p10": ["chain_id"],
    "apathy_streak_pct": ["chain_id"],
    "day_pace_retarget": ["chain_id"],
    "hash_rate_7d": ["chain_id"],
    "tx_rate_7d": ["chain_id"],
    "close_change_7d": ["venue", "pair"],
    "hash_rate_7d_history": ["chain_id", "date"],
    "moving_average_tx_rate": ["chain_id", "date"],
    "tx_rate_28d": ["chain_id", "date"],
    "sma200": ["venue", "pair"],
    "sma200_history": ["venue", "pair", "date"],
    "latest_valid_closes": ["venue", "pair", "recency"],
    "weekday_residual": ["chain_id", "date"],
    "weekday_profile": ["chain_id", "iso_weekday"],
    "volume_rank_detrended": ["venue", "pair"],
    "volume_rank_history": ["venue", "pair", "date"],
    "table_coverage": ["table_name", "series"],
    "stale_series": ["table_name", "series"],
    "cutoff_anchors": ["regime", "as_of", "table_name", "series"],
    "missing_days": ["chain_id", "date"],
    "missing_bar_days": ["venue", "pair", "date"],
    "pending_days": ["chain_id", "date"],
    "pending_bar_days": ["venue", "pair", "date"],
    "long_format": ["chain_id", "date", "metric"],
    "miner_revenue_fiat": ["chain_id", "date"],
    "cross_domain_join": ["chain_id", "date"],
    "load_blocks": ["chain_id", "height"],
    "closing_blocks": ["chain_id", "date"],
    "retarget_projection": ["chain_id", "height"],
    "rollup_days": ["chain_id", "date"],
    "load_status": ["chain_id", "date"],
    "late_landings": ["chain_id", "date"],
    "parse_candle_lines": ["line_id"],
    "candle_line_rejects": ["line_id"],
    "read_bars_csv": ["venue", "pair", "date"],
    "read_bars_json": ["venue", "pair", "date"],
    "rejected_responses": ["response_id"],
    "source_agreement": ["venue", "pair", "date"],
    "backfill_bars_json": ["venue", "pair", "date"],
    "daily_update_bars": ["venue", "pair", "date"],
    "load_bars_csv": ["venue", "pair", "date"],
    "backfill_rollup": ["chain_id", "date"],
    "backfill_rollup_overwrite": ["chain_id", "date"],
    "daily_update_rollup": ["chain_id", "date"],
    "repair_missing_days": ["chain_id", "date"],
    "reload_named_day": ["chain_id", "date"],
    "backfill_audit": ["chain_id", "date"],
    "rebuild_bars": ["venue", "pair", "date"],
    "retarget_accuracy": ["chain_id", "tenth"],
    "daily_update_report": ["domain", "series", "date"],
    "signal_history": ["chain_id", "date"],
    "hourly_to_daily": ["venue", "pair", "date"],
    "refetch_blocks": ["chain_id", "feed", "first_height"],
    "backtest_signals": ["regime", "as_of", "chain_id"],
}

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, name, scale):
    tables = data_dir(scale)
    con = duck(tables)
    rel = con.sql(reference_sql.load(name))
    expected = rel.fetchall()
    columns = rel.columns
    actual = getattr(jobs, name)(spark, tables)
    assert_same_rows(actual.select(*columns), expected, columns, KEYS[name])

-- Daily facts of every chain and the harbor BTC/USD bar aligned by date; dates on one side only are kept.
SELECT f.chain_id, coalesce(f.date, b.date) AS date,
  f.hash_rate_ehs, f.difficulty_t, f.blocks_day, f.block_fullness, f.p50_fee, f.miner_rev, f.fee_subsidy,
  f.tx_rate, f.retarget_proj, b.close, b.volume, b.trades
FROM (SELECT DISTINCT * FROM day_facts) f
FULL OUTER JOIN (
  SELECT DISTINCT date, close, volume, trades FROM bar_days WHERE venue = 'harbor' AND pair = 'BTC/USD'
) b ON f.date = b.date

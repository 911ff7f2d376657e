-- Daily facts aligned with the harbor BTC/USD close, valuing miner revenue in fiat.
SELECT f.chain_id, f.date, f.miner_rev, f.fee_subsidy, b.close, f.miner_rev * b.close AS miner_rev_fiat
FROM (SELECT DISTINCT * FROM day_facts) f
JOIN (SELECT DISTINCT date, close FROM bar_days WHERE venue = 'harbor' AND pair = 'BTC/USD') b USING (date)

"""Structured Streaming loads: block feeds into the block table and the daily
rollup, and API responses into the bar table. Progress is kept in a streaming
checkpoint; every per-batch merge is idempotent, so a batch replayed after a
failure or restart leaves the tables as they were."""

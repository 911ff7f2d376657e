"""Relational operators: the block rollup, signals, and calendar bookkeeping."""

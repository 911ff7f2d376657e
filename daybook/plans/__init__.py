"""Multi-step jobs built from the operators: loads, backtests and analyses."""

"""Composed jobs: feature tables, backtests, forecasts and the runnable query set."""

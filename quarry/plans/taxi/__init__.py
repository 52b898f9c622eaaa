"""Taxi trips: quality counters, the comparable trip base, table layouts, exploration,
the model sample, models and their evaluation, and rolling-origin backtests."""

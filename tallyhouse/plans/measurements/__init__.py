"""Cleaning, time series analysis, distribution checks and a split test on timestamped measurements."""

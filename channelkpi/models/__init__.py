"""Models trained across all dealers.

Each predictive job holds out the latest period, trains only on earlier data, and returns the
actual outcome alongside the prediction, so every run doubles as a backtest.
"""

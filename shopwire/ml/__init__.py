"""Models trained on the event tables.

Predictive models take a cutoff, train only on data available before it, and return actuals
alongside predictions, so every run is also a backtest.
"""

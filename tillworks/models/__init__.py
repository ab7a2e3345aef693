"""Models trained on the shop's historical data.

Predictive models train only on data available as of their ``cutoff`` date. Their output also
includes the actual outcomes, where available, so every run doubles as a backtest.
"""

"""A Spark data lake that builds candles and market metrics from raw trades and quotes."""

__version__ = "0.1.0"

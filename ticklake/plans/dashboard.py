"""Metrics and time series for a market dashboard."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import candles, liquidity, risk, volume
from ticklake.sources.snapshot import Snapshot


def price_change_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price and 24-hour change per symbol, in USD and BRL."""
    return risk.price_change(Snapshot(spark, data_dir).read("silver_trades"))


def volume_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, USD and BRL notional, and market share per symbol."""
    return volume.aggregate_by_symbol(Snapshot(spark, data_dir).read("silver_trades"))


def volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate notional by symbol, day and taker side, including all subtotals."""
    return volume.rollup(Snapshot(spark, data_dir).read("silver_trades"))


def candle_resample(
    spark: SparkSession, data_dir: str, intervals: Sequence[str] = ("15m", "1h", "1d")
) -> DataFrame:
    """Resample one-minute candles to coarser chart intervals."""
    minute_candles = candles.build_candles(
        Snapshot(spark, data_dir).read("silver_trades")
    )
    return candles.resample(minute_candles, intervals)


def candle_gap_fill(
    spark: SparkSession, data_dir: str, interval: str = "15m"
) -> DataFrame:
    """Build a continuous candle series, forward-filling the close for periods without trades."""
    return candles.build_gap_filled_candles(
        Snapshot(spark, data_dir).read("silver_trades"), interval
    )


def rolling_24h_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trailing 24-hour high, low, volume and average price for each candle."""
    return candles.compute_rolling_24h_stats(
        Snapshot(spark, data_dir).read("silver_trades")
    )


def spread_intraday(
    spark: SparkSession, data_dir: str, interval: str | None = None
) -> DataFrame:
    """Compute intraday spread metrics per symbol, by partition hour or by ``interval`` if given."""
    quotes = Snapshot(spark, data_dir).read("silver_book_ticker")
    period = (
        liquidity.HOURLY if interval is None else liquidity.bucket_by_interval(interval)
    )
    return liquidity.market_metrics(quotes, period)


def fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join one-minute candles to daily spread metrics on symbol and date."""
    trades, quotes = Snapshot(spark, data_dir).silver()
    return candles.with_daily_metrics(
        candles.build_candles(trades), liquidity.market_metrics(quotes)
    )

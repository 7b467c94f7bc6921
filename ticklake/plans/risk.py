"""Risk queries: volatility, drawdown, value at risk and correlation."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import correlation, liquidity, risk
from ticklake.sources.snapshot import Snapshot


def volatility_usd_brl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly volatility per symbol, in USD and BRL."""
    return risk.weekly_volatility(Snapshot(spark, data_dir).read("silver_trades"))


def ewma_volatility(
    spark: SparkSession, data_dir: str, decay: float = 0.94
) -> DataFrame:
    """Compute exponentially weighted moving average (EWMA) volatility per symbol and minute."""
    return risk.ewma_volatility(Snapshot(spark, data_dir).read("silver_trades"), decay)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum peak-to-trough drawdown per symbol, in USD and BRL."""
    return risk.max_drawdown(Snapshot(spark, data_dir).read("silver_trades"))


def value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical 95% hourly value at risk and expected shortfall per symbol."""
    return risk.value_at_risk(Snapshot(spark, data_dir).read("silver_trades"))


def fx_impact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each symbol's daily BRL return into market and FX components."""
    snapshot = Snapshot(spark, data_dir)
    return risk.fx_impact(snapshot.read("silver_trades"), snapshot.rates())


def market_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily return, volume and volatility with the spread and official exchange rate."""
    snapshot = Snapshot(spark, data_dir)
    trades, quotes = snapshot.silver()
    return correlation.market_correlation(
        trades, liquidity.market_metrics(quotes), snapshot.rates()
    )


def symbol_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of hourly returns across symbols."""
    hourly_closes = correlation.compute_hourly_closes(
        Snapshot(spark, data_dir).read("silver_trades")
    )
    return correlation.symbol_correlation(hourly_closes)


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group highly correlated symbols, which offer little diversification when held together."""
    hourly_closes = correlation.compute_hourly_closes(
        Snapshot(spark, data_dir).read("silver_trades")
    )
    return correlation.correlation_groups(
        hourly_closes, correlation.symbol_correlation(hourly_closes)
    )

"""Market microstructure queries over tick-level trades and quotes."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators import liquidity, matching, volume
from ticklake.sources.snapshot import Snapshot


def trade_quote_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing best bid and ask."""
    trades, quotes = Snapshot(spark, data_dir).silver()
    return matching.with_standing_quote(
        trades.select("symbol", "trade_id", "trade_timestamp", "price"), quotes
    )


def effective_spread_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the effective spread with the quoted spread at trade time, per symbol and day."""
    return matching.effective_spread(*Snapshot(spark, data_dir).silver())


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spread per symbol, weighted by quote duration so bursts don't dominate."""
    return liquidity.time_weighted_spread(
        Snapshot(spark, data_dir).read("silver_book_ticker")
    )


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail quantiles of relative spread per symbol."""
    return liquidity.spread_quantiles(
        Snapshot(spark, data_dir).read("silver_book_ticker")
    )


def crossed_book_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a symbol's order book was crossed (bid above ask)."""
    return liquidity.find_crossed_episodes(
        Snapshot(spark, data_dir).read("silver_book_ticker")
    )


def order_flow_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly taker buy and sell volume and the bid share of quoted size."""
    return volume.order_flow(*Snapshot(spark, data_dir).silver())


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative daily volume and volume-weighted average price (VWAP) at each trade."""
    return volume.running_vwap(Snapshot(spark, data_dir).read("silver_trades"))


def largest_trades(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the largest trades per symbol and day, with their share of daily notional."""
    return volume.get_largest_trades(
        Snapshot(spark, data_dir).read("silver_trades"), count
    )

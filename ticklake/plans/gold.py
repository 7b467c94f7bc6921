"""Gold star schema queries: candles, daily spread metrics and their dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_millis

from ticklake.functions import epoch
from ticklake.jobs import gold, refresh, reporting
from ticklake.operators import candles, liquidity, rates, ticks
from ticklake.sources.snapshot import Snapshot


def ohlcv_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute USD and BRL candles directly from bronze trades, without writing."""
    snapshot = Snapshot(spark, data_dir)
    trades = ticks.get_latest_valid_ticks(ticks.TRADES, snapshot.read("bronze_trades"))
    return candles.build_candles(rates.convert_trades(trades, snapshot.rates()))


def market_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spread metrics directly from bronze quotes, without writing."""
    quotes = ticks.get_latest_valid_ticks(
        ticks.QUOTES, Snapshot(spark, data_dir).read("bronze_book_ticker")
    )
    return liquidity.market_metrics(quotes)


def gold_ohlcv_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one-minute candles from silver trades, and return the table."""
    lake = Snapshot(spark, data_dir).lake(reading=["silver_trades"])
    gold.publish_candles(lake)
    return lake.fact_ohlcv_1m.read()


def gold_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily spread metrics from silver quotes, and return the table."""
    lake = Snapshot(spark, data_dir).lake(reading=["silver_book_ticker"])
    gold.publish_metrics(lake)
    return lake.fact_market_metrics.read()


def gold_refresh(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Run the gold job ``runs`` times on one lake and count rows per fact table, symbol and day."""
    lake = Snapshot(spark, data_dir).lake(
        reading=["silver_trades", "silver_book_ticker"]
    )
    for _ in range(runs):
        refresh.refresh_gold(lake)
    minute_candles = lake.fact_ohlcv_1m.read().select(
        lit("fact_ohlcv_1m").alias("fact_table"),
        "symbol",
        epoch.utc_date(unix_millis("trade_dt")).alias("fact_date"),
        col("trade_count").alias("source_rows"),
    )
    daily_metrics = lake.fact_market_metrics.read().select(
        lit("fact_market_metrics"), "symbol", "partition_date", "ticker_count"
    )
    return (
        minute_candles.union(daily_metrics)
        .groupBy("fact_table", "symbol", "fact_date")
        .agg(count("*").alias("fact_rows"), F.sum("source_rows").alias("source_rows"))
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new trades, then recompute and return only the affected candles."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake(
        reading=["bronze_trades", "fx_responses"], copying=["silver_trades"]
    )
    gold.publish_candles(lake)
    refresh.refresh_lake(lake, retries=0)
    candle_changes = lake.candle_changes.read().drop("changed_timestamp")
    return candle_changes.join(lake.fact_ohlcv_1m.read(), candles.KEYS, "left")


def dim_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the symbol dimension that both fact tables share."""
    lake = Snapshot(spark, data_dir).lake(
        reading=["silver_trades", "silver_book_ticker"]
    )
    reporting.publish_symbols(lake)
    return lake.dim_symbol.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date dimension, with the official exchange rate forward-filled."""
    input_tables = ["silver_trades", "silver_book_ticker", "fx_responses"]
    lake = Snapshot(spark, data_dir).lake(reading=input_tables)
    reporting.publish_calendar(lake)
    return lake.dim_date.read()


def candle_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all candles to files sorted by symbol and time, and return the exported rows."""
    lake = Snapshot(spark, data_dir).lake(reading=["silver_trades"])
    reporting.export_candles(lake)
    return lake.candle_series.read()

"""Queries for official USD/BRL exchange rates and trade currency conversion."""

from pyspark.sql import DataFrame, SparkSession

from ticklake import schemas
from ticklake.jobs.exchange_rates import load_rates
from ticklake.jobs.restatement import restate_rates
from ticklake.operators import rates, ticks
from ticklake.sources.snapshot import Snapshot


def fx_rates_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rates from the latest response, or alert and use the default rate if it is invalid."""
    return load_rates(Snapshot(spark, data_dir).lake(reading=["fx_responses"]))


def fx_rates_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the rates in every landed response, for auditing rate revisions."""
    decoded = rates.decode_responses(Snapshot(spark, data_dir).read("fx_responses"))
    return decoded.select("fetch_id", *schemas.FX_RATES.names)


def fx_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed response's coverage and whether it triggers the default rate fallback."""
    return rates.summarize_fetch_status(Snapshot(spark, data_dir).read("fx_responses"))


def fx_asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bronze trades at the latest rate on or before the trade date, without writing."""
    snapshot = Snapshot(spark, data_dir)
    trades = ticks.get_latest_valid_ticks(ticks.TRADES, snapshot.read("bronze_trades"))
    return rates.convert_trades(trades, snapshot.rates()).select(
        "symbol",
        "trade_id",
        "trade_date",
        "price",
        "usd_brl",
        "exchange_date",
        "price_brl",
    )


def fx_same_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert bronze trades at the same-day rate, where one exists."""
    snapshot = Snapshot(spark, data_dir)
    trades = ticks.get_latest_valid_ticks(ticks.TRADES, snapshot.read("bronze_trades"))
    return rates.convert_trades_same_day(trades, snapshot.rates()).select(
        "symbol", "trade_id", "trade_date", "price", "usd_brl", "price_brl"
    )


def trade_rate_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill, then backward-fill, missing rates in silver trades."""
    return rates.fill_missing_rates(Snapshot(spark, data_dir).read("silver_trades"))


def fx_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate silver trades that have an incorrect rate and return the old and new values."""
    lake = Snapshot(spark, data_dir).lake(
        reading=["fx_responses"], copying=["silver_trades"]
    )
    restate_rates(lake)
    return (
        lake.restatements.read()
        .join(lake.silver_trades.read(), ticks.TRADES.keys)
        .select(
            "symbol",
            "trade_id",
            "trade_date",
            "old_usd_brl",
            "old_exchange_date",
            "usd_brl",
            "exchange_date",
            "price_brl",
        )
    )

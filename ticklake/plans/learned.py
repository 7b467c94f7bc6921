"""Queries that fit machine learning models to the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs.scoring import record_scores
from ticklake.models.anomalies import score_hours
from ticklake.models.range_forecast import forecast_ranges
from ticklake.models.regimes import find_regimes
from ticklake.models.spread_regression import fit_spreads
from ticklake.models.trade_side import infer_sides
from ticklake.sources.snapshot import Snapshot


def spread_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly spread on notional and price range for each symbol."""
    return fit_spreads(*Snapshot(spark, data_dir).silver())


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly price ranges for the last five days, training on earlier days."""
    snapshot = Snapshot(spark, data_dir)
    evaluation = forecast_ranges(snapshot.read("silver_trades"))
    record_scores(snapshot.lake(), evaluation)
    return evaluation.predictions


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four market regimes, from low to high volatility."""
    return find_regimes(Snapshot(spark, data_dir).read("silver_trades"))


def trade_side_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the taker side of trades in the last five days, training on earlier days."""
    snapshot = Snapshot(spark, data_dir)
    evaluation = infer_sides(*snapshot.silver())
    record_scores(snapshot.lake(), evaluation)
    return evaluation.predictions


def feed_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anomaly scores per symbol from message rate, spread and price movement."""
    return score_hours(*Snapshot(spark, data_dir).silver())

"""Shared model utilities: hourly features, the train/test split and metric reporting."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from ticklake.functions import book, epoch

TEST_DAYS = 5

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Evaluation:
    """A model's predictions for the held-out period, with model and baseline metrics."""

    model: str
    predictions: DataFrame
    scores: dict[str, float | None]


def evaluate(
    model_name: str, predictions: DataFrame, **metric_exprs: str
) -> Evaluation:
    """Compute and log metrics given as SQL aggregate expressions over the predictions."""
    metrics = predictions.selectExpr(
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    ).first()
    logger.info("Held-out scores of %s: %s", model_name, metrics.asDict())
    return Evaluation(model_name, predictions, metrics.asDict())


def get_test_start(df: DataFrame, time_col: str, test_days: int) -> int:
    """Return the start of the last ``test_days`` calendar days in ``df``, in epoch milliseconds."""
    max_timestamp = df.agg(F.max(time_col)).first()[0] or 0
    return (max_timestamp // epoch.DAY - test_days + 1) * epoch.DAY


def aggregate_hourly_trades(trades: DataFrame) -> DataFrame:
    """Compute log price range, log notional and trade count (raw and log) per symbol and hour."""
    hour = epoch.floor_to_period("trade_timestamp", epoch.HOUR).alias("start")
    return trades.groupBy("symbol", hour).agg(
        F.expr("ln(max(price) / min(price)) AS log_range"),
        F.expr("ln(sum(price * quantity)) AS log_notional"),
        F.expr("ln(count(*)) AS log_trades"),
        F.expr("count(*) AS trade_count"),
    )


def aggregate_hourly_quotes(quotes: DataFrame) -> DataFrame:
    """Compute the quote count and mean tradable spread in basis points per symbol and hour."""
    hour = epoch.floor_to_period("quote_timestamp", epoch.HOUR).alias("start")
    return quotes.groupBy("symbol", hour).agg(
        avg(book.relative_spread()).alias("spread_bps"), count("*").alias("quote_count")
    )

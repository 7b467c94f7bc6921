"""Forecast each symbol's hourly price range from its trading history."""

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, expr, isnotnull, least, lit

from ticklake.models.evaluation import (
    TEST_DAYS,
    Evaluation,
    evaluate,
    get_test_start,
    aggregate_hourly_trades,
)
from ticklake.session import checkpoint

# Lookback windows for the trailing means, in trading hours.
HORIZONS = (1, 6, 24, 168)

_SIGNALS = {"range": "log_range", "root": "sqrt(log_range)", "activity": "log_trades"}
_PREDICTORS = [
    f"{signal}_{hours}" for signal in ("root", "activity") for hours in HORIZONS
]

# Prior ensemble weights. Trailing means are sensitive to price outliers, so they need half the
# regression's error to get the same weight.
_FORECASTER_WEIGHTS = {"pooled": 16.0} | {f"range_{hours}": 1.0 for hours in HORIZONS}

# Errors well below ten basis points are treated as equivalent.
_ERROR_FLOOR = 0.001

# Ridge penalty strength in equivalent training hours, so its effect shrinks with more data.
_PRIOR_HOURS = 10

# Clip training ranges at four standard deviations above the mean, on the square-root scale.
_CLIP_UPPER_BOUND = "pow(avg(sqrt(log_range)) + 4 * stddev_pop(sqrt(log_range)), 2)"

logger = logging.getLogger(__name__)


def forecast_ranges(trades: DataFrame, test_days: int = TEST_DAYS) -> Evaluation:
    """Train on all but the last ``test_days`` and forecast each hour of the held-out period.

    A regression pooled across symbols is ensembled with each symbol's own trailing means. Weights
    depend on per-symbol training error (Bates and Granger, 1969), so a symbol that the pooled
    model fits poorly relies more on its own history.
    """
    window = Window.partitionBy("symbol").orderBy("start")
    trailing_means = {
        f"{name}_{horizon}": avg(expr(signal)).over(window.rowsBetween(-horizon, -1))
        for name, signal in _SIGNALS.items()
        for horizon in HORIZONS
    }
    hourly = checkpoint(aggregate_hourly_trades(trades).withColumns(trailing_means))
    hourly = hourly.withColumn(
        "is_test", col("start") >= get_test_start(hourly, "start", test_days)
    )
    training_mean = hourly.filter("NOT is_test").agg(avg("log_range")).first()[0]

    forecasts = _combine_forecasts(
        _with_pooled_forecast(hourly.filter(isnotnull("range_1")))
    )
    predictions = checkpoint(
        forecasts.selectExpr(
            "symbol",
            "timestamp_millis(start) AS hour_start",
            "log_range AS actual_range",
            "range_1 AS naive_range",
            "forecast_range",
        )
    )
    rmse_template = "sqrt(avg(pow(actual_range - {}, 2)))"
    return evaluate(
        "range_forecast",
        predictions,
        model_rmse=rmse_template.format("forecast_range"),
        naive_rmse=rmse_template.format("naive_range"),
        training_mean_rmse=rmse_template.format(
            "NULL" if training_mean is None else f"{training_mean!r}D"
        ),
    )


def _with_pooled_forecast(hourly: DataFrame) -> DataFrame:
    """Add the ``pooled`` forecast from a heterogeneous autoregressive (HAR) model (Corsi, 2009).

    The model is a linear regression on trailing means over several horizons. Range predictors use
    square roots and training labels are clipped, so a price outlier dominates neither the fit nor
    later forecasts. With no training data, log a warning and use the longest trailing mean.
    """
    training = hourly.filter("NOT is_test")
    n_rows, upper_bound, stddev = training.selectExpr(
        "count(*)", _CLIP_UPPER_BOUND, "stddev_pop(log_range)"
    ).first()
    if n_rows == 0:
        logger.warning(
            "No hour to fit the range regression on; forecasting by trailing means."
        )
        return hourly.withColumn("pooled", col(f"range_{HORIZONS[-1]}"))
    assembler = VectorAssembler(inputCols=_PREDICTORS, outputCol="features")
    labelled = training.withColumn("label", least("log_range", lit(upper_bound)))
    # Spark divides the penalty by the label's standard deviation.
    regression = LinearRegression(
        solver="normal", regParam=stddev * _PRIOR_HOURS / n_rows
    )
    model = regression.fit(assembler.transform(labelled))
    predictions = model.transform(assembler.transform(hourly))
    return predictions.withColumn("pooled", expr("greatest(prediction, 0)"))


def _combine_forecasts(hourly: DataFrame) -> DataFrame:
    """Return test rows with ``forecast_range``, scaling prior weights by 1 / training MAE ** 4."""
    priors = {f"{name}_weight": prior for name, prior in _FORECASTER_WEIGHTS.items()}
    weight_exprs = (
        expr(
            f"{prior} / pow(avg(abs({name} - log_range)) + {_ERROR_FLOOR}, 4) AS {name}_weight"
        )
        for name, prior in _FORECASTER_WEIGHTS.items()
    )
    symbol_weights = hourly.filter("NOT is_test").groupBy("symbol").agg(*weight_exprs)
    weighted_sum = " + ".join(f"{name} * {name}_weight" for name in _FORECASTER_WEIGHTS)
    return (
        hourly.filter("is_test")
        .join(symbol_weights, "symbol", "left")
        .fillna(priors)
        .withColumn(
            "forecast_range", expr(f"({weighted_sum}) / ({' + '.join(priors)})")
        )
    )

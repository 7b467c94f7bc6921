"""Per-symbol regression of hourly spread on traded notional and price range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, isnotnull

from ticklake.functions.stats import RELATIVE_TOLERANCE, has_variance
from ticklake.models.evaluation import aggregate_hourly_quotes, aggregate_hourly_trades


def fit_spreads(trades: DataFrame, quotes: DataFrame, min_hours: int = 10) -> DataFrame:
    """Fit OLS per symbol. Estimates are null if the system is singular or the spread is constant.

    With two predictors the normal equations have a closed-form solution in terms of covariances,
    so all symbols are fitted in a single aggregation.
    """
    hourly = (
        aggregate_hourly_trades(trades)
        .join(
            aggregate_hourly_quotes(quotes).filter(isnotnull("spread_bps")),
            ["symbol", "start"],
        )
        .selectExpr("symbol", "spread_bps AS y", "log_notional AS v", "log_range AS r")
    )
    moments = hourly.groupBy("symbol").agg(
        count("*").alias("hour_count"),
        (
            has_variance(col("y")) & has_variance(col("v")) & has_variance(col("r"))
        ).alias("all_vary"),
        *(avg(name).alias(f"mean_{name}") for name in "yvr"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("vv", "rr", "vr", "vy", "ry", "yy")
        ),
    )
    determinant = f"if(all_vary AND vv * rr - vr * vr > vv * rr * {RELATIVE_TOLERANCE}, vv * rr - vr * vr, NULL)"
    fitted = moments.filter(col("hour_count") >= min_hours).withColumns(
        {
            "volume_coef": expr(f"(vy * rr - ry * vr) / {determinant}"),
            "range_coef": expr(f"(ry * vv - vy * vr) / {determinant}"),
        }
    )
    return fitted.selectExpr(
        "symbol",
        "hour_count",
        "mean_y - volume_coef * mean_v - range_coef * mean_r AS intercept",
        "volume_coef",
        "range_coef",
        "try_divide(volume_coef * vy + range_coef * ry, yy) AS r_squared",
    )

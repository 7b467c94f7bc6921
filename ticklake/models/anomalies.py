"""Hourly anomaly detection against each symbol's own baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lead,
    least,
    lit,
)

from ticklake.functions import epoch
from ticklake.models.evaluation import aggregate_hourly_quotes, aggregate_hourly_trades
from ticklake.operators.rows import explode_range
from ticklake.session import checkpoint

# Monitored signals, log-scaled so that relative changes are comparable across symbols.
SIGNALS = {
    "rate": "ln(1 + message_count)",
    "spread": "ln(1 + spread_bps)",
    "movement": "ln(1 + range_bps)",
}

# Standard deviations between the first and the ninth decile of a normal distribution.
_INTERDECILE_RANGE_SIGMAS = 2.5631

# With zero variance any change would get an infinite score, so deviations are floored at 10%.
# The message rate's deviation is also floored at the Poisson noise, 1 / sqrt(count).
_MIN_DEVIATIONS = {
    "rate": "greatest(0.1, exp(-rate[1] / 2))",
    "spread": "0.1",
    "movement": "0.1",
}

# A gap longer than this many hours ends an activity session.
_LONG_PERIOD_HOURS = 24

# Sessions with fewer active hours are treated as outliers, unless the symbol has no longer session.
_STEADY_HOURS = 6


def score_hours(
    trades: DataFrame, quotes: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Score every hour from a symbol's first tick to its last, including hours with no ticks.

    Each signal gets a robust z-score: the baseline is the symbol's median and the standard
    deviation is estimated from deciles, so anomalies barely affect either. Message rates are
    anomalous in both directions, spreads and price movements only when high. ``anomaly_score``
    is the most extreme of the three scores and ``cause`` identifies it.

    A gap of over a day is collapsed into one row spanning ``hour_count`` hours. Such gaps and the
    isolated ticks beyond them, like a trade dated 1970, are scored but excluded from the baseline.
    """
    periods = checkpoint(_build_scoring_periods(trades, quotes))
    hourly = periods.drop("is_typical")
    baseline_periods = periods.filter("is_typical")
    baselines = baseline_periods.groupBy("symbol").agg(
        *(
            expr(f"approx_percentile({signal}, array(0.1, 0.5, 0.9)) AS {name}")
            for name, signal in SIGNALS.items()
        )
    )
    scored = hourly.join(baselines, "symbol").selectExpr(
        *hourly.columns,
        *(
            f"({signal} - {name}[1]) / greatest(({name}[2] - {name}[0]) / {_INTERDECILE_RANGE_SIGMAS}, "
            f"{_MIN_DEVIATIONS[name]}) AS {name}_score"
            for name, signal in SIGNALS.items()
        ),
    )
    max_score = greatest(F.abs("rate_score"), "spread_score", "movement_score")
    return scored.withColumn("anomaly_score", max_score).selectExpr(
        "*",
        f"anomaly_score > {threshold} AS is_anomaly",
        f"""CASE WHEN anomaly_score <= {threshold} THEN NULL
                 WHEN anomaly_score = rate_score THEN 'burst'
                 WHEN anomaly_score = -rate_score THEN 'lull'
                 WHEN anomaly_score = spread_score THEN 'wide_spread'
                 ELSE 'price_move' END AS cause""",
    )


def _build_scoring_periods(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return active hours and the gaps between them, with ``is_typical`` marking baseline rows."""
    window = Window.partitionBy("symbol").orderBy("start")
    gap_hours = (lead("start").over(window) - col("start")) / epoch.HOUR - 1
    session_id = count_if("is_long").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_session_hours = F.max("stretch_hours").over(Window.partitionBy("symbol"))
    active_hours = (
        aggregate_hourly_trades(trades)
        .join(aggregate_hourly_quotes(quotes), ["symbol", "start"], "full")
        .withColumn("pause", coalesce(gap_hours.cast("long"), lit(0)))
        .withColumn("is_long", col("pause") > _LONG_PERIOD_HOURS)
        .withColumn("stretch", session_id)
        .withColumn(
            "stretch_hours", count("*").over(Window.partitionBy("symbol", "stretch"))
        )
        .withColumn(
            "is_steady",
            col("stretch_hours") >= least(max_session_hours, lit(_STEADY_HOURS)),
        )
    )
    n_gap_rows = expr("if(is_long, 1, pause)")
    return explode_range(active_hours, "step", lit(0), n_gap_rows).selectExpr(
        "symbol",
        f"timestamp_millis(start + step * {epoch.HOUR}) AS hour_start",
        "if(step > 0 AND is_long, pause, 1) AS hour_count",
        "if(step = 0, coalesce(trade_count, 0) + coalesce(quote_count, 0), 0) AS message_count",
        "if(step = 0, spread_bps, NULL) AS spread_bps",
        "if(step = 0, 10000 * log_range, NULL) AS range_bps",
        "is_steady AND NOT (step > 0 AND is_long) AS is_typical",
    )

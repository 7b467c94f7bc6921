"""Price change, volatility and downside risk metrics in USD and BRL.

All metrics are based on closing prices, so work after the first aggregation scales with the time
range rather than the trade count. Minute series are scanned in slices; a symbol's hourly or daily
series (8,760 or 365 rows a year) is small enough for a regular window.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    row_number,
    sort_array,
    stddev_samp,
    struct,
    when,
)

from ticklake.functions import epoch
from ticklake.functions.stats import log_ratio
from ticklake.operators import series
from ticklake.operators.candles import build_bars, with_trade_dt
from ticklake.operators.rates import with_rate
from ticklake.session import checkpoint

# Weights up to e to this power, and their inverses, cannot overflow or underflow a double.
_SAFE_EXPONENT = 400


def compute_closes(trades: DataFrame, width: int, *columns: str) -> DataFrame:
    """Compute the given candle columns per symbol and period, and checkpoint them for reuse."""
    return checkpoint(build_bars(trades, width).select("symbol", "start", *columns))


def _unpivot_by_currency(bars: DataFrame) -> DataFrame:
    """Unpivot to one row per symbol, period and currency, keeping only positive closes."""
    renamed = bars.withColumnsRenamed({"close": "usd", "close_brl": "brl"})
    unpivoted = renamed.unpivot(
        ["symbol", "start"], ["usd", "brl"], "currency", "close"
    )
    return unpivoted.filter("close > 0")


def price_change(trades: DataFrame, lookback_ms: int = epoch.DAY) -> DataFrame:
    """Compare each symbol's latest close with its last close at least ``lookback_ms`` earlier."""
    minute_closes = compute_closes(trades, epoch.MINUTE, "close", "close_brl")
    candle = "struct(start, close, close_brl)"
    latest = minute_closes.groupBy("symbol").agg(expr(f"max({candle}) AS now"))
    close_pairs = (
        minute_closes.join(latest, "symbol")
        .groupBy("symbol", "now")
        .agg(
            expr(
                f"max(if(start <= now.start - {lookback_ms}, {candle}, NULL)) AS prior"
            )
        )
    )
    return close_pairs.selectExpr(
        "symbol",
        "timestamp_millis(now.start) AS trade_dt",
        "now.close",
        "now.close_brl",
        "timestamp_millis(prior.start) AS prior_dt",
        "now.close - prior.close AS change_usd",
        "try_divide(100 * (now.close - prior.close), prior.close) AS change_usd_pct",
        "now.close_brl - prior.close_brl AS change_brl",
        "try_divide(100 * (now.close_brl - prior.close_brl), prior.close_brl) AS change_brl_pct",
    )


def weekly_volatility(trades: DataFrame) -> DataFrame:
    """Compute the sample standard deviation of minute log returns per symbol, week and currency."""
    lagged = series.scan_periods(
        compute_closes(trades, epoch.MINUTE, "close", "close_brl"),
        ["symbol"],
        "start",
        before=series.previous_value(struct("close", "close_brl")),
    )
    usd_return = log_ratio(col("close"), col("before.close"))
    brl_return = log_ratio(col("close_brl"), col("before.close_brl"))
    day = epoch.period_index("start", epoch.DAY)
    week_start = epoch.epoch_day_to_date(day - epoch.days_since_monday(day))
    return lagged.groupBy("symbol", week_start.alias("week_start")).agg(
        count(usd_return).alias("usd_return_count"),
        count(brl_return).alias("brl_return_count"),
        stddev_samp(usd_return).alias("volatility_usd"),
        stddev_samp(brl_return).alias("volatility_brl"),
    )


def ewma_volatility(trades: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute minute volatility from ``variance = decay * previous + (1 - decay) * return**2``.

    The recurrence is linear, so within a block of minutes it has a closed form: a running sum of
    weighted terms, plus the block's decayed initial variance. Only the initial variances, one per
    block, are computed sequentially. No term is negative, so there is no catastrophic cancellation.
    """
    if not 0 < decay < 1:
        raise ValueError(f"decay must lie strictly between 0 and 1, not {decay}")
    block_minutes = max(1, min(7 * 24 * 60, int(_SAFE_EXPONENT / -math.log(decay))))
    lagged = series.scan_periods(
        compute_closes(trades, epoch.MINUTE, "close"),
        ["symbol"],
        "start",
        before=series.previous_value("close"),
        number=series.running_sum(lit(1)),
    )
    returns = lagged.filter("number > 1").select(
        "symbol",
        "start",
        epoch.period_index("start", block_minutes * epoch.MINUTE).alias("block"),
        log_ratio(col("close"), col("before")).alias("log_return"),
        when(col("number") == 2, 1.0).otherwise(1 - decay).alias("weight"),
    )

    block_window = Window.partitionBy("block", "symbol").orderBy("start")
    weighted_sum = expr("sum(weight * log_return * log_return / kept)").over(
        block_window
    )
    decayed = returns.withColumn("kept", F.pow(decay, row_number().over(block_window)))
    partial_variances = checkpoint(
        decayed.withColumn("added", weighted_sum * col("kept"))
    )
    block_summaries = partial_variances.groupBy("block", "symbol").agg(
        expr("max_by((block, kept, added), start) AS step")
    )
    initial_variances = (
        block_summaries.groupBy("symbol")
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            "symbol",
            """inline(arrays_zip(steps.block, aggregate(steps, array(0D), (so_far, step) ->
                   array_append(so_far, element_at(so_far, -1) * step.kept + step.added)
               ))) AS (block, opening)""",
        )
    )
    return with_trade_dt(
        partial_variances.join(initial_variances, ["block", "symbol"])
    ).selectExpr(
        "symbol", "trade_dt", "log_return", "sqrt(opening * kept + added) AS volatility"
    )


def max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute the largest peak-to-trough decline in minute closes per symbol and currency."""
    # Negate timestamps so that the struct max breaks ties by earliest time.
    with_peaks = series.scan_periods(
        _unpivot_by_currency(
            compute_closes(trades, epoch.MINUTE, "close", "close_brl")
        ),
        ["symbol", "currency"],
        "start",
        peak=series.running_max(expr("struct(close, -start AS earliness)")),
    )
    drawdown = "struct(1 - close / peak.close AS depth, -start AS earliness, peak)"
    max_drawdowns = with_peaks.groupBy("symbol", "currency").agg(
        expr(f"max({drawdown}) AS fall")
    )
    return max_drawdowns.selectExpr(
        "symbol",
        "currency",
        "fall.depth AS max_drawdown",
        "timestamp_millis(-fall.peak.earliness) AS peak_dt",
        "timestamp_millis(-fall.earliness) AS trough_dt",
    )


def value_at_risk(trades: DataFrame, recurrence_interval: int = 20) -> DataFrame:
    """Compute the historical value at risk (VaR) of hourly returns per symbol and currency.

    The tail probability is ``1 / recurrence_interval``. ``shortfall_return`` is the expected
    shortfall, the mean of the returns in that tail.
    """
    series_window = Window.partitionBy("symbol", "currency")
    previous_bar = lag(struct("start", "close")).over(series_window.orderBy("start"))
    returns = (
        _unpivot_by_currency(build_bars(trades, epoch.HOUR))
        .withColumn("before", previous_bar)
        .filter(f"start - before.start = {epoch.HOUR}")
        .selectExpr("symbol", "currency", "close / before.close - 1 AS change")
    )
    ranked = returns.withColumns(
        {
            "place": row_number().over(series_window.orderBy("change")),
            "return_count": count("*").over(series_window),
        }
    )
    return (
        ranked.filter(col("place") <= ceil(col("return_count") / recurrence_interval))
        .groupBy("symbol", "currency", "return_count")
        .agg(
            expr("max(change) AS var_return"),
            expr("least(avg(change), max(change)) AS shortfall_return"),
        )
    )


def fx_impact(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Decompose each symbol's daily BRL log return into USD price and FX components."""
    daily_bars = build_bars(trades, epoch.DAY).withColumn(
        "trade_date", epoch.utc_date("start")
    )
    bars_with_rate = with_rate(
        daily_bars, rates, epoch.period_index("start", epoch.DAY)
    )
    columns = ["trade_date", "close", "usd_brl"]
    lagged = bars_with_rate.withColumn(
        "before",
        lag(struct(*columns)).over(Window.partitionBy("symbol").orderBy("start")),
    )
    return lagged.select(
        "symbol",
        *columns,
        col("before.trade_date").alias("previous_date"),
        log_ratio(col("close"), col("before.close")).alias("return_usd"),
        log_ratio(col("usd_brl"), col("before.usd_brl")).alias("return_fx"),
    ).withColumn("return_brl", expr("return_usd + return_fx"))

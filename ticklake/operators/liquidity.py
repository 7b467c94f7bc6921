"""Spread and order book metrics computed from silver quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnotnull, struct, when

from ticklake.functions import book, epoch
from ticklake.operators import series
from ticklake.operators.quantiles import sketched_quantiles
from ticklake.operators.rows import explode_range

DAILY = ("partition_date",)
HOURLY = ("partition_date", "partition_hour")

_ORDER = ("quote_timestamp", "update_id")


def bucket_by_interval(interval: str) -> list[Column]:
    """Return a ``market_metrics`` period that buckets quote time by an interval such as ``5m``."""
    width = epoch.interval_to_millis(interval)
    return [epoch.period_start("quote_timestamp", width).alias("period_start")]


def market_metrics(
    quotes: DataFrame, period: Sequence[Column | str] = DAILY
) -> DataFrame:
    """Compute unweighted spread and price statistics per symbol and period."""
    return quotes.groupBy("symbol", *period).agg(
        # Clamp the mean: floating-point error could put it outside [min, max] for equal spreads.
        expr("least(greatest(avg(spread), min(spread)), max(spread))").alias(
            "avg_spread"
        ),
        F.max("spread").alias("max_spread"),
        F.min("spread").alias("min_spread"),
        avg("best_bid_price").alias("avg_bid_price"),
        avg("best_ask_price").alias("avg_ask_price"),
        count("*").alias("ticker_count"),
    )


def time_weighted_spread(quotes: DataFrame) -> DataFrame:
    """Compute each symbol's daily mean tradable spread, weighted by quote duration."""
    tradable_spread = when(book.is_tradable(), col("spread")).alias("spread")
    with_end_time = series.scan(
        quotes.select("symbol", *_ORDER, tradable_spread),
        ["symbol"],
        _ORDER,
        until=series.next_value("quote_timestamp"),
    )
    daily_segments = explode_range(
        with_end_time.filter("spread IS NOT NULL AND until > quote_timestamp"),
        "day",
        epoch.period_index("quote_timestamp", epoch.DAY),
        epoch.period_index(col("until") - 1, epoch.DAY),
    )
    duration_ms = expr(
        f"least(until, (day + 1) * {epoch.DAY}) - greatest(quote_timestamp, day * {epoch.DAY})"
    )
    totals = daily_segments.groupBy("symbol", "day").agg(
        F.sum(duration_ms).alias("covered_ms"),
        (F.sum(duration_ms * col("spread")) / F.sum(duration_ms)).alias(
            "weighted_spread"
        ),
    )
    return totals.select(
        "symbol",
        epoch.epoch_day_to_date("day").alias("quote_date"),
        "covered_ms",
        "weighted_spread",
    )


def find_crossed_episodes(quotes: DataFrame) -> DataFrame:
    """Find each run of consecutive crossed quotes and the time an uncrossed quote ended it."""
    crossed_spread = when(book.is_crossed(), col("spread")).alias("crossed_by")
    is_crossed = isnotnull("crossed_by")
    sort_key = struct(*_ORDER)
    # The preceding uncrossed quote is the group key for a run's quotes and the quote that ends it.
    with_run_key = series.scan(
        quotes.select("symbol", *_ORDER, crossed_spread),
        ["symbol"],
        _ORDER,
        run=series.previous_value(when(~is_crossed, sort_key)),
        after_crossed=series.previous_value(is_crossed),
    )
    runs = (
        with_run_key.filter(is_crossed | col("after_crossed"))
        .drop("after_crossed")
        .distinct()
        .groupBy("symbol", "run")
        .agg(
            F.min(sort_key).alias("first"),
            count("crossed_by").alias("quote_count"),
            F.min("crossed_by").alias("worst_spread"),
            F.max(when(~is_crossed, col("quote_timestamp"))).alias("end_timestamp"),
        )
    )
    return runs.selectExpr(
        "symbol",
        "first.quote_timestamp AS start_timestamp",
        "first.update_id AS first_update_id",
        "quote_count",
        "worst_spread",
        "end_timestamp",
        "end_timestamp - first.quote_timestamp AS duration_ms",
    )


def spread_quantiles(quotes: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 relative spreads per symbol, by day and over ``ALL`` days."""
    relative_spreads = quotes.filter(book.is_tradable()).withColumn(
        "bps", book.relative_spread()
    )
    probabilities = {"p50_bps": 0.5, "p90_bps": 0.9, "p99_bps": 0.99}
    estimates = sketched_quantiles(
        relative_spreads, ["symbol", "partition_date"], "bps", probabilities
    )
    return estimates.withColumnRenamed("value_count", "quote_count")

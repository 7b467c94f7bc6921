"""Correlations of symbols with liquidity, the exchange rate and each other."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    pmod,
    regr_count,
    stddev_samp,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ticklake.functions import epoch
from ticklake.functions.stats import RELATIVE_TOLERANCE, clamp, log_ratio, pearson
from ticklake.operators.candles import build_bars
from ticklake.operators.rates import with_rate
from ticklake.operators.risk import compute_closes
from ticklake.operators.rows import explode_range
from ticklake.session import checkpoint, parallelism

# One task multiplies two blocks of about this many symbols over at most this many hours.
BLOCK_SYMBOLS = 256
BLOCK_HOURS = 4_096


def market_correlation(
    trades: DataFrame, metrics: DataFrame, rates: DataFrame, min_days: int = 3
) -> DataFrame:
    """Per symbol, correlate daily return, volume and volatility with spread and rate change."""
    minute_bars = build_bars(trades).withColumn(
        "day", epoch.period_index("start", epoch.DAY)
    )
    previous_close = lag("close").over(
        Window.partitionBy("day", "symbol").orderBy("start")
    )
    daily_stats = (
        minute_bars.withColumn("step", log_ratio(col("close"), previous_close))
        .groupBy("day", "symbol")
        .agg(
            max_by("close", "start").alias("close"),
            F.sum("volume").alias("volume"),
            stddev_samp("step").alias("volatility"),
        )
    )
    previous_day = Window.partitionBy("symbol").orderBy("day").rangeBetween(-1, -1)
    daily_stats = daily_stats.withColumn(
        "return", col("close") / F.max("close").over(previous_day) - 1
    )

    for name, day in (("rate", col("day")), ("rate_before", col("day") - 1)):
        with_fx_rate = with_rate(
            daily_stats, rates, day, default_rate=None, look_ahead=False
        )
        daily_stats = with_fx_rate.withColumnRenamed("usd_brl", name).drop(
            "exchange_date"
        )
    spreads = metrics.select(
        "symbol", epoch.date_to_epoch_day("partition_date").alias("day"), "avg_spread"
    )
    features = daily_stats.join(spreads, ["symbol", "day"], "left").withColumns(
        {
            "spread": col("avg_spread"),
            "rate_change": try_divide("rate", "rate_before") - 1,
        }
    )

    measures = ["return", "volume", "volatility"]
    drivers = ["spread", "rate_change"]
    by_measure = features.unpivot(["symbol", *drivers], measures, "measure", "x")
    pairs = by_measure.unpivot(["symbol", "measure", "x"], drivers, "driver", "y")
    day_count = regr_count("y", "x")
    return pairs.groupBy("symbol", "measure", "driver").agg(
        day_count.alias("day_count"),
        when(day_count >= min_days, pearson(col("x"), col("y"))).alias("correlation"),
    )


def compute_hourly_closes(trades: DataFrame) -> DataFrame:
    """Compute hourly closing prices for ``symbol_correlation`` and ``correlation_groups``."""
    return compute_closes(trades, epoch.HOUR, "close")


def symbol_correlation(
    hourly_closes: DataFrame,
    min_hours: int = 24,
    block_symbols: int = BLOCK_SYMBOLS,
    block_hours: int = BLOCK_HOURS,
) -> DataFrame:
    """Compute the correlation matrix of hourly log returns, as one row per symbol pair.

    A symbol has a return for every hour after its first traded hour through its last, with zero
    for hours without trades. A self-join on the hour would produce symbols^2 x hours rows, so the
    required sums are computed as matrix products instead, in tiles of bounded size.
    """
    vectors = checkpoint(_build_return_vectors(hourly_closes, block_hours))
    num_symbols, num_chunks = vectors.agg(
        count_distinct("symbol"), count_distinct("chunk")
    ).first()
    num_blocks = max(1, math.ceil(num_symbols / block_symbols))
    tiles = (
        vectors.withColumn("block", pmod(xxhash64("symbol"), lit(num_blocks)))
        .withColumn("other", expr(f"explode(sequence(0L, {num_blocks - 1}L))"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    # Tiles are small in bytes but costly to compute, so they must not be coalesced by size.
    tile_keys = ["chunk", "low", "high"]
    num_partitions = min(
        parallelism(hourly_closes.sparkSession), num_blocks**2 * max(num_chunks, 1)
    )
    # The count and the sums of returns, squares and cross products over a pair's overlapping hours.
    sum_columns = ["n", "a", "b", "aa", "bb", "ab"]
    schema = "symbol_a string, symbol_b string, " + ", ".join(
        f"{name} double" for name in sum_columns
    )
    totals = (
        tiles.repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(_make_tile_multiplier(block_hours), schema)
        .groupBy("symbol_a", "symbol_b")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
    )
    sum_sq_dev_a = "(aa - a * a / n)"
    sum_sq_dev_b = "(bb - b * b / n)"
    coefficient = expr(
        f"""CASE WHEN {sum_sq_dev_a} > aa * {RELATIVE_TOLERANCE} AND {sum_sq_dev_b} > bb * {RELATIVE_TOLERANCE}
                 THEN (ab - a * b / n) / sqrt({sum_sq_dev_a} * {sum_sq_dev_b}) END"""
    )
    return totals.filter(col("n") >= min_hours).select(
        "symbol_a",
        "symbol_b",
        col("n").cast("long").alias("hour_count"),
        clamp(coefficient, -1.0, 1.0).alias("correlation"),
    )


def _build_return_vectors(hourly_closes: DataFrame, block_hours: int) -> DataFrame:
    """Build a sparse return vector per symbol and chunk of hours, with the range it covers."""
    with_hour = hourly_closes.withColumn(
        "hour", epoch.period_index("start", epoch.HOUR)
    )
    with_previous = with_hour.withColumn(
        "before",
        lag(struct("hour", "close")).over(Window.partitionBy("symbol").orderBy("hour")),
    )
    segments = explode_range(
        with_previous,
        "chunk",
        epoch.period_index(col("before.hour") + 1, block_hours),
        epoch.period_index("hour", block_hours),
    ).selectExpr(
        "symbol",
        "chunk",
        f"greatest(before.hour + 1 - chunk * {block_hours}, 0) AS first",
        f"least(hour - chunk * {block_hours}, {block_hours - 1}) AS last",
        f"if(hour < (chunk + 1) * {block_hours}, ln(close / before.close), 0) AS change",
    )
    return segments.groupBy("symbol", "chunk").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        collect_list(struct("last", "change")).alias("changes"),
    )


def _make_tile_multiplier(block_hours: int):
    """Return the per-tile UDF. Closures are pickled by value, so workers don't need this package."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("symbol").combine_chunks()
        columns = {
            name: tile[name].to_numpy()
            for name in ("first", "last", "block", "low", "high")
        }
        hours = np.arange(block_hours)
        valid_mask = (columns["first"][:, None] <= hours) & (
            hours <= columns["last"][:, None]
        )
        valid_mask = valid_mask.astype(float)
        changes = tile["changes"].chunk(0)
        hour_indices, values = (
            field.to_numpy() for field in changes.flatten().flatten()
        )
        returns = np.zeros_like(valid_mask)
        returns[changes.value_parent_indices().to_numpy(), hour_indices] = values

        counts = valid_mask @ valid_mask.T
        # To avoid double counting, emit same-block pairs only from that block's diagonal tile.
        in_tile = (
            np.add.outer(columns["block"], columns["block"])
            == columns["low"] + columns["high"]
        )
        a, b = np.nonzero(np.triu(in_tile & (counts > 0), k=1))
        sums = returns @ valid_mask.T
        sums_of_squares = returns**2 @ valid_mask.T
        return pa.table(
            {
                "symbol_a": tile["symbol"].take(a),
                "symbol_b": tile["symbol"].take(b),
                "n": counts[a, b],
                "a": sums[a, b],
                "b": sums[b, a],
                "aa": sums_of_squares[a, b],
                "bb": sums_of_squares[b, a],
                "ab": (returns @ returns.T)[a, b],
            }
        )

    return multiply_tile


def correlation_groups(hourly_closes: DataFrame, correlations: DataFrame) -> DataFrame:
    """Link each symbol to its most correlated ``partner`` and label the connected components."""
    # Coefficients equal to 12 decimal places are ties, broken by symbol order.
    partners = checkpoint(
        correlations.filter("correlation > 0")
        .selectExpr(
            "-bround(correlation, 12) AS distance",
            "stack(2, symbol_a, symbol_b, symbol_b, symbol_a) AS (symbol, partner)",
        )
        .groupBy("symbol")
        .agg(F.min(struct("distance", "partner"))["partner"].alias("partner"))
    )
    members = (
        hourly_closes.select("symbol")
        .distinct()
        .join(_with_root(partners), "symbol", "left")
        .withColumn("root", coalesce("root", "symbol"))
    )
    groups = members.groupBy("root").agg(
        F.min("symbol").alias("group_id"), count("*").alias("group_size")
    )
    return members.join(groups, "root").drop("root")


def _with_root(partners: DataFrame) -> DataFrame:
    """Add the ``root`` of each symbol's partner chain, found by pointer jumping.

    Correlation never decreases along a chain, so it ends in a pair of mutual partners. The one
    that sorts first is the root. Each iteration doubles the distance that the pointers cover.
    """

    def follow_pointers(pointers: DataFrame) -> DataFrame:
        return pointers.join(
            pointers.selectExpr("symbol AS root", "root AS beyond"), "root"
        )

    pointers = follow_pointers(partners.withColumn("root", col("partner"))).selectExpr(
        "symbol",
        "partner",
        "if(beyond = symbol, least(symbol, partner), beyond) AS root",
    )
    while True:
        updated = checkpoint(
            follow_pointers(pointers).selectExpr(
                "symbol", "partner", "beyond AS root", "beyond != root AS moved"
            )
        )
        pointers = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return pointers

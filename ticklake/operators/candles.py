"""Open, high, low, close and volume candles in USD and BRL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    shiftright,
    timestamp_millis,
    unix_millis,
)

from ticklake import schemas
from ticklake.functions import epoch
from ticklake.operators import series
from ticklake.operators.rows import explode_range
from ticklake.operators.trailing import trailing
from ticklake.session import checkpoint, parallelism

KEYS = ["symbol", "trade_dt"]


def build_bars(trades: DataFrame, width: int = epoch.MINUTE) -> DataFrame:
    """Aggregate trades into one candle per symbol and ``width`` ms period, with ``start`` in ms.

    Open and close prices follow ``(trade_timestamp, trade_id)`` order. Ordering by that pair would
    make Spark sort every trade, so the time within the period and the low bits of the id are
    packed into one long, which allows hash aggregation. The id's high bits, nearly always constant
    within a period, become a grouping key, and the resulting partial candles are then merged.
    """
    id_bits = 63 - (width - 1).bit_length()
    rank_sql = f"shiftleft(pmod(trade_timestamp, {width}), {id_bits}) | (trade_id & {2**id_bits - 1})"
    partial_candles = (
        trades.withColumns(
            {
                "start": epoch.floor_to_period("trade_timestamp", width),
                "_id_high": shiftright("trade_id", id_bits),
                "_rank": expr(rank_sql),
            }
        )
        .groupBy("start", "symbol", "_id_high")
        .agg(
            expr(f"shiftright(min(_rank), {id_bits}) AS _opened"),
            expr(f"shiftright(max(_rank), {id_bits}) AS _closed"),
            *_ohlc_aggregates(opened="_rank", closed="_rank", from_trades=True),
            expr("sum(quantity) AS volume"),
            expr("count(*) AS trade_count"),
        )
    )
    return _merge_candles(
        partial_candles,
        ["start", "symbol"],
        "(_opened, _id_high)",
        "(_closed, _id_high)",
    )


def _ohlc_aggregates(opened: str, closed: str, from_trades: bool) -> list[Column]:
    """Return OHLC aggregate expressions in both currencies, over trades or finer candles."""
    templates = {
        "open": f"min_by({{}}, {opened})",
        "high": "max({})",
        "low": "min({})",
        "close": f"max_by({{}}, {closed})",
    }
    return [
        expr(
            f"{template.format(('price' if from_trades else name) + suffix)} AS {name}{suffix}"
        )
        for suffix in ("", "_brl")
        for name, template in templates.items()
    ]


def _merge_candles(
    candles: DataFrame, keys: Sequence[Column | str], opened: str, closed: str
) -> DataFrame:
    return candles.groupBy(*keys).agg(
        *_ohlc_aggregates(opened, closed, from_trades=False),
        expr("sum(volume) AS volume"),
        expr("sum(trade_count) AS trade_count"),
    )


def with_trade_dt(df: DataFrame) -> DataFrame:
    """Replace ``start`` with the ``trade_dt`` timestamp used by published candles."""
    return df.withColumn("trade_dt", timestamp_millis("start")).drop("start")


def build_candles(trades: DataFrame, interval: str = "1m") -> DataFrame:
    """Build candles in the published schema, each covering ``[trade_dt, trade_dt + interval)``."""
    return with_trade_dt(build_bars(trades, epoch.interval_to_millis(interval))).select(
        *schemas.CANDLES.names
    )


def resample(candles: DataFrame, intervals: Sequence[str]) -> DataFrame:
    """Roll published candles up to each of the coarser ``intervals``, in one pass."""
    intervals_sql = ", ".join(
        f"('{name}', {epoch.interval_to_millis(name)}L)"
        for name in dict.fromkeys(intervals)
    )
    exploded = candles.selectExpr(
        "*",
        "unix_millis(trade_dt) AS _start",
        f"inline(array({intervals_sql})) AS (candle_interval, _width)",
    )
    bucket = expr("timestamp_millis(_start - pmod(_start, _width))").alias("trade_dt")
    merged = _merge_candles(
        exploded, ["candle_interval", "symbol", bucket], "_start", "_start"
    )
    return merged.select("candle_interval", *schemas.CANDLES.names)


def build_gap_filled_candles(trades: DataFrame, interval: str) -> DataFrame:
    """Build USD candles from each symbol's first to last trade, forward-filling the close in gaps."""
    width = epoch.interval_to_millis(interval)
    price_columns = ["open", "high", "low", "close"]
    bars = checkpoint(
        build_bars(trades, width).select(
            "symbol", "start", *price_columns, "volume", "trade_count"
        )
    )
    spans = series.scan_periods(
        bars, ["symbol"], "start", next_start=series.next_value("start")
    )
    empty_periods = expr(f"coalesce((next_start - start) div {width} - 1, 0)")
    num_partitions = parallelism(trades.sparkSession)
    return explode_range(
        spans, "step", lit(0), empty_periods, num_partitions
    ).selectExpr(
        "symbol",
        f"timestamp_millis(start + step * {width}) AS trade_dt",
        *(f"if(step = 0, {name}, close) AS {name}" for name in price_columns),
        *(f"if(step = 0, {name}, 0) AS {name}" for name in ("volume", "trade_count")),
        "step > 0 AS is_filled",
    )


def with_series_position(candles: DataFrame) -> DataFrame:
    """Add ``series_position``, a global 1-based row number ordered by symbol and then time."""
    with_start = checkpoint(candles.withColumn("start", unix_millis("trade_dt")))
    numbered = series.scan(
        with_start, [], ["symbol", "start"], series_position=series.running_sum(lit(1))
    )
    return numbered.select(*schemas.CANDLE_SERIES.names)


def compute_rolling_24h_stats(trades: DataFrame) -> DataFrame:
    """Compute trailing 24-hour high, low, volume, trade count and VWAP per minute with trades."""
    minute = epoch.floor_to_period("trade_timestamp", epoch.MINUTE).alias("start")
    minute_stats = trades.groupBy("symbol", minute).agg(
        F.max("price").alias("high_24h"),
        F.min("price").alias("low_24h"),
        F.sum("quantity").alias("volume_24h"),
        count("*").alias("trades_24h"),
        expr("sum(price * quantity)").alias("notional"),
    )
    rolling_stats = trailing(
        minute_stats,
        ["symbol"],
        "start",
        epoch.DAY,
        sums=["volume_24h", "trades_24h", "notional"],
        highs=["high_24h"],
        lows=["low_24h"],
    )
    with_vwap = with_trade_dt(rolling_stats).withColumn(
        "vwap_24h", expr("notional / volume_24h")
    )
    return with_vwap.select(
        *KEYS, "high_24h", "low_24h", "volume_24h", "trades_24h", "vwap_24h"
    )


def with_daily_metrics(candles: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join daily spread metrics to candles on symbol and UTC date."""
    with_date = candles.withColumn(
        "partition_date", epoch.utc_date(unix_millis("trade_dt"))
    )
    joined = with_date.join(metrics, ["symbol", "partition_date"], "left")
    return joined.select(*schemas.CANDLES.names, *metrics.drop("symbol").columns)

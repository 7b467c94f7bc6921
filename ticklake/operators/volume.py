"""Trading volume and notional aggregations over silver trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    try_divide,
    when,
)

from ticklake.functions import epoch
from ticklake.operators import series
from ticklake.operators.quantiles import ALL
from ticklake.session import checkpoint


def _volume_aggregates() -> list[Column]:
    return [
        expr("count(*) AS trade_count"),
        expr("sum(quantity) AS volume"),
        expr("sum(price * quantity) AS notional_usd"),
        expr("sum(price_brl * quantity) AS notional_brl"),
    ]


def aggregate_by_symbol(trades: DataFrame) -> DataFrame:
    """Compute volume totals and market share by USD notional for each symbol."""
    unconverted_count = count_if(isnull("price_brl")).alias("unconverted_count")
    totals = checkpoint(
        trades.groupBy("symbol").agg(*_volume_aggregates(), unconverted_count)
    )
    market_notional = totals.agg(F.sum("notional_usd")).scalar()
    return totals.withColumn(
        "market_share", try_divide("notional_usd", market_notional)
    )


def rollup(trades: DataFrame) -> DataFrame:
    """Aggregate trades by symbol, day and taker side, with subtotals labelled ``ALL``.

    Trades are pre-aggregated at the finest grain to avoid replicating each one across the cube's
    8 grouping sets.
    """
    dimensions = ["symbol", "trade_date", "taker_side"]
    trades_with_side = trades.withColumn(
        "taker_side", expr("if(is_buyer_maker, 'sell', 'buy')")
    )
    measures = ["trade_count", "notional_usd", "notional_brl"]
    cube = (
        trades_with_side.groupBy(*dimensions)
        .agg(*_volume_aggregates())
        .cube(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            count_distinct("symbol").alias("symbol_count"),
        )
    )
    return cube.fillna(ALL, dimensions)


def running_vwap(trades: DataFrame) -> DataFrame:
    """Compute cumulative volume and VWAP at each trade, per symbol and day."""
    keys = ["symbol", "trade_date"]
    order_columns = ["trade_timestamp", "trade_id"]
    running_totals = series.scan(
        trades.select(*keys, *order_columns, "price", "quantity"),
        keys,
        order_columns,
        trade_number=series.running_sum(lit(1)),
        running_volume=series.running_sum("quantity"),
        notional=series.running_sum(expr("price * quantity")),
    )
    return running_totals.selectExpr(
        "symbol",
        "trade_id",
        "trade_date",
        "trade_number",
        "running_volume",
        "notional / running_volume AS running_vwap",
    )


def get_largest_trades(trades: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` largest trades per symbol and day, with their share of daily notional.

    Spark applies the rank limit in each task before the shuffle, which limits skew on busy days.
    """
    keys = ["symbol", "trade_date"]
    with_notional = trades.withColumn("notional_usd", expr("price * quantity"))
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("notional_usd"), "trade_id")
    )
    top_trades = with_notional.withColumn("size_rank", rank).filter(
        col("size_rank") <= count
    )
    daily_totals = with_notional.groupBy(*keys).agg(
        F.sum("notional_usd").alias("day_total")
    )
    return top_trades.join(daily_totals, keys).selectExpr(
        *keys,
        "size_rank",
        "trade_id",
        "trade_timestamp",
        "notional_usd",
        "try_divide(notional_usd, day_total) AS day_share",
    )


def order_flow(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute taker buy share of volume and mean bid share of quoted size per symbol and hour."""
    hour = epoch.period_start("trade_timestamp", epoch.HOUR).alias("hour_start")
    taker_volume = trades.groupBy("symbol", hour).agg(
        expr("sum(if(is_buyer_maker, 0, quantity)) AS buy_volume"),
        expr("sum(if(is_buyer_maker, quantity, 0)) AS sell_volume"),
    )
    bid_qty = col("best_bid_qty")
    ask_qty = col("best_ask_qty")
    bid_share = when((bid_qty > 0) & (ask_qty > 0), bid_qty / (bid_qty + ask_qty))
    hour = epoch.period_start("quote_timestamp", epoch.HOUR).alias("hour_start")
    quote_stats = quotes.groupBy("symbol", hour).agg(
        F.count(bid_share).alias("quote_count"), avg(bid_share).alias("bid_share")
    )
    return (
        taker_volume.withColumn(
            "buy_share", expr("try_divide(buy_volume, buy_volume + sell_volume)")
        )
        .join(quote_stats, ["symbol", "hour_start"], "full")
        .fillna(0, ["buy_volume", "sell_volume", "quote_count"])
    )

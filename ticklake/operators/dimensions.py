"""The symbol and date dimensions of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from ticklake import schemas
from ticklake.functions import epoch
from ticklake.operators.rates import with_rate
from ticklake.operators.rows import explode_range


def build_symbol_dimension(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Summarize activity per symbol. Surrogate keys are hashes, so new symbols never change them."""

    def summarize_activity(ticks: DataFrame, tick_type: str) -> DataFrame:
        return ticks.groupBy("symbol").agg(
            count("*").alias(f"{tick_type}_count"),
            F.min(f"{tick_type}_timestamp").alias(f"first_{tick_type}_timestamp"),
            F.max(f"{tick_type}_timestamp").alias(f"last_{tick_type}_timestamp"),
        )

    return (
        summarize_activity(trades, "trade")
        .join(summarize_activity(quotes, "quote"), "symbol", "full")
        .fillna(0, ["trade_count", "quote_count"])
        .withColumn("symbol_key", xxhash64("symbol"))
        .select(*schemas.DIM_SYMBOL.names)
    )


def build_date_dimension(
    trades: DataFrame, quotes: DataFrame, rates: DataFrame
) -> DataFrame:
    """Build one row per day from the first tick to the last, with the official rate in effect."""
    timestamps = trades.selectExpr("trade_timestamp AS time").union(
        quotes.select("quote_timestamp")
    )
    time_range = timestamps.selectExpr("min(time) AS first", "max(time) AS last")
    days = explode_range(
        time_range,
        "day",
        epoch.period_index("first", epoch.DAY),
        epoch.period_index("last", epoch.DAY),
    )
    date = epoch.epoch_day_to_date("day")
    return with_rate(days, rates, col("day")).select(
        date.alias("calendar_date"),
        (epoch.days_since_monday("day") + 1).cast("int").alias("day_of_week"),
        date.eqNullSafe(col("exchange_date")).alias("has_own_rate"),
        "usd_brl",
        "exchange_date",
    )

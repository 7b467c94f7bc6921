"""Data quality checks for bronze and silver, and bronze row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    struct,
)

from ticklake.functions import book, epoch
from ticklake.operators import ticks
from ticklake.operators.quantiles import exact_quantiles
from ticklake.operators.rows import broadcast_if_small
from ticklake.operators.ticks import TickKind
from ticklake.session import checkpoint


def run_bronze_checks(
    kind: TickKind, bronze: DataFrame, max_delay_ms: int = epoch.MINUTE
) -> DataFrame:
    """Count malformed payloads, invalid values, duplicates and late-arriving rows."""
    is_valid = isnull("rejection_code")
    is_late = col("ingestion_timestamp") - max_delay_ms > col(kind.time_column)
    checks = {
        "broken_schema": col("rejection_code") == ticks.PARSING_ERROR,
        "bad_value": col("rejection_code") != ticks.PARSING_ERROR,
        "delayed": is_valid & is_late,
    }
    return _run_checks(kind.check(bronze), kind.bronze_table, kind, is_valid, checks)


def run_silver_checks(kind: TickKind, silver: DataFrame) -> DataFrame:
    """Count duplicates, invalid values, missing or default rates, and empty or crossed books."""
    if kind is ticks.TRADES:
        checks = {
            "bad_value": expr("price <= 0 OR quantity <= 0"),
            "missing_rate": expr("usd_brl IS NULL OR price_brl IS NULL"),
            "default_rate": has_default_rate(),
        }
    else:
        checks = {
            "bad_value": expr("best_bid_price < 0 OR best_ask_price < 0"),
            "negative_size": expr("best_bid_qty < 0 OR best_ask_qty < 0"),
            "empty_side": expr("best_bid_price = 0 OR best_ask_price = 0"),
            "crossed_book": book.is_crossed(),
        }
    return _run_checks(silver, kind.silver_table, kind, lit(True), checks)


def has_default_rate() -> Column:
    """Return whether a trade was converted at the default rate rather than an official one."""
    return expr("usd_brl IS NOT NULL AND exchange_date IS NULL")


def _run_checks(
    df: DataFrame,
    source_table: str,
    kind: TickKind,
    has_key: Column,
    checks: Mapping[str, Column],
) -> DataFrame:
    """Run all checks in a single pass and return one row per check.

    Also includes a ``duplicate`` check over the rows where ``has_key`` is true.
    """
    flags = df.select(
        *kind.keys,
        has_key.alias("keyed"),
        *(check.alias(name) for name, check in checks.items()),
    )
    counts_by_key = flags.groupBy(*kind.keys).agg(
        expr("count(*) AS rows_checked"),
        expr("greatest(count_if(keyed) - 1, 0) AS duplicate"),
        *(expr(f"count_if({name}) AS {name}") for name in checks),
    )
    check_names = ["duplicate", *checks]
    totals = counts_by_key.selectExpr(
        *(
            f"coalesce(sum({name}), 0) AS {name}"
            for name in ["rows_checked", *check_names]
        )
    )
    return totals.unpivot(
        "rows_checked", check_names, "check_name", "violations"
    ).select(
        lit(source_table).alias("source_table"),
        "check_name",
        "rows_checked",
        "violations",
        expr("violations = 0 AS passed"),
    )


def reconcile_row_counts(kind: TickKind, bronze: DataFrame) -> DataFrame:
    """Count rows read, rejected, dropped as duplicates and kept, per bronze symbol and date."""
    key_counts = (
        kind.check(bronze)
        .groupBy(
            *kind.keys,
            isnull("rejection_code").alias("is_valid"),
            "bronze_symbol",
            "partition_date",
        )
        .agg(
            count("*").alias("copies"),
            F.max(struct(*ticks.ARRIVAL_COLUMNS)).alias("arrival"),
        )
    )
    # The window sees one row per key and bronze partition, so duplicates cannot skew it.
    dedup_window = Window.partitionBy(*kind.keys, "is_valid").orderBy(desc("arrival"))
    flagged = key_counts.withColumn(
        "is_kept", col("is_valid") & (row_number().over(dedup_window) == 1)
    )
    return flagged.groupBy(
        lit(kind.bronze_table).alias("source_table"),
        col("bronze_symbol").alias("symbol"),
        "partition_date",
    ).agg(
        expr("sum(copies) AS rows_read"),
        expr("sum(if(is_valid, 0, copies)) AS rows_rejected"),
        expr("sum(if(is_valid, copies, 0)) - count_if(is_kept) AS duplicates_removed"),
        expr("count_if(is_kept) AS rows_kept"),
    )


def find_price_spikes(
    trades: DataFrame, threshold: float = 0.03, min_trades: int = 5
) -> DataFrame:
    """Return trades priced more than ``threshold`` away from their symbol's exact hourly median."""
    keys = ["symbol", "hour"]
    columns = ["symbol", "trade_id", "trade_timestamp", "price"]
    trades_with_hour = trades.select(
        *columns, epoch.period_index("trade_timestamp", epoch.HOUR).alias("hour")
    )

    def is_outlier(price_column: str) -> Column:
        return F.abs(col(price_column) / col("median_price") - 1) > threshold

    hourly_stats = exact_quantiles(
        trades_with_hour, keys, "price", {"low": 0, "median_price": 0.5, "high": 1}
    )
    outlier_hours = hourly_stats.filter(
        (col("value_count") >= min_trades) & (is_outlier("low") | is_outlier("high"))
    )
    medians = broadcast_if_small(
        checkpoint(outlier_hours.select(*keys, "median_price"))
    )
    return (
        trades_with_hour.join(medians, keys)
        .filter(is_outlier("price"))
        .selectExpr(*columns, "median_price", "price / median_price - 1 AS deviation")
    )

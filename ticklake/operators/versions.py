"""Trade correction history as a Type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from ticklake import schemas
from ticklake.operators import series
from ticklake.operators.rows import broadcast_if_small, union_all
from ticklake.operators.ticks import ARRIVAL_COLUMNS, TRADES
from ticklake.session import checkpoint

VALUE_COLUMNS = ("price", "quantity", "trade_timestamp", "is_buyer_maker")


def trade_versions(trade_events: DataFrame) -> DataFrame:
    """Return one row per trade version, collapsing consecutive events with identical values.

    Corrections are rare, so a single aggregation handles unchanged trades and only the events of
    corrected trades are sorted. ``trade_events`` is read twice, so it should be materialized.
    """
    keys = TRADES.keys
    has_changes = " OR ".join(f"min({name}) != max({name})" for name in VALUE_COLUMNS)
    trades = checkpoint(
        trade_events.groupBy(*keys).agg(
            expr(has_changes).alias("is_corrected"),
            F.min("ingestion_timestamp").alias("valid_from"),
            *(F.min(name).alias(name) for name in VALUE_COLUMNS),
        )
    )
    unchanged = trades.filter("NOT is_corrected").withColumn("version_number", lit(1))

    corrected_keys = broadcast_if_small(trades.filter("is_corrected").select(*keys))
    corrected_events = checkpoint(trade_events.join(corrected_keys, keys, "left_semi"))
    values = struct(*VALUE_COLUMNS)
    lagged = series.scan(
        corrected_events, keys, ARRIVAL_COLUMNS, before=series.previous_value(values)
    )
    version_starts = checkpoint(
        lagged.filter(~values.eqNullSafe(col("before"))).drop("before")
    )
    versions = series.scan(
        version_starts,
        keys,
        ARRIVAL_COLUMNS,
        version_number=series.running_sum(lit(1)),
        valid_to=series.next_value("ingestion_timestamp"),
    ).withColumnRenamed("ingestion_timestamp", "valid_from")
    return union_all([versions, unchanged]).to(schemas.TRADE_VERSIONS)


def as_of(versions: DataFrame, ingestion_timestamp: int) -> DataFrame:
    """Return the trade versions that were current at ``ingestion_timestamp``."""
    is_expired = (col("valid_to") <= ingestion_timestamp).eqNullSafe(True)
    return versions.filter((col("valid_from") <= ingestion_timestamp) & ~is_expired)

"""Bronze-to-silver queries: validation, quarantine, deduplication and upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from ticklake import schemas
from ticklake.jobs import refresh, silver
from ticklake.jobs.exchange_rates import load_rates
from ticklake.jobs.quarantine import quarantine_rejects
from ticklake.operators import ticks
from ticklake.operators.rows import union_all
from ticklake.operators.ticks import QUOTES, TRADES, TickKind
from ticklake.sources.lake import Lake
from ticklake.sources.snapshot import Snapshot


def trade_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze trades as a dry run, returning typed values or a rejection code per row."""
    return _get_validation_results(
        TRADES, Snapshot(spark, data_dir), schemas.TYPED_TRADES.names
    )


def quote_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate bronze quotes as a dry run, returning each with its spread or a rejection code."""
    return _get_validation_results(
        QUOTES, Snapshot(spark, data_dir), schemas.SILVER_QUOTES.names
    )


def trade_dedup(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("trade_id",)
) -> DataFrame:
    """Deduplicate trades on ``keys`` and report key collisions across symbols."""
    columns = ["trade_id", "symbol", "price", "quantity", "trade_timestamp"]
    trades = ticks.filter_valid(
        ticks.check_trades(Snapshot(spark, data_dir).read("bronze_trades"))
    )
    deduplicated = ticks.count_key_collisions(
        trades.select(*columns, *ticks.ARRIVAL_COLUMNS), keys
    )
    return deduplicated.select(*columns, "copy_count", "symbol_count")


def quarantine_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected bronze trades, each with its first failed validation rule."""
    return _quarantine_rejected_rows(TRADES, Snapshot(spark, data_dir))


def quarantine_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected bronze quotes, each with its first failed validation rule."""
    return _quarantine_rejected_rows(QUOTES, Snapshot(spark, data_dir))


def silver_trades_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze trades into silver: parse, validate, deduplicate and convert to BRL."""
    return _merge_and_read_trades(
        Snapshot(spark, data_dir).lake(reading=["bronze_trades", "fx_responses"])
    )


def silver_trades_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected bronze trades into a copy of silver and return the table."""
    snapshot = Snapshot(spark, data_dir)
    return _merge_and_read_trades(
        snapshot.lake(
            reading=["bronze_trades", "fx_responses"], copying=["silver_trades"]
        )
    )


def silver_trades_rate_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert without an FX source: new trades use the default rate; valid stored rates are kept."""
    snapshot = Snapshot(spark, data_dir)
    return _merge_and_read_trades(
        snapshot.lake(reading=["bronze_trades"], copying=["silver_trades"])
    )


def silver_quotes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze quotes into silver: parse, validate, deduplicate and compute the spread."""
    return _merge_and_read_quotes(
        Snapshot(spark, data_dir).lake(reading=["bronze_book_ticker"])
    )


def silver_quotes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected bronze quotes into a copy of silver and return the table."""
    snapshot = Snapshot(spark, data_dir)
    return _merge_and_read_quotes(
        snapshot.lake(reading=["bronze_book_ticker"], copying=["silver_book_ticker"])
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full silver job and reconcile row counts for both bronze tables."""
    lake = Snapshot(spark, data_dir).working_lake()
    reports = refresh.refresh_silver(lake)

    def summarize_counts(kind: TickKind, stage: str) -> DataFrame:
        report = reports[stage]
        rejected_count = lake.table(kind.quarantine_table).read().agg(count("*"))
        stored_count = (
            lake.table(kind.silver_table).read().agg(count("*").alias("rows_stored"))
        )
        counts = {
            name: lit(getattr(report, name)).cast("long").alias(name)
            for name in (
                "rows_read",
                "duplicates_removed",
                "keys_matched",
                "keys_inserted",
            )
        }
        return stored_count.select(
            lit(kind.bronze_table).alias("source_table"),
            counts.pop("rows_read"),
            rejected_count.scalar().alias("rows_rejected"),
            *counts.values(),
            "rows_stored",
        )

    return union_all(
        summarize_counts(kind, stage) for kind, stage in refresh.SILVER_STAGES.items()
    )


def trade_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each trade's version history with validity intervals (SCD Type 2)."""
    lake = Snapshot(spark, data_dir).lake(reading=["bronze_trades"])
    silver.publish_trade_versions(lake)
    return lake.trade_versions.read()


def _get_validation_results(
    kind: TickKind, snapshot: Snapshot, columns: Sequence[str]
) -> DataFrame:
    value_exprs = (
        f"if(rejection_code IS NULL, {name}, NULL) AS {name}" for name in columns
    )
    validated = kind.check(snapshot.read(kind.bronze_table))
    return validated.selectExpr(*ticks.ARRIVAL_COLUMNS, "rejection_code", *value_exprs)


def _quarantine_rejected_rows(kind: TickKind, snapshot: Snapshot) -> DataFrame:
    lake = snapshot.lake(reading=[kind.bronze_table])
    quarantine_rejects(lake, kind)
    quarantined = lake.table(kind.quarantine_table).read()
    return quarantined.select(
        "raw_json", "rejection_code", "rejection_reason", "source_table"
    )


def _merge_and_read_trades(lake: Lake) -> DataFrame:
    silver.merge_ticks(lake, TRADES, load_rates(lake))
    return lake.silver_trades.read()


def _merge_and_read_quotes(lake: Lake) -> DataFrame:
    silver.merge_ticks(lake, QUOTES)
    return lake.silver_book_ticker.read()

"""Lake monitoring queries: data quality, throughput, lag, cost and alerts."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs import alerting, gates
from ticklake.operators import gaps, monitoring, quality, ticks
from ticklake.operators.rows import union_all
from ticklake.sources.snapshot import Snapshot

_BRONZE_TABLES = [kind.bronze_table for kind in ticks.KINDS]
_SILVER_TABLES = [kind.silver_table for kind in ticks.KINDS]


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check bronze and alert on schema violations, invalid values, duplicates and late data."""
    return gates.check_bronze(Snapshot(spark, data_dir).lake(reading=_BRONZE_TABLES))


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check silver and alert on duplicates, invalid prices and missing currency conversions."""
    return gates.check_silver(Snapshot(spark, data_dir).lake(reading=_SILVER_TABLES))


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile read, rejected, duplicate and retained bronze row counts per symbol and day."""
    snapshot = Snapshot(spark, data_dir)
    return union_all(
        quality.reconcile_row_counts(kind, snapshot.read(kind.bronze_table))
        for kind in ticks.KINDS
    )


def price_spikes(
    spark: SparkSession, data_dir: str, threshold: float = 0.03
) -> DataFrame:
    """Find valid trades priced far from the hourly median, which would distort highs and lows."""
    return quality.find_price_spikes(
        Snapshot(spark, data_dir).read("silver_trades"), threshold
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly ingestion throughput and exact event-to-ingestion latency."""
    return monitoring.ingest_metrics(_read_bronze_tables(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the median and tail ingestion latency, per symbol and overall."""
    return monitoring.latency_quantiles(_read_bronze_tables(spark, data_dir))


def distinct_payloads_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct payload count in bronze, per day and overall."""
    return monitoring.distinct_payloads(_read_bronze_tables(spark, data_dir))


def bronze_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and missing Kafka offsets in bronze."""
    return gaps.audit_offsets(_read_bronze_tables(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current consumer lag per Kafka partition."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.consumer_lag(
        snapshot.read("log_records"), snapshot.read("offset_commits")
    )


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute consumer lag at each commit and identify offset rewinds."""
    snapshot = Snapshot(spark, data_dir)
    return monitoring.lag_history(
        snapshot.read("log_records"), snapshot.read("offset_commits")
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with no trades or quotes for any symbol."""
    return gaps.find_feed_outages(*Snapshot(spark, data_dir).silver())


def run_cost_daily(
    spark: SparkSession, data_dir: str, hourly_price: float = monitoring.HOURLY_PRICE
) -> DataFrame:
    """Summarize daily run time, data volume, failures and estimated cost per scheduled job."""
    return monitoring.daily_run_cost(
        Snapshot(spark, data_dir).read("job_runs"), hourly_price
    )


def alert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return alerts for rate fallbacks, default rates, failed jobs and failed checks."""
    lake = Snapshot(spark, data_dir).lake(
        reading=["fx_responses", "job_runs", *_SILVER_TABLES]
    )
    alerting.collect_alerts(lake)
    return lake.alerts.read()


def _read_bronze_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return monitoring.labelled({name: snapshot.read(name) for name in _BRONZE_TABLES})

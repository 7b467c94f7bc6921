"""Operational alerts, aggregated by alert type, subject and detail."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, lit

from ticklake.functions import epoch
from ticklake.operators.quality import has_default_rate
from ticklake.operators.rates import decode_responses

KEYS = ["alert_type", "subject", "detail"]

RATE_FALLBACK = "rate_fallback"
RATE_SUBJECT = "usd_brl"
JOB_FAILED = "job_failed"


def _build_alerts(
    events: DataFrame,
    alert_type: str,
    subject: Column,
    detail: Column,
    count_expr: Column,
    template: str,
) -> DataFrame:
    """Count ``events`` by subject and detail, formatting ``template`` with both and the count."""
    counts = events.groupBy(
        lit(alert_type).alias("alert_type"),
        subject.alias("subject"),
        detail.alias("detail"),
    ).agg(count_expr.alias("event_count"))
    return counts.withColumn(
        "message", format_string(template, "subject", "detail", "event_count")
    )


def build_rate_fallback_alerts(responses: DataFrame) -> DataFrame:
    """Build daily alerts for exchange rate responses that force a fallback to the default rate."""
    return _build_alerts(
        decode_responses(responses).filter("is_fallback"),
        RATE_FALLBACK,
        lit(RATE_SUBJECT),
        col("exchange_date"),
        count("*"),
        "The %s series fetched on %s was unusable %d time(s), forcing the default rate.",
    )


def build_default_rate_alerts(trades: DataFrame) -> DataFrame:
    """Build alerts per symbol and day for trades that still use the default rate."""
    return _build_alerts(
        trades.filter(has_default_rate()),
        "default_rate",
        col("symbol"),
        col("trade_date"),
        count("*"),
        "%s on %s has %d trade(s) converted at the default rate.",
    )


def build_failed_job_alerts(runs: DataFrame) -> DataFrame:
    """Build alerts per job and day for scheduled runs in which no attempt succeeded."""
    scheduled_runs = runs.groupBy("job_name", "scheduled_timestamp").agg(
        expr("any(outcome = 'success') AS done")
    )
    return _build_alerts(
        scheduled_runs.filter("NOT done"),
        JOB_FAILED,
        col("job_name"),
        epoch.utc_date("scheduled_timestamp"),
        count("*"),
        "The %s job failed every attempt on %s in %d scheduled run(s).",
    )


def build_failed_check_alerts(check_results: DataFrame) -> DataFrame:
    """Build alerts for data quality checks that found violations."""
    return _build_alerts(
        check_results.filter("NOT passed"),
        "check_failed",
        col("source_table"),
        col("check_name"),
        F.sum("violations"),
        "%s fails the %s check in %d row(s).",
    )

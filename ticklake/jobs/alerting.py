"""Maintain the deduplicated alerts table, which a downstream notifier reads."""

import logging

from pyspark.sql import DataFrame

from ticklake import schemas
from ticklake.operators import alerts, quality, ticks
from ticklake.operators.rows import union_all
from ticklake.sources.lake import Lake
from ticklake.sources.literals import create_single_row_df
from ticklake.sources.scratch import ScratchSpace

logger = logging.getLogger(__name__)


def record_alerts(lake: Lake, alerts_df: DataFrame) -> None:
    """Upsert alerts, updating the count and message of any that already exist."""
    with ScratchSpace(lake.spark) as scratch:
        materialized_df = scratch.hold(alerts_df)
        if not materialized_df.isEmpty():
            _upsert_alerts(lake, materialized_df)


def raise_alert(
    lake: Lake, alert_type: str, subject: str, detail: str, message: str
) -> None:
    """Log and upsert a single alert for the current run."""
    logger.warning(message)
    values = {
        "alert_type": alert_type,
        "subject": subject,
        "detail": detail,
        "message": message,
    }
    _upsert_alerts(
        lake, create_single_row_df(lake.spark, schemas.ALERTS, event_count=1, **values)
    )


def _upsert_alerts(lake: Lake, alerts_df: DataFrame) -> None:
    with lake.exclusive("alerts", wait=True):
        lake.alerts.upsert(alerts_df, alerts.KEYS)


def collect_alerts(lake: Lake) -> None:
    """Record an alert for every rate fallback, default-rate day, failed job and failed check."""
    checks_df = union_all(
        quality.run_silver_checks(kind, lake.table(kind.silver_table).read())
        for kind in ticks.KINDS
    )
    alert_dfs = [
        alerts.build_rate_fallback_alerts(lake.fx_responses.read()),
        alerts.build_default_rate_alerts(lake.silver_trades.read()),
        alerts.build_failed_job_alerts(lake.job_runs.read()),
        alerts.build_failed_check_alerts(checks_df),
    ]
    record_alerts(lake, union_all(alert_dfs))

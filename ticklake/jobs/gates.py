"""Data quality gates between layers. Failed checks always alert; strict mode also fails the run."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from ticklake.functions import epoch
from ticklake.jobs import alerting
from ticklake.operators import alerts, quality, ticks
from ticklake.operators.rows import union_all
from ticklake.operators.ticks import TickKind
from ticklake.session import checkpoint
from ticklake.sources.lake import Lake
from ticklake.sources.tick_index import TickIndex

NewRows = Mapping[TickKind, DataFrame]


class QualityError(RuntimeError):
    """Raised when a data quality check fails in strict mode."""


def check_bronze(
    lake: Lake,
    strict: bool = False,
    max_delay_ms: int = epoch.MINUTE,
    new_rows: NewRows | None = None,
) -> DataFrame:
    """Validate both bronze tables, or only their ``new_rows``, before loading silver."""
    bronze_dfs = new_rows or {
        kind: lake.table(kind.bronze_table).read() for kind in ticks.KINDS
    }
    results = (
        quality.run_bronze_checks(kind, df, max_delay_ms)
        for kind, df in bronze_dfs.items()
    )
    return _report_check_results(lake, results, strict)


def check_silver(
    lake: Lake, strict: bool = False, new_rows: NewRows | None = None
) -> DataFrame:
    """Validate both silver tables before building gold. A schema mismatch fails in any mode.

    If bronze ``new_rows`` are given, only silver rows with matching keys are checked.
    """

    def read_rows_to_check(kind: TickKind) -> DataFrame:
        if new_rows is None:
            lake.table(kind.silver_table).verify_schema()
            return lake.table(kind.silver_table).read()
        keys_df = checkpoint(
            ticks.filter_valid(kind.check(new_rows[kind])).select(*kind.keys).distinct()
        )
        return (
            TickIndex(lake, kind)
            .near_keys(keys_df)
            .join(keys_df, kind.keys, "left_semi")
        )

    results = (
        quality.run_silver_checks(kind, read_rows_to_check(kind))
        for kind in new_rows or ticks.KINDS
    )
    return _report_check_results(lake, results, strict)


def _report_check_results(
    lake: Lake, results: Iterable[DataFrame], strict: bool
) -> DataFrame:
    report_df = checkpoint(union_all(results))
    alerts_df = alerts.build_failed_check_alerts(report_df)
    alerting.record_alerts(lake, alerts_df)
    if strict and (messages := [alert.message for alert in alerts_df.collect()]):
        raise QualityError(" ".join(sorted(messages)))
    return report_df

"""Scheduled refresh jobs for silver, gold, or both in sequence."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame

from ticklake.jobs import gates, gold, silver
from ticklake.jobs.exchange_rates import load_rates
from ticklake.jobs.gates import NewRows
from ticklake.jobs.restatement import apply_rate_updates
from ticklake.jobs.stages import StageReport, StageRunner, Stage
from ticklake.jobs.supervisor import RETRY_DELAY_SECONDS, Supervisor
from ticklake.operators import ticks
from ticklake.operators.rates import DEFAULT_RATE
from ticklake.operators.ticks import TickKind
from ticklake.session import run_concurrently
from ticklake.sources.file_log import FileLog
from ticklake.sources.file_sizes import scanned_bytes
from ticklake.sources.lake import Lake

Reports = dict[str, StageReport]
GateMode = Literal["off", "report", "strict"]

TRADES_STAGE = "silver_trades_load"
QUOTES_STAGE = "silver_quotes_load"
CANDLES_STAGE = "gold_ohlcv_1m"
METRICS_STAGE = "gold_market_metrics"
SILVER_STAGES = {ticks.TRADES: TRADES_STAGE, ticks.QUOTES: QUOTES_STAGE}


def refresh_silver(
    lake: Lake,
    default_rate: float = DEFAULT_RATE,
    runner: StageRunner = Stage.run,
    full: bool = False,
) -> Reports:
    """Load exchange rates, then merge new bronze files (all files if ``full``) into silver."""
    with lake.exclusive():
        file_logs, new_rows = _read_bronze_batch(lake, full)
        reports = BronzeBatch(lake, new_rows, default_rate, runner).merge()
        _commit_file_logs(lake, file_logs)
    return reports


def refresh_gold(lake: Lake, runner: StageRunner = Stage.run) -> Reports:
    """Rebuild the candles and the daily metrics from all of silver."""
    with lake.exclusive():
        return _run_layer_stages(
            lake, _build_gold_stages(lake, ticks.KINDS, full=True), runner
        )


def refresh_lake(
    lake: Lake,
    default_rate: float = DEFAULT_RATE,
    gate: GateMode = "off",
    retries: int = 1,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    runner: StageRunner = Stage.run,
    full: bool = False,
    hourly_price: float | None = None,
) -> Reports:
    """Run the hourly job: merge new bronze files into silver, then incrementally update gold.

    A ``full`` run reads all of bronze and rebuilds all of gold instead, with the same result.
    A failed stage triggers an alert and is retried. Files are marked as merged only after all
    stages succeed. If ``hourly_price`` is set, every attempt is recorded in ``run_attempts``.
    """
    supervisor = Supervisor(
        lake, "lake_refresh", retries, retry_delay_seconds, hourly_price
    )
    with lake.exclusive():
        file_logs, new_rows = _read_bronze_batch(lake, full)
        batch = BronzeBatch(lake, new_rows, default_rate, runner)
        reports = batch.process(supervisor, gate, full=full)
        _commit_file_logs(lake, file_logs)
    return reports


@dataclass(frozen=True)
class BronzeBatch:
    """Bronze rows to load into silver and gold. The caller must hold the locks for their tick kinds.

    Trades are converted at the latest exchange rates unless ``rates`` is given.
    """

    lake: Lake
    new_rows: NewRows
    default_rate: float = DEFAULT_RATE
    runner: StageRunner = Stage.run
    rates: DataFrame | None = None

    def merge(self) -> Reports:
        return _run_layer_stages(self.lake, self._silver_stages(), self.runner)

    def process(
        self,
        supervisor: Supervisor,
        gate: GateMode,
        with_gold: bool = True,
        full: bool = False,
    ) -> Reports:
        """Run the bronze gate, silver merge, silver gate and gold refresh, stopping on failure."""
        lake, strict = self.lake, gate == "strict"
        if gate != "off":
            check = partial(gates.check_bronze, lake, strict, new_rows=self.new_rows)
            supervisor.run("bronze_gate", check, self._gate_counts)

        silver_stages = self._silver_stages()
        output_tables = [
            table
            for stage in silver_stages
            for table in (stage.target, *stage.side_outputs)
        ]
        reports = supervisor.run("silver", self.merge, _silver_counts, output_tables)

        if gate != "off":
            check = partial(
                gates.check_silver, lake, strict, None if full else self.new_rows
            )
            supervisor.run("silver_gate", check, self._gate_counts)
        if with_gold:
            stages = _build_gold_stages(lake, self.new_rows, full)
            publish = partial(_run_layer_stages, lake, stages, self.runner)
            fact_tables = [stage.target for stage in stages]
            reports |= supervisor.run(
                "gold", publish, partial(_gold_counts, stages), fact_tables
            )
        return reports

    def _silver_stages(self) -> list[Stage]:
        return [
            Stage(
                SILVER_STAGES[kind],
                source=self.lake.table(kind.bronze_table),
                target=self.lake.table(kind.silver_table),
                work=partial(self._merge_kind, kind),
                side_outputs=[self.lake.table(kind.quarantine_table)],
            )
            for kind in self.new_rows
        ]

    def _merge_kind(self, kind: TickKind) -> StageReport:
        bronze_df = self.new_rows[kind]
        rates_df = self.rates
        if kind is ticks.TRADES:
            rates_df = (
                load_rates(self.lake, self.default_rate)
                if rates_df is None
                else rates_df
            )
            apply_rate_updates(self.lake, rates_df, self.default_rate)
        if bronze_df.isEmpty():
            return StageReport(skipped=True)
        report = silver.merge_ticks(
            self.lake, kind, rates_df, self.default_rate, new_rows=bronze_df
        )
        return replace(report, bytes_read=scanned_bytes(bronze_df))

    def _gate_counts(self, checks_df: DataFrame) -> dict[str, int]:
        results = checks_df.collect()
        return {
            "row_count": sum(
                {row.source_table: row.rows_checked for row in results}.values()
            ),
            "flagged_count": sum(row.violations for row in results),
            "alert_count": sum(not row.passed for row in results),
            "bytes_read": sum(map(scanned_bytes, self.new_rows.values())),
        }


def _silver_counts(reports: Reports) -> dict[str, int]:
    return {
        "row_count": sum(
            report.keys_matched + report.keys_inserted for report in reports.values()
        ),
        "flagged_count": sum(report.rows_rejected for report in reports.values()),
        "bytes_read": sum(report.bytes_read for report in reports.values()),
    }


def _gold_counts(stages: Sequence[Stage], reports: Reports) -> dict[str, int]:
    return {
        "row_count": sum(stage.target.read().count() for stage in stages),
        "flagged_count": 0,
        "bytes_read": sum(report.bytes_read for report in reports.values()),
    }


def _read_bronze_batch(lake: Lake, full: bool) -> tuple[list[FileLog], NewRows]:
    """Return file logs and bronze rows added since the last successful run (all rows if ``full``)."""

    def read_source(kind: TickKind) -> tuple[FileLog, DataFrame]:
        source = lake.table(kind.bronze_table)
        file_log = FileLog(source, lake.table(f"merged_{kind.name}"))
        return file_log, source.read() if full else file_log.new_rows().drop("file_id")

    results = run_concurrently(
        lake.spark, [partial(read_source, kind) for kind in ticks.KINDS]
    )
    file_logs, bronze_dfs = zip(*results, strict=True)
    return list(file_logs), dict(zip(ticks.KINDS, bronze_dfs, strict=True))


def _commit_file_logs(lake: Lake, file_logs: Sequence[FileLog]) -> None:
    run_concurrently(lake.spark, [file_log.commit for file_log in file_logs])


def _run_layer_stages(
    lake: Lake, stages: Sequence[Stage], runner: StageRunner
) -> Reports:
    """Run a layer's stages concurrently, which is safe because they write to different tables."""
    reports = run_concurrently(lake.spark, [partial(runner, stage) for stage in stages])
    return {stage.name: report for stage, report in zip(stages, reports, strict=True)}


def _build_gold_stages(
    lake: Lake, kinds: Iterable[TickKind], full: bool
) -> list[Stage]:
    refresh_candles = partial(
        gold.publish_candles if full else gold.correct_candles, lake
    )
    refresh_metrics = partial(
        gold.publish_metrics if full else gold.correct_metrics, lake
    )
    candles_stage = Stage(
        CANDLES_STAGE, lake.silver_trades, lake.fact_ohlcv_1m, refresh_candles
    )
    metrics_stage = Stage(
        METRICS_STAGE,
        lake.silver_book_ticker,
        lake.fact_market_metrics,
        refresh_metrics,
    )
    return [candles_stage if kind is ticks.TRADES else metrics_stage for kind in kinds]

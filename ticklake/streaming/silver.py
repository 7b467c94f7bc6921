"""Incrementally update silver, and optionally gold, from a stream of new bronze rows."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from ticklake.jobs.refresh import BronzeBatch, GateMode
from ticklake.jobs.stages import StageRunner, Stage
from ticklake.jobs.supervisor import RETRY_DELAY_SECONDS, Supervisor
from ticklake.operators import ticks
from ticklake.operators.rates import DEFAULT_RATE
from ticklake.operators.ticks import TickKind
from ticklake.sources.lake import Lake
from ticklake.streaming.runner import run

logger = logging.getLogger(__name__)


def follow_bronze(
    lake: Lake,
    with_gold: bool = False,
    rates: DataFrame | None = None,
    default_rate: float = DEFAULT_RATE,
    every: str | None = None,
    gate: GateMode = "off",
    retries: int = 1,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    runner: StageRunner = Stage.run,
    hourly_price: float | None = None,
) -> None:
    """Stream new bronze files into silver and, if ``with_gold`` is set, update the affected facts.

    Each batch runs through the hourly job's stages, with the same quality gates, retries and audit
    logs. There is no watermark and no state outside the tables. Silver stores each row's arrival
    metadata, so the result matches the batch job's however files are batched, ordered or replayed.
    Each batch of trades is converted at the latest exchange rates, unless ``rates`` is given.
    """
    idle_kinds = set()

    def process_batch(
        kind: TickKind, batch: DataFrame, batch_id: int | None = None
    ) -> None:
        idle_kinds.discard(kind)
        job_name = f"follow_{kind.name}"
        supervisor = Supervisor(
            lake, job_name, retries, retry_delay_seconds, hourly_price
        )
        with lake.exclusive(kind.name, wait=True):
            bronze_batch = BronzeBatch(lake, {kind: batch}, default_rate, runner, rates)
            bronze_batch.process(supervisor, gate, with_gold)

    writers = {}
    for kind in ticks.KINDS:
        source = lake.table(kind.bronze_table)
        if source.exists():
            idle_kinds.add(kind)
            stream = source.read_stream()
            writers[kind.silver_table] = stream.writeStream.foreachBatch(
                partial(process_batch, kind)
            )
        else:
            logger.warning("Not following %s, which does not exist yet.", source.path)
    run(lake, writers, every)

    # Even with no new files, exchange rates may be available again and facts may be stale.
    for kind in list(idle_kinds):
        process_batch(kind, lake.table(kind.bronze_table).no_rows())

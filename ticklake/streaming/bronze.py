"""Ingest the message log into bronze exactly once, without dropping late records."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, isnull, lit, xxhash64

from ticklake.functions import epoch
from ticklake.operators import records
from ticklake.operators.key_filter import filter_candidates
from ticklake.operators.monitoring import LOG_PARTITION, with_pending
from ticklake.operators.rows import prevent_broadcast
from ticklake.session import run_concurrently
from ticklake.sources import kafka
from ticklake.sources.file_sizes import repartition_if_skewed
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import ScratchSpace
from ticklake.streaming import runner

_DEAD_LETTER_KEYS = ["original_topic", "kafka_partition", "kafka_offset"]


def ingest_bronze(
    lake: Lake,
    log: DataFrame | None = None,
    start_positions: DataFrame | None = None,
    kafka_servers: str | None = None,
    every: str | None = None,
    after_write: Callable[[int], None] | None = None,
) -> None:
    """Append each log record to its bronze table, or to the dead-letter table if it is malformed.

    Reads the lake's own log unless ``log`` or ``kafka_servers`` is given. ``start_positions``
    resumes from another consumer's offsets: records before its ``committed_offset`` are skipped.
    ``after_write`` is called with each batch id after the write and before offsets are committed.
    """
    if log is None and kafka_servers is not None:
        log = kafka.read_stream(lake.spark, kafka_servers)
    elif log is None:
        log = lake.log_records.read_stream()
    if start_positions is not None:
        _commit_offsets(lake, start_positions)
        log = with_pending(log, start_positions).filter("is_pending")
    # Only the first batch after startup may already have been fully or partially written.
    may_be_replay = True

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        routed = records.route(repartition_if_skewed(batch)).persist()
        try:
            destinations = routed.agg(collect_set("destination")).first()[0]
            writes = [
                partial(_write, lake, routed, name, may_be_replay)
                for name in destinations
            ]
            with lake.exclusive("bronze", wait=True):
                run_concurrently(lake.spark, writes)
            if kafka_servers is not None and records.DEAD_LETTER in destinations:
                dead_letters = kafka.dead_letter_records(records.dead_letters(routed))
                kafka.publish(dead_letters, kafka_servers)
            if after_write is not None:
                after_write(batch_id)
            if destinations:
                next_offset = expr("max(kafka_offset) + 1 AS committed_offset")
                _commit_offsets(lake, routed.groupBy(*LOG_PARTITION).agg(next_offset))
        finally:
            routed.unpersist()
        may_be_replay = False

    runner.run(lake, {"bronze": log.writeStream.foreachBatch(write_batch)}, every)


def replay_dead_letters(lake: Lake) -> int:
    """Move dead letters whose stored payload now parses into bronze and return their count.

    Records are first appended to bronze, skipping any already there, and then deleted from the
    dead-letter table. If a replay is interrupted between the two steps, the next one completes it.
    """
    dlq = lake.dead_letters
    with lake.exclusive("bronze", wait=True), ScratchSpace(lake.spark) as scratch:
        dlq.recover()
        routed = records.route(records.as_records(dlq.read()))
        recovered = scratch.hold(routed.filter(isnull("error")))
        counts = dict(recovered.groupBy("destination").count().collect())
        writes = [
            partial(_write, lake, recovered, name, may_be_replay=True)
            for name in counts
        ]
        run_concurrently(lake.spark, writes)
        if counts:
            moved = records.dead_letters(
                recovered.withColumn("destination", lit(records.DEAD_LETTER))
            )
            remaining = dlq.read_partitions_of(moved).join(
                moved, _DEAD_LETTER_KEYS, "left_anti"
            )
            dlq.replace_partitions(remaining, vacated=moved)
    return sum(counts.values())


def get_next_offsets(lake: Lake) -> DataFrame:
    """Return the next offset to read in each log partition, so another consumer can resume."""
    max_offset = F.max("committed_offset").alias("committed_offset")
    return lake.offset_commits.read().groupBy(*LOG_PARTITION).agg(max_offset)


def _write(
    lake: Lake, routed: DataFrame, destination: str, may_be_replay: bool
) -> None:
    if destination == records.DEAD_LETTER:
        table = lake.dead_letters
        rows = records.dead_letters(routed)
        keys = _DEAD_LETTER_KEYS
    else:
        table = lake.table(f"bronze_{destination}")
        rows = records.bronze_rows(routed, destination)
        keys = ["topic", "kafka_partition", "kafka_offset"]
    table.recover()
    if may_be_replay and table.exists():
        existing = filter_candidates(
            table.read_partitions_of(rows, extras=True), rows, keys
        )
        rows = rows.join(prevent_broadcast(existing), keys, "left_anti")
    table.append(rows)


def _commit_offsets(lake: Lake, offsets: DataFrame) -> None:
    """Record offsets for lag monitoring and consumer handoff. Restarts use the checkpoint."""
    commit_metadata = {
        "commit_id": xxhash64(*LOG_PARTITION, "committed_offset", lit(epoch.now())),
        "commit_timestamp": lit(epoch.now()),
    }
    lake.offset_commits.append(offsets.withColumns(commit_metadata).repartition(1))

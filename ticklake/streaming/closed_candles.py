"""Streaming one-minute candles, each written once when it is final.

Spark's watermark would silently drop trades from a lagging log partition, and would close windows
partway through a backlog of out-of-order files. Instead, trades for open minutes are buffered in
a table, and minutes are closed whenever the stream has caught up.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, struct

from ticklake import schemas
from ticklake.functions import epoch
from ticklake.jobs.compaction import landed_at
from ticklake.operators import candles, ticks
from ticklake.sources.lake import Lake
from ticklake.sources.literals import create_single_row_df
from ticklake.sources.scratch import ScratchSpace
from ticklake.streaming import runner

_INITIAL_PROGRESS = Row(
    batch_id=-1,
    taken_until=0,
    closing_batch_id=-1,
    landed_until=0,
    closed_until=epoch.YEAR_1_MILLIS,
)


def emit_closed_candles(
    lake: Lake,
    delay_ms: int = 2 * epoch.MINUTE,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Append each USD candle once it is final, and quarantine late or future-dated trades.

    A trade is on time if it was ingested within ``delay_ms`` and its minute is still open. Every
    other valid trade goes to ``late_trades``. A backlog is read in bounded batches (of
    ``max_files`` files, if given), and batch boundaries do not affect the result.
    """
    bronze = lake.bronze_trades.read_stream(max_files, extras=True).withColumns(
        {"is_compacted": isnotnull("landed_timestamp"), "landed_timestamp": landed_at()}
    )
    trades = ticks.filter_valid(ticks.check_trades(bronze))

    def ingest(batch: DataFrame, batch_id: int) -> None:
        _ingest_batch(lake, batch, batch_id, delay_ms)

    def ingest_and_close(batch: DataFrame, batch_id: int) -> None:
        ingest(batch, batch_id)
        _close_elapsed_minutes(lake, delay_ms)

    with lake.exclusive("closed_candles"):
        _emit_closed_candles(lake)
        runner.run(lake, {"closed_candles": trades.writeStream.foreachBatch(ingest)})
        _close_elapsed_minutes(lake, delay_ms)
        if every is not None:
            writer = trades.writeStream.foreachBatch(ingest_and_close)
            runner.run(lake, {"closed_candles": writer}, every)


def _read_progress(lake: Lake) -> Row:
    """Return the batch ids and high-water marks as of the last ingest and the last close."""
    lake.closings.recover()
    return lake.closings.read().first() or _INITIAL_PROGRESS


def _update_progress(lake: Lake, progress: Row, **changes: int) -> None:
    lake.closings.replace(
        create_single_row_df(
            lake.spark, schemas.CLOSINGS, **(progress.asDict() | changes)
        )
    )


def _ingest_batch(lake: Lake, batch: DataFrame, batch_id: int, delay_ms: int) -> None:
    """Store each trade as open or late. A replay only adds duplicates to ``open_trades``."""
    progress = _read_progress(lake)
    if batch_id <= progress.batch_id:
        return
    is_processed = col("is_compacted") & (
        col("landed_timestamp") <= progress.landed_until
    )
    on_time = expr(
        f"ingestion_timestamp - trade_timestamp BETWEEN 0 AND {delay_ms}"
    ) & (col("trade_timestamp") >= progress.closed_until)
    with ScratchSpace(lake.spark) as scratch:
        trades = scratch.hold(batch.filter(~is_processed))
        lake.open_trades.append(trades.filter(on_time))
        lake.late_trades.overwrite(
            trades.filter(~on_time).withColumn("batch_id", lit(batch_id))
        )
        max_landed_ts = trades.agg(F.max("landed_timestamp")).first()[0] or 0
    _update_progress(
        lake,
        progress,
        batch_id=batch_id,
        taken_until=max(max_landed_ts, progress.taken_until),
    )


def _close_elapsed_minutes(lake: Lake, delay_ms: int) -> None:
    """Close and emit the minutes that ended at least ``delay_ms`` before the latest trade."""
    progress = _read_progress(lake)
    if progress.batch_id > progress.closing_batch_id:
        max_ts = (
            lake.open_trades.read().agg(F.max("trade_timestamp")).first()[0]
            or epoch.YEAR_1_MILLIS
        )
        watermark = (max_ts - delay_ms) // epoch.MINUTE * epoch.MINUTE
        _update_progress(
            lake,
            progress,
            closing_batch_id=progress.batch_id,
            closed_until=max(watermark, progress.closed_until),
            landed_until=progress.taken_until,
        )
        _emit_closed_candles(lake)


def _emit_closed_candles(lake: Lake) -> None:
    """Aggregate buffered trades for closed minutes into candles. Runs again after a restart."""
    lake.open_trades.recover()
    progress = _read_progress(lake)
    buffered_trades = lake.open_trades.read()
    is_closed = col("trade_timestamp") < progress.closed_until
    if not buffered_trades.filter(is_closed).isEmpty():
        closed_candles = _build_usd_candles(buffered_trades.filter(is_closed))
        closing_batch_id = lit(progress.closing_batch_id)
        lake.closed_candles.overwrite(
            closed_candles.withColumn("batch_id", closing_batch_id)
        )
        lake.open_trades.replace(buffered_trades.filter(~is_closed))


def _build_usd_candles(trades: DataFrame) -> DataFrame:
    dedup_keys = ["trade_id", "symbol", "trade_timestamp"]
    first_arrival = F.min(struct(*ticks.ARRIVAL_COLUMNS, "price", "quantity")).alias(
        "first"
    )
    deduplicated = (
        trades.groupBy(*dedup_keys).agg(first_arrival).select(*dedup_keys, "first.*")
    )
    return candles.build_candles(
        deduplicated.withColumn("price_brl", lit(None).cast("double"))
    )

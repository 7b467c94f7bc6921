"""Silver to gold: fully rebuild the two fact tables, or incrementally recompute stale facts.

Any job that modifies silver first marks the affected facts as stale. They are recomputed after
silver is written, and only then are the markers cleared, so the next run recovers from a failure
at any point.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, substring, unix_millis

from ticklake.functions import epoch
from ticklake.jobs.exchange_rates import load_rates
from ticklake.jobs.stages import StageReport
from ticklake.operators import candles, klines, liquidity, ticks
from ticklake.operators.rows import prevent_broadcast, union_all
from ticklake.operators.ticks import TickKind
from ticklake.sources.file_sizes import scanned_bytes
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import ScratchSpace
from ticklake.sources.table import Table
from ticklake.sources.tick_index import TickIndex, hour_of

ORIGIN_TRADES = "trades"
ORIGIN_KLINE = "kline"

_CANDLE_TRADE_COUNT_SQL = f"if(origin = '{ORIGIN_TRADES}', trade_count, 0)"


def mark_stale(lake: Lake, kind: TickKind, *changed_dfs: DataFrame) -> None:
    """Mark facts as stale for ticks about to be written to or deleted from silver, if gold exists."""
    if kind is ticks.TRADES:
        minute = epoch.period_start("trade_timestamp", epoch.MINUTE).alias("trade_dt")
        mark_stale_candles(
            lake, union_all(df.select("symbol", minute) for df in changed_dfs)
        )
    elif lake.fact_market_metrics.exists():
        days_df = union_all(df.select("symbol", "partition_date") for df in changed_dfs)
        lake.stale_metrics.append(days_df.distinct())


def mark_stale_candles(lake: Lake, minutes_df: DataFrame) -> None:
    if lake.fact_ohlcv_1m.exists():
        lake.stale_candles.append(minutes_df.select(*candles.KEYS).distinct())


def publish_candles(lake: Lake) -> StageReport:
    """Rebuild the one-minute candles. Minutes without trades fall back to klines, if loaded."""
    trades_df = _read_committed_rows(lake.silver_trades)
    if trades_df.isEmpty() and not lake.klines.exists():
        return StageReport(skipped=True)
    with ScratchSpace(lake.spark) as scratch:
        candles_df = _compute_candles(lake, trades_df, None, scratch)
        lake.fact_ohlcv_1m.replace(candles_df)
        _clear_stale_markers(lake.stale_candles)
        return _build_report(trades_df, candles_df, _CANDLE_TRADE_COUNT_SQL)


def publish_metrics(lake: Lake) -> StageReport:
    """Rebuild the daily spread metrics."""
    quotes_df = _read_committed_rows(lake.silver_book_ticker)
    if quotes_df.isEmpty():
        return StageReport(skipped=True)
    with ScratchSpace(lake.spark) as scratch:
        metrics_df = scratch.hold(liquidity.market_metrics(quotes_df))
        lake.fact_market_metrics.replace(metrics_df)
        _clear_stale_markers(lake.stale_metrics)
        return _build_report(quotes_df, metrics_df, "ticker_count")


def correct_candles(lake: Lake) -> StageReport:
    """Recompute stale candles, or rebuild the table if it is empty, and log the changes."""
    table = lake.fact_ohlcv_1m
    table.recover()
    if table.read().isEmpty():
        report = publish_candles(lake)
        if not report.skipped:
            _log_candle_changes(lake, table.no_rows(), table.read())
        return report
    if (stale_df := lake.stale_candles.read()).isEmpty():
        return StageReport()

    with ScratchSpace(lake.spark) as scratch:
        stale_keys_df = scratch.hold(
            _with_origin_and_partition(stale_df.distinct(), ORIGIN_TRADES)
        )
        hours_df = stale_keys_df.select(
            "symbol", hour_of(unix_millis("trade_dt"))
        ).distinct()
        trades_df = TickIndex(lake, ticks.TRADES).in_hours(hours_df)
        recomputed_df = _compute_candles(lake, trades_df, stale_keys_df, scratch)

        existing_df = table.read_partitions_of(stale_keys_df, extras=True)
        _log_candle_changes(
            lake,
            existing_df.join(
                prevent_broadcast(stale_keys_df), candles.KEYS, "left_semi"
            ),
            recomputed_df,
        )
        unchanged_df = existing_df.join(
            prevent_broadcast(stale_keys_df), candles.KEYS, "left_anti"
        )
        table.replace_partitions(
            unchanged_df.unionByName(recomputed_df), vacated=stale_keys_df
        )
        _clear_stale_markers(lake.stale_candles)
        return _build_report(trades_df, recomputed_df, _CANDLE_TRADE_COUNT_SQL)


def correct_metrics(lake: Lake) -> StageReport:
    """Recompute stale daily metrics, or rebuild the table if it is empty."""
    table = lake.fact_market_metrics
    table.recover()
    if table.read().isEmpty():
        return publish_metrics(lake)
    if (stale_df := lake.stale_metrics.read()).isEmpty():
        return StageReport()

    lake.silver_book_ticker.recover()
    quotes_df = lake.silver_book_ticker.read_partitions_of(stale_df)
    with ScratchSpace(lake.spark) as scratch:
        recomputed_df = scratch.hold(liquidity.market_metrics(quotes_df))
        table.replace_partitions(recomputed_df, vacated=stale_df)
        _clear_stale_markers(lake.stale_metrics)
        return _build_report(quotes_df, recomputed_df, "ticker_count")


def _read_committed_rows(table: Table) -> DataFrame:
    table.recover()
    return table.read()


def _clear_stale_markers(marker_table: Table) -> None:
    if marker_table.exists():
        marker_table.clear()


def _build_report(
    source_df: DataFrame, facts_df: DataFrame, tick_count_sql: str
) -> StageReport:
    rows_read, facts_written = facts_df.selectExpr(
        f"coalesce(sum({tick_count_sql}), 0)", "count(*)"
    ).first()
    return StageReport(
        rows_read=rows_read,
        facts_written=facts_written,
        bytes_read=scanned_bytes(source_df),
    )


def _with_origin_and_partition(df: DataFrame, origin: str) -> DataFrame:
    """Add the candle table's ``origin`` column and ``trade_month`` partition column."""
    month = substring(epoch.utc_date(unix_millis("trade_dt")), 1, len("yyyy-MM"))
    return df.withColumns({"origin": lit(origin), "trade_month": month})


def _compute_candles(
    lake: Lake,
    trades_df: DataFrame,
    minutes_df: DataFrame | None,
    scratch: ScratchSpace,
) -> DataFrame:
    """Build candles for ``minutes_df`` (all minutes if None) from trades, falling back to klines."""
    aggregated_df = candles.build_candles(trades_df)
    if minutes_df is not None:
        # Filter after aggregating to avoid shuffling the raw trades.
        aggregated_df = aggregated_df.join(
            prevent_broadcast(minutes_df.select(*candles.KEYS).distinct()), candles.KEYS
        )
    candles_df = scratch.hold(_with_origin_and_partition(aggregated_df, ORIGIN_TRADES))
    if not lake.klines.exists():
        return candles_df
    lake.klines.recover()
    rates_df = load_rates(lake)
    if minutes_df is None:
        missing_df = klines.find_missing_candles(
            lake.klines.read(), candles_df, rates_df, lake.look_ahead
        )
    else:
        weeks_df = minutes_df.select(klines.week_of(unix_millis("trade_dt")))
        klines_df = lake.klines.read_partitions_of(weeks_df)
        missing_df = klines.find_missing_candles(
            klines_df, candles_df, rates_df, lake.look_ahead
        )
        missing_df = missing_df.join(
            prevent_broadcast(minutes_df), candles.KEYS, "left_semi"
        )
    return candles_df.unionByName(
        scratch.hold(_with_origin_and_partition(missing_df, ORIGIN_KLINE))
    )


def _log_candle_changes(lake: Lake, before_df: DataFrame, after_df: DataFrame) -> None:
    before_keys_df, after_keys_df = (
        df.selectExpr(*candles.KEYS, f"true AS {name}")
        for name, df in {"was": before_df, "stays": after_df}.items()
    )
    lake.candle_changes.append(
        before_keys_df.join(after_keys_df, candles.KEYS, "full").selectExpr(
            *candles.KEYS,
            "if(was, if(stays, 'recomputed', 'deleted'), 'inserted') AS change_kind",
            f"{epoch.now()}L AS changed_timestamp",
        )
    )

"""Restate trades that were converted at a fallback or outdated exchange rate."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from ticklake.functions import epoch
from ticklake.jobs import gold, silver
from ticklake.jobs.exchange_rates import load_rates
from ticklake.operators import rates
from ticklake.operators.ticks import TRADES
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import ScratchSpace
from ticklake.sources.tick_index import TickIndex


def restate_rates(lake: Lake, default_rate: float = rates.DEFAULT_RATE) -> int:
    """Restate stored trades whose rate differs from the official rate and return their count.

    Previous values are recorded in the ``restatements`` table. Corrections deferred during a rate
    outage are also applied, and any affected published candles are recomputed last.
    """
    with lake.exclusive(TRADES.name, wait=True):
        lake.silver_trades.recover()
        rates_df = load_rates(lake, default_rate)
        restated_count = _restate_trades(
            lake, lake.silver_trades.read(extras=True), rates_df
        )
        apply_rate_updates(lake, rates_df, default_rate)
        if lake.fact_ohlcv_1m.exists():
            gold.correct_candles(lake)
    return restated_count


def apply_rate_updates(
    lake: Lake, rates_df: DataFrame, default_rate: float = rates.DEFAULT_RATE
) -> None:
    """Update silver to match a full refresh with ``rates_df``, without reading bronze.

    Merges trades deferred during a rate outage and restates trades on days whose rate has since
    been published or revised. The caller must hold the trades lock.
    """
    if not rates.is_official(rates_df):
        return
    silver.merge_deferred(lake, rates_df, default_rate)
    lake.applied_rates.recover()
    if lake.applied_rates.exists():
        start_day = rates.first_changed_day(lake.applied_rates.read(), rates_df)
        if start_day is None:
            return
        index = TickIndex(lake, TRADES)
        candidates_df = index.read(
            index.extents.filter(col("hour") >= start_day * epoch.DAY // epoch.HOUR)
        )
        _restate_trades(
            lake, candidates_df.filter(isnotnull("ingestion_timestamp")), rates_df
        )
    lake.applied_rates.replace(rates_df)


def _restate_trades(lake: Lake, trades_df: DataFrame, rates_df: DataFrame) -> int:
    with ScratchSpace(lake.spark) as scratch:
        restated_df = scratch.hold(
            rates.restate_trades(trades_df, rates_df, lake.look_ahead)
        )
        restated_count = restated_df.count()
        if restated_count:
            lake.restatements.append(
                restated_df.withColumn("restated_timestamp", lit(epoch.now()))
            )
            gold.mark_stale(lake, TRADES, restated_df)
            lake.silver_trades.upsert(restated_df, TRADES.keys)
    return restated_count

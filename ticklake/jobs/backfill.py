"""Load the exchange's historical candles (klines) and use them to backfill gaps."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from ticklake.jobs import gold
from ticklake.operators import klines
from ticklake.operators.rows import latest_per_key, prevent_broadcast
from ticklake.operators.ticks import TRADES
from ticklake.sources.file_log import FileLog
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import ScratchSpace

logger = logging.getLogger(__name__)


def load_klines(lake: Lake) -> dict[str, int]:
    """Merge newly landed pages into the kline table and return invalid page counts by error."""
    with lake.exclusive(TRADES.name, wait=True), ScratchSpace(lake.spark) as scratch:
        file_log = FileLog(lake.kline_pages, lake.decoded_pages)
        if not file_log.n_new_files:
            return {}
        decoded_df = scratch.hold(klines.decode_with_problems(file_log.new_rows()))
        error_counts = dict(decoded_df.groupBy("problem").agg(F.sum("pages")).collect())
        if error_counts.pop(None, None) is not None:
            _merge_klines(
                lake, decoded_df.filter(isnull("problem")).drop("problem", "pages")
            )
        file_log.commit()
    if error_counts:
        logger.warning(
            "Pages of historical candles that must be fetched again: %s", error_counts
        )
    return error_counts


def backfill_candles(lake: Lake) -> None:
    """Load new pages and backfill each minute without trades from its latest closed kline."""
    load_klines(lake)
    with lake.exclusive(TRADES.name, wait=True):
        gold.correct_candles(lake)


def _merge_klines(lake: Lake, decoded_df: DataFrame) -> None:
    """Upsert new klines, rewriting only the affected weekly partitions."""
    table = lake.klines
    updates_df = decoded_df.select("*", klines.week_of("open_time"))
    table.recover()
    existing_df = table.read_partitions_of(updates_df, extras=True)
    matched_df = existing_df.join(
        prevent_broadcast(updates_df), list(klines.KEYS), "left_semi"
    )
    gold.mark_stale_candles(
        lake, klines.select_closed_minutes(updates_df.unionByName(matched_df))
    )
    if table.exists():
        updates_df = latest_per_key(
            existing_df.unionByName(updates_df), klines.KEYS, klines.RECENCY_ORDER
        )
    table.replace_partitions(updates_df)

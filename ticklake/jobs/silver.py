"""Bronze to silver: quarantine rejected rows, then deduplicate and upsert the valid ones."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if

from ticklake.jobs import gold, quarantine
from ticklake.jobs.stages import StageReport
from ticklake.operators import ticks, versions
from ticklake.operators.merging import fits_broadcast, match_stored
from ticklake.operators.rates import DEFAULT_RATE, convert_trades, is_official
from ticklake.operators.ticks import TickKind
from ticklake.session import run_concurrently
from ticklake.sources.file_sizes import repartition_if_skewed
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import ScratchSpace
from ticklake.sources.tick_index import TickIndex


def merge_ticks(
    lake: Lake,
    kind: TickKind,
    rates: DataFrame | None = None,
    default_rate: float = DEFAULT_RATE,
    *,
    new_rows: DataFrame | None = None,
) -> StageReport:
    """Merge a bronze table, or only its ``new_rows``, into silver. Trades require ``rates``.

    Without official rates, a trade is stored at the default rate, or skipped if it would overwrite
    one that has an official rate. In both cases it is also queued for ``merge_deferred``. The
    caller must hold the lake's lock.
    """
    source = lake.table(kind.bronze_table)
    if new_rows is None and not source.exists():
        return StageReport(skipped=True)
    bronze_df = source.read() if new_rows is None else new_rows

    def validate_and_deduplicate() -> DataFrame:
        checked_df = kind.check(repartition_if_skewed(bronze_df))
        return scratch.hold(
            ticks.deduplicate_with_counts(kind, checked_df, _get_merge_keys(lake, kind))
        )

    def quarantine_rejected_rows() -> None:
        if rows_rejected:
            quarantine.insert_missing_rejects(
                lake, kind, ticks.filter_rejected(deduplicated_df), new_rows
            )

    def upsert_valid_rows() -> int:
        if not key_count:
            return 0
        valid_df = ticks.filter_valid(deduplicated_df).drop("copies")
        if kind is not ticks.TRADES:
            return _upsert(lake, index, valid_df, key_count, scratch)
        if in_outage := not is_official(rates):
            lake.deferred_trades.append(valid_df)
        converted_df = convert_trades(valid_df, rates, default_rate, lake.look_ahead)
        return _upsert(lake, index, converted_df, key_count, scratch, in_outage)

    with ScratchSpace(lake.spark) as scratch:
        deduplicated_df, index = run_concurrently(
            lake.spark, [validate_and_deduplicate, partial(TickIndex, lake, kind)]
        )
        rows_read, rows_rejected, key_count = deduplicated_df.selectExpr(
            "coalesce(sum(copies), 0)",
            "coalesce(sum(copies) FILTER (WHERE rejection_code IS NOT NULL), 0)",
            "count_if(rejection_code IS NULL)",
        ).first()
        _, matched_count = run_concurrently(
            lake.spark, [quarantine_rejected_rows, upsert_valid_rows]
        )
    return StageReport(
        skipped=rows_read == 0,
        rows_read=rows_read,
        rows_rejected=rows_rejected,
        duplicates_removed=rows_read - rows_rejected - key_count,
        keys_matched=matched_count,
        keys_inserted=key_count - matched_count,
    )


def merge_deferred(
    lake: Lake, rates: DataFrame, default_rate: float = DEFAULT_RATE
) -> None:
    """Reprocess trades deferred during a rate outage, using the given official ``rates``."""
    deferred_df = lake.deferred_trades.read()
    if not deferred_df.isEmpty():
        with ScratchSpace(lake.spark) as scratch:
            latest_df = ticks.deduplicate(
                deferred_df, _get_merge_keys(lake, ticks.TRADES)
            )
            converted_df = scratch.hold(
                convert_trades(latest_df, rates, default_rate, lake.look_ahead)
            )
            _upsert(
                lake,
                TickIndex(lake, ticks.TRADES),
                converted_df,
                converted_df.count(),
                scratch,
            )
        lake.deferred_trades.clear()


def _get_merge_keys(lake: Lake, kind: TickKind) -> list[str]:
    return [kind.id_column] if lake.global_ids else kind.keys


def _upsert(
    lake: Lake,
    index: TickIndex,
    updates_df: DataFrame,
    count: int,
    scratch: ScratchSpace,
    in_outage: bool = False,
) -> int:
    """Upsert ``count`` incoming rows, skipping no-op updates, and return the matched key count."""
    kind = index.kind
    merge_keys = _get_merge_keys(lake, index.kind)
    target = lake.table(kind.silver_table)
    superseded_df = target.no_rows()
    matched_count = 0
    unchanged_count = 0
    if target.exists():
        lookup_df = updates_df
        if not fits_broadcast(count):
            lookup_df = scratch.hold(index.within_stored_ids(updates_df, merge_keys))
        existing_df = (
            index.near_ids(lookup_df) if lake.global_ids else index.near_keys(lookup_df)
        )
        matches_df = scratch.hold(
            match_stored(kind, existing_df, lookup_df, count, in_outage, merge_keys)
        )
        superseded_df = matches_df.filter("NOT stays")
        key_status_df = matches_df.groupBy(*merge_keys).agg(
            bool_or("stays").alias("stays")
        )
        matched_count, unchanged_count = key_status_df.agg(
            F.count("*"), count_if("stays")
        ).first()
        if 0 < unchanged_count < count:
            updates_df = scratch.hold(
                updates_df.join(key_status_df.filter("stays"), merge_keys, "left_anti")
            )
    if unchanged_count < count:
        gold.mark_stale(lake, kind, updates_df, superseded_df)
        target.upsert(updates_df, kind.keys, replacing=superseded_df)
    return matched_count


def publish_trade_versions(lake: Lake) -> None:
    """Rebuild the trade version history from bronze."""
    with lake.exclusive("trade_versions"), ScratchSpace(lake.spark) as scratch:
        trades_df = ticks.filter_valid(ticks.check_trades(lake.bronze_trades.read()))
        trade_events_df = scratch.hold(
            trades_df.drop("partition_date", "partition_hour")
        )
        lake.trade_versions.replace(versions.trade_versions(trade_events_df))

"""Find the stored ticks that incoming ticks replace during an upsert.

A key can recur under any date, so the tick index selects the files to scan. Ids increase over
time, so within those files incoming ticks fall in a few narrow id ranges. These let the scan skip
row groups by their statistics. A Bloom filter of incoming keys keeps other rows out of the shuffle.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, isnotnull, lit, struct

from ticklake.operators.key_filter import filter_candidates
from ticklake.operators.rows import MAX_BROADCAST_ROWS, prevent_broadcast
from ticklake.operators.ticks import ARRIVAL_COLUMNS, TRADES, TickKind

# Id buckets are sized so that consecutive incoming ids would fill about this many.
_STRETCHES = 1_000

# Skip range pruning when the incoming ids fall in more buckets than this.
_MAX_STRETCHES = 100_000

_MAX_PUSHED_RANGES = 32
_RATE_COLUMNS = ("usd_brl", "exchange_date")


def fits_broadcast(count: int) -> bool:
    """Return whether ``count`` incoming ticks are within the broadcast row limit."""
    return count <= MAX_BROADCAST_ROWS


def match_stored(
    kind: TickKind,
    stored: DataFrame,
    incoming: DataFrame,
    count: int,
    in_outage: bool = False,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Return stored ticks that match a key in ``incoming``, which has at most ``count`` rows.

    Each row has the tick's key, partition and timestamp, and ``stays``, which is true if the tick
    is kept rather than replaced. The join ``keys`` default to symbol and id.
    """
    keys = list(keys or kind.keys)
    output_columns = [*kind.keys, "partition_date", kind.time_column]
    projected = stored.select(
        *output_columns, *ARRIVAL_COLUMNS, *(_RATE_COLUMNS if kind is TRADES else ())
    )
    candidates = _prune_by_id_ranges(
        projected, incoming, kind.id_column, shift=(count // _STRETCHES).bit_length()
    )
    if fits_broadcast(count):
        incoming = broadcast(incoming)
    else:
        # Deduplicate to avoid skew: all copies of a stored tick would be shuffled to one task.
        candidates = filter_candidates(candidates, incoming, keys).distinct()
        incoming = prevent_broadcast(incoming)
    joined = candidates.alias("old").join(incoming.alias("new"), keys)
    stored_columns = (f"old.{name}" for name in output_columns)
    keep_stored = _should_keep_stored(kind, in_outage).alias("stays")
    return joined.select(*stored_columns, keep_stored).distinct()


def _prune_by_id_ranges(
    stored: DataFrame, incoming: DataFrame, id_column: str, shift: int
) -> DataFrame:
    """Filter stored ticks to a few ranges covering the incoming buckets of ``2 ** shift`` ids."""
    bucket_sql = f"shiftright({id_column}, {shift})"
    bucket_rows = (
        incoming.selectExpr(bucket_sql).distinct().limit(_MAX_STRETCHES + 1).collect()
    )
    if not 0 < len(bucket_rows) <= _MAX_STRETCHES:
        return stored
    buckets = sorted(row[0] for row in bucket_rows)
    range_predicate = " OR ".join(
        f"{id_column} BETWEEN {first << shift}L AND {((last + 1) << shift) - 1}L"
        for first, last in compute_covering_ranges(buckets, _MAX_PUSHED_RANGES)
    )
    return stored.filter(range_predicate)


def compute_covering_ranges(
    sorted_values: Sequence[int], limit: int
) -> list[tuple[int, int]]:
    """Cover ascending values with at most ``limit`` inclusive ranges, split at the widest gaps."""
    gaps = [(low, high) for low, high in pairwise(sorted_values) if high - low > 1]
    widest_gaps = sorted(gaps, key=lambda gap: gap[1] - gap[0], reverse=True)[
        : limit - 1
    ]
    bounds = [
        sorted_values[0],
        *(bound for gap in sorted(widest_gaps) for bound in gap),
        sorted_values[-1],
    ]
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def _should_keep_stored(kind: TickKind, in_outage: bool) -> Column:
    """Return whether the stored tick arrived later, or is the same record with the same FX rate.

    A tick without arrival metadata counts as earlier. During a rate source outage, a trade
    converted at an official rate is never replaced.
    """

    def build_struct_pair(columns: Sequence[str]) -> list[Column]:
        return [
            struct(*(f"{side}.{name}" for name in columns)) for side in ("old", "new")
        ]

    old_arrival, new_arrival = build_struct_pair(ARRIVAL_COLUMNS)
    if kind is not TRADES:
        return old_arrival >= new_arrival
    old_rate, new_rate = build_struct_pair(_RATE_COLUMNS)
    keep_official_rate = isnotnull("old.exchange_date") & lit(in_outage)
    return (
        (old_arrival > new_arrival)
        | ((old_arrival == new_arrival) & (old_rate == new_rate))
        | keep_official_rate
    )

"""Distributed running aggregates, fills and lag/lead for series too large for one task.

A regular window sends all rows of a key to one task, and one symbol can be a third of the market.
To avoid this skew, each series is split into contiguous slices. Each slice is aggregated, the
summaries are accumulated, and each slice gets a carry-in row with the accumulated value from the
other slices. A window over each individual slice then gives the exact result.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    expr,
    from_json,
    get,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from ticklake.functions import epoch
from ticklake.operators.rows import union_all
from ticklake.session import parallelism

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 32
MAX_SLICES = 2**14

_POSITION = "_position"
_SLICE = "_slice"


@dataclass(frozen=True)
class Measure:
    """A running calculation over an ordered series. Nulls are ignored.

    Without an ``aggregate``, the result is the nearest non-null value.
    """

    value: Column | str
    aggregate: Callable[[str], Column] | None = None
    includes_own_row: bool = True
    looks_ahead: bool = False

    @property
    def column(self) -> Column:
        return col(self.value) if isinstance(self.value, str) else self.value

    def summary(self, name: str, order_by: Sequence[str]) -> Column:
        """Return the aggregate that reduces a slice to the value carried into other slices."""
        if self.aggregate is not None:
            return self.aggregate(name)
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(name, when(isnotnull(name), struct(*order_by)))

    def running(
        self, name: str, window: WindowSpec, order_by: Sequence[str], frame_end: int
    ) -> Column:
        """Evaluate the measure up to row offset ``frame_end``, with null sort keys first."""
        direction = desc_nulls_first if self.looks_ahead else asc_nulls_first
        frame = window.orderBy(*map(direction, order_by)).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        value = (
            last(name, ignorenulls=True)
            if self.aggregate is None
            else self.aggregate(name)
        )
        return value.over(frame)


def running_sum(value: Column | str) -> Measure:
    """Return the cumulative sum up to and including the current row."""
    return Measure(value, F.sum)


def reverse_running_sum(value: Column | str) -> Measure:
    """Return the sum of the current row and all following rows."""
    return Measure(value, F.sum, looks_ahead=True)


def running_max(value: Column | str) -> Measure:
    """Return the maximum up to and including the current row."""
    return Measure(value, F.max)


def running_min(value: Column | str) -> Measure:
    """Return the minimum up to and including the current row."""
    return Measure(value, F.min)


def forward_fill(value: Column | str) -> Measure:
    """Fill nulls with the previous non-null value."""
    return Measure(value)


def backward_fill(value: Column | str) -> Measure:
    """Fill nulls with the next non-null value."""
    return Measure(value, looks_ahead=True)


def previous_value(value: Column | str) -> Measure:
    """Return the last non-null value before the current row."""
    return Measure(value, includes_own_row=False)


def next_value(value: Column | str) -> Measure:
    """Return the first non-null value after the current row."""
    return Measure(value, includes_own_row=False, looks_ahead=True)


def scan(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add ``measures`` computed over each key's rows, sorted by ``order_by``.

    Slice boundaries are quantiles of a bounded sample, so even a hot symbol, minute or millisecond
    is split evenly. The sample only affects load balancing, never the results. Boundaries are
    literals in the query plan, so a retried task sees the same slices.

    ``order_by`` must be non-null and unique within a key, except for exact duplicates. Duplicates
    are preserved and may be split across slices by input position. ``df`` is read several times,
    so pass a stored table or a checkpoint.
    """
    num_tasks = parallelism(df.sparkSession)
    depth = (min(SLICES_PER_TASK * num_tasks, MAX_SLICES) - 1).bit_length()
    key_hash = f"xxhash64({', '.join(keys)})" if keys else "0L"
    position = expr(
        f"struct({key_hash} AS key_hash, {', '.join(order_by)}, monotonically_increasing_id() AS copy)"
    )
    positions = df.select(position.alias(_POSITION)).select(f"{_POSITION}.*")
    boundaries = _compute_slice_boundaries(positions, 2**depth)
    sliced = _with_slice(df, position, positions.schema, boundaries)

    # Only keys that contain a boundary can span slices; other keys need no summary.
    split_hashes = ", ".join(
        f"{value}L" for value in sorted({boundary.key_hash for boundary in boundaries})
    )
    is_split = expr(f"{key_hash} IN ({split_hashes})" if boundaries else "false")
    return _scan_slices(sliced, keys, order_by, is_split, measures, num_tasks)


def scan_periods(
    df: DataFrame, keys: Sequence[str], time: str, **measures: Measure
) -> DataFrame:
    """Like ``scan``, for data with at most one row per key and period, such as candles.

    ``time`` is in epoch milliseconds. A day has a bounded number of periods, so the data is
    sliced by day and no sampling is needed.
    """
    sliced = df.withColumn(_SLICE, epoch.period_index(time, epoch.DAY))
    return _scan_slices(sliced, keys, [time], lit(True), measures)


def _compute_slice_boundaries(positions: DataFrame, num_slices: int) -> list[Row]:
    """Return ``num_slices - 1`` boundaries that divide the rows into roughly equal slices."""
    fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / max(positions.count(), 1))
    sample = sorted(positions.sample(fraction=fraction, seed=0).collect())
    return [
        sample[i * len(sample) // num_slices] for i in range(1, num_slices) if sample
    ]


def _with_slice(
    df: DataFrame, position: Column, position_schema: StructType, boundaries: list[Row]
) -> DataFrame:
    """Assign slice IDs by binary search over ``boundaries``, computing one bit per step."""
    sliced = df.withColumns({_POSITION: position, _SLICE: lit(0)})
    for level in reversed(range(len(boundaries).bit_length())):
        pivots_json = json.dumps(
            [
                boundary.asDict()
                for boundary in boundaries[2**level - 1 :: 2 ** (level + 1)]
            ]
        )
        pivot = get(from_json(lit(pivots_json), ArrayType(position_schema)), _SLICE)
        slice_id = expr(f"{_SLICE} * 2") + (col(_POSITION) >= pivot).cast("int")
        sliced = sliced.withColumn(_SLICE, slice_id)
    return sliced.drop(_POSITION)


def _scan_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    is_split: Column,
    measures: dict[str, Measure],
    num_tasks: int | None = None,
) -> DataFrame:
    """Compute ``measures`` within each slice, carrying in values from the other slices.

    Set ``num_tasks`` to distribute equal-sized slices round-robin; otherwise Spark uses hash
    partitioning.
    """
    values = sliced.withColumns(
        {name: measure.column for name, measure in measures.items()}
    )
    summaries = (
        values.filter(is_split)
        .groupBy(_SLICE, *keys)
        .agg(
            *(
                measure.summary(name, order_by).alias(name)
                for name, measure in measures.items()
            )
        )
    )
    # This window has one row per slice, so it is small even without partition keys.
    summary_window = Window.partitionBy(*keys)
    carry_in = summaries.withColumns(
        {
            name: measure.running(name, summary_window, [_SLICE], -1)
            for name, measure in measures.items()
        }
    )
    combined = union_all([values, carry_in])
    if num_tasks is not None:
        combined = combined.repartitionById(num_tasks, _SLICE)
    slice_window = Window.partitionBy(_SLICE, *keys)
    results = {
        name: measure.running(
            name, slice_window, order_by, 0 if measure.includes_own_row else -1
        )
        for name, measure in measures.items()
    }
    # Drop the carry-in rows, which have null sort keys.
    return combined.withColumns(results).filter(isnotnull(order_by[0])).drop(_SLICE)

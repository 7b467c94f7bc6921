"""Data-skipping index of the id ranges and hours in each silver file.

Partition pruning is not enough: ids are sequential per symbol, a key can reappear under another
date, and a tick's event time may fall outside its partition date. The index is derived solely from
the data files and is refreshed whenever it is opened, so it stays correct after any write or crash.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright, xxhash64

from ticklake.functions import epoch
from ticklake.operators.rows import broadcast_if_small
from ticklake.operators.ticks import TickKind
from ticklake.sources.file_log import FileLog, filter_by_files
from ticklake.sources.lake import Lake

SYMBOL_HOUR = ["symbol", "hour"]

# Ranges are tracked per block of 2^16 ids, so a single outlier id does not widen them.
_BLOCK_BITS = 16

# Lookup ids are grouped into ranges of up to 2^8 ids.
_RUN_BITS = 8


def hour_of(millis: Column | str) -> Column:
    return epoch.period_index(millis, epoch.HOUR).alias("hour")


def _id_block(id_column: str) -> Column:
    return shiftright(id_column, _BLOCK_BITS).alias("block")


def _checksum(kind: TickKind) -> Column:
    """Return an additive checksum of ids, times and USD prices, independent of file layout."""
    digest = xxhash64(kind.id_column, kind.time_column, *kind.usd_prices)
    # Sum the 32-bit halves as longs. A decimal sum would allocate objects for every row.
    high = F.sum(shiftright(digest, 32))
    low = F.sum(digest.bitwiseAND(2**32 - 1))
    return (high.cast("decimal(20, 0)") * 2**32 + low).alias("checksum")


def _id_range(min_column: str, max_column: str) -> list[Column]:
    return [F.min(min_column).alias("first_id"), F.max(max_column).alias("last_id")]


class TickIndex:
    """Indexed snapshot of a silver table. The caller must hold the table's lock."""

    def __init__(self, lake: Lake, kind: TickKind):
        table = lake.table(kind.silver_table)
        index_table = lake.table(f"index_{kind.name}")
        table.recover()
        self.kind = kind
        self._exists = table.exists()
        self._rows = table.read(extras=True)
        if self._exists:
            file_log = FileLog(table, index_table)
            id_column = kind.id_column
            file_log.commit(
                file_log.new_rows(self._rows)
                .groupBy(
                    "file_id", "symbol", hour_of(kind.time_column), _id_block(id_column)
                )
                .agg(*_id_range(id_column, id_column), _checksum(kind))
                .drop("block")
            )
        self.extents = index_table.read() if self._exists else index_table.no_rows()

    def read(self, extents: DataFrame) -> DataFrame:
        """Read all ticks from the files referenced by the given rows of ``self.extents``."""
        return (
            filter_by_files(self._rows, extents).drop("file_id")
            if self._exists
            else self._rows
        )

    def within_stored_ids(self, ticks: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``ticks`` whose ``keys`` may already exist. Most fall outside stored id ranges."""
        id_column = self.kind.id_column
        group_keys = [name for name in keys if name != id_column]
        blocks = self.extents.groupBy(*group_keys, _id_block("first_id"))
        stored_ranges = broadcast_if_small(
            blocks.agg(*_id_range("first_id", "last_id"))
        )
        joined = ticks.select("*", _id_block(id_column)).join(
            stored_ranges, [*group_keys, "block"]
        )
        return joined.filter(f"{id_column} BETWEEN first_id AND last_id").select(
            *ticks.columns
        )

    def near_keys(self, ticks: DataFrame) -> DataFrame:
        """Read the files that may contain a key from ``ticks``."""
        id_column = self.kind.id_column
        # Join ranges to ranges. Individual ticks would fan out to every stored hour in their block.
        buckets = ticks.groupBy("symbol", shiftright(id_column, _RUN_BITS))
        lookups = buckets.agg(*_id_range(id_column, id_column)).toDF(
            "of", "run", "low", "high"
        )
        blocks = self.extents.groupBy("file_id", "symbol", _id_block("first_id"))
        stored_ranges = blocks.agg(*_id_range("first_id", "last_id"))
        overlaps = expr("symbol = of AND low <= last_id AND high >= first_id")
        in_block = _id_block("low") == col("block")
        return self.read(stored_ranges.join(lookups, in_block & overlaps, "left_semi"))

    def near_ids(self, ticks: DataFrame) -> DataFrame:
        """Read the files that may contain an id from ``ticks``, regardless of symbol."""
        blocks = ticks.select(_id_block(self.kind.id_column)).distinct()
        in_block = _id_block("first_id") == col("block")
        return self.read(self.extents.join(blocks, in_block, "left_semi"))

    def in_hours(self, hours: DataFrame) -> DataFrame:
        """Read the ticks for each given ``symbol`` and ``hour``, adding an ``hour`` column."""
        stored = self.read(self.extents.join(hours, SYMBOL_HOUR, "left_semi"))
        with_hour = stored.select("*", hour_of(self.kind.time_column))
        return with_hour.join(hours, SYMBOL_HOUR, "left_semi")

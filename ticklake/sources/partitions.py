"""Extract partition values from file paths and filter rows by partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    lit,
    replace,
    substring_index,
    try_url_decode,
    when,
)

MAX_LISTED = 100_000

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_value_from_path(column_name: str) -> Column:
    """Extract a partition column's value, as a string, from each row's file path."""
    path_suffix = substring_index("_metadata.file_path", f"/{column_name}=", -1)
    raw_value = substring_index(path_suffix, "/", 1)
    # Values are escaped twice: once in the directory name and again in the URI.
    return when(
        raw_value.contains("%"), _unescape_path_value(_unescape_path_value(raw_value))
    ).when(raw_value != _NULL_PARTITION_VALUE, raw_value)


def _unescape_path_value(text: Column) -> Column:
    """Percent-decode ``text``. Unlike form decoding, this preserves plus signs."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


class PartitionFilter:
    """Filter rows by whether their partition occurs in ``df``.

    Up to ``MAX_LISTED`` partitions are inlined as a literal predicate, so scans prune all other
    files. Larger sets fall back to a semi or anti join.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._values = df.select(*columns).distinct()
        hash_expr = f"xxhash64({', '.join(columns)})"
        hash_rows = self._values.selectExpr(hash_expr).limit(MAX_LISTED + 1).collect()
        self.is_empty = not hash_rows
        self._filter = None
        if len(hash_rows) <= MAX_LISTED:
            hash_literals = ", ".join(f"{row[0]}L" for row in hash_rows)
            self._filter = f"{hash_expr} IN ({hash_literals})" if hash_rows else "false"

    def inside(self, df: DataFrame) -> DataFrame:
        if self._filter is None:
            return df.join(self._values, self._values.columns, "left_semi")
        return df.filter(self._filter)

    def outside(self, df: DataFrame) -> DataFrame:
        if self._filter is None:
            return df.join(self._values, self._values.columns, "left_anti")
        return df.filter(f"NOT {self._filter}")

"""Prefilter a large table by join key to avoid shuffling rows that cannot match.

The lookup keys populate a Bloom filter, stored as a table of bounded size that can be broadcast
regardless of the key count. It has no false negatives, and an exact join removes false positives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from ticklake.operators.rows import MAX_BROADCAST_ROWS, prevent_broadcast

# Each key sets three of the 64 bits in one word. The false positive rate is 1% at a million keys.
_WORDS = MAX_BROADCAST_ROWS
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))" for shift in (40, 48, 56)
)


def filter_candidates(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows of ``df`` whose keys are in ``lookup``, plus possible false positives."""
    return _with_bloom_match(df, lookup, keys).filter("_may_match").drop("_may_match")


def exclude_keys(df: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti join ``df`` with ``excluded`` on ``keys``. Both inputs may be read more than once."""
    excluded = excluded.select(*keys)
    if excluded.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(excluded), list(keys), "left_anti")
    flagged = _with_bloom_match(df, excluded, keys)
    false_positives = flagged.filter("_may_match").join(
        prevent_broadcast(excluded), list(keys), "left_anti"
    )
    return false_positives.unionByName(flagged.filter("NOT _may_match")).drop(
        "_may_match"
    )


def _with_bloom_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Cast first: equal keys hash to the same value only if their types match.
    lookup_keys = lookup.select(
        *(col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_filter = (
        _with_bloom_position(lookup_keys, keys)
        .groupBy("_word")
        .agg(bit_or("_bits").alias("_set"))
    )
    joined = _with_bloom_position(df, keys).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.select(*df.columns, expr("(_set & _bits) <=> _bits AS _may_match"))


def _with_bloom_position(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    position_columns = {
        "_word": pmod("_digest", lit(_WORDS)),
        "_bits": expr(_BLOOM_MASK_SQL),
    }
    return df.withColumn("_digest", xxhash64(*keys)).withColumns(position_columns)

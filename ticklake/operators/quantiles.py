"""Exact and approximate quantiles for arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit
from pyspark.sql.types import LongType

from ticklake.operators import series
from ticklake.session import checkpoint

ALL = "ALL"

# KLL sketches of this size have a rank error below 0.15% with 99% confidence.
_SKETCH_SIZE = 2_000


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per key with ``value_count`` and each linearly interpolated quantile.

    Spark's ``percentile`` holds a group's distinct values in the memory of one task. This ranks
    them with a distributed running count instead. ``value_column`` must not contain nulls;
    ``weight`` names an optional column of frequency weights.
    """
    occurrences = count("*") if weight is None else F.sum(weight)
    histogram = df.groupBy(*keys, value_column).agg(occurrences.alias("_count"))
    ranked = series.scan(
        checkpoint(histogram),
        keys,
        [value_column],
        _up_to=series.running_sum("_count"),
        _onwards=series.reverse_running_sum("_count"),
    ).withColumn("_size", expr("_up_to + _onwards - _count"))

    quantiles = []
    for name, probability in probabilities.items():
        position = f"{float(probability)!r}D * (_size - 1)"
        lower = f"min(double({value_column})) FILTER (WHERE _up_to > floor({position}))"
        upper = f"min(double({value_column})) FILTER (WHERE _up_to > ceil({position}))"
        fraction = f"max({position} % 1)"
        interpolated = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
        quantiles.append(
            expr(f"if({lower} = {upper}, {lower}, {interpolated})").alias(name)
        )
    return ranked.groupBy(*keys).agg(F.max("_size").alias("value_count"), *quantiles)


def with_overall(df: DataFrame, key: str) -> DataFrame:
    """Add a copy of each row with ``key`` set to ``ALL``. Intended for pre-aggregated data."""
    return df.withColumn(key, explode(array(key, lit(ALL))))


def sketched_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and approximate quantiles per key, plus an ``ALL`` rollup.

    Each estimate is an actual value from its group. The input is read once: the rollup merges
    the per-group sketches across the last key.
    """
    sql_type = "bigint" if df.schema[value_column].dataType == LongType() else "double"
    sketches = df.groupBy(*keys).agg(
        count(value_column).alias("value_count"),
        expr(f"kll_sketch_agg_{sql_type}({value_column}, {_SKETCH_SIZE})").alias(
            "sketch"
        ),
    )
    merged = (
        with_overall(sketches.filter("value_count > 0"), keys[-1])
        .groupBy(*keys)
        .agg(
            F.sum("value_count").alias("value_count"),
            expr(f"kll_merge_agg_{sql_type}(sketch, {_SKETCH_SIZE})").alias("sketch"),
        )
    )
    estimates = [
        f"kll_sketch_get_quantile_{sql_type}(sketch, {float(probability)!r}D) AS {name}"
        for name, probability in probabilities.items()
    ]
    return merged.selectExpr(*keys, "value_count", *estimates)

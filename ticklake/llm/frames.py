"""DataFrame helpers that work regardless of the input's other column names."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit, shiftright

from ticklake.operators.rows import broadcast_if_small, evaluate_once, explode_range
from ticklake.session import checkpoint, parallelism


def nested_literal(value: object, schema: str) -> Column:
    """Build a literal column from nested lists and dicts. The optimizer parses it only once."""
    return from_json(lit(json.dumps(value)), schema)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a column, evaluating the struct once per row."""
    temp_name = _temp_column_name()
    df = evaluate_once(df, temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def with_udf_result(
    df: DataFrame, output_col: str, udf: Callable[[Column], Column], argument: Column
) -> DataFrame:
    """Add ``udf(argument)`` as a column, preventing the optimizer from inlining the argument.

    Spark cannot plan a Python UDF over nested lambdas.
    """
    temp_name = _temp_column_name()
    return (
        evaluate_once(df, temp_name, argument)
        .withColumn(output_col, udf(col(temp_name)))
        .drop(temp_name)
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it back to rows with skewed keys.

    Adaptive query execution splits skewed keys only if the join itself shuffles both sides, so
    the aggregate must not already be partitioned by the join key.
    """
    return aggregated.hint("rebalance")


def deduplicate_by_key(
    df: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one row of ``df`` for each ``key`` value in the single-column ``keys_to_keep``.

    Duplicates are combined map-side before the only shuffle of ``df``, which the join reuses.
    """
    key_name = _temp_column_name()
    deduplicated = df.withColumn(key_name, key).dropDuplicates([key_name])
    return deduplicated.join(keys_to_keep.toDF(key_name), key_name, "left_semi").drop(
        key_name
    )


def with_shuffled_positions(
    df: DataFrame, group_col: str, sort_hash: Column, output_col: str
) -> DataFrame:
    """Add zero-based row numbers per group, ordered by the 64-bit ``sort_hash`` and then by value.

    Intended for narrow DataFrames. To avoid processing a whole group in one task, the hash's
    leading bits split it into even slices. Each slice is numbered independently and offset by the
    total size of the preceding slices. Identical rows are shuffled as one row with a count.
    """
    n_tasks = parallelism(df.sparkSession)
    row_counts = checkpoint(
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumn("_slice", shiftright(sort_hash, 62 - n_tasks.bit_length()))
    )
    group_window = Window.partitionBy(group_col).orderBy("_slice")
    slice_offsets = checkpoint(
        row_counts.groupBy(group_col, "_slice")
        .agg(F.sum("_copies").alias("_size"))
        .withColumn("_start", F.sum("_size").over(group_window) - col("_size"))
    )
    slice_window = Window.partitionBy(group_col, "_slice").orderBy(
        sort_hash, *df.columns
    )
    with_offsets = row_counts.withColumn(
        "_end", F.sum("_copies").over(slice_window)
    ).join(broadcast_if_small(slice_offsets), [group_col, "_slice"])
    end = col("_start") + col("_end")
    numbered = explode_range(
        with_offsets, output_col, end - col("_copies"), end - 1, n_tasks
    )
    return numbered.select(*df.columns, output_col)

"""General-purpose DataFrame helpers that tolerate data skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, explode, struct

from ticklake.functions.json_text import JsonObject

MAX_BROADCAST_ROWS = 250_000

_RANGE_CHUNK_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that downstream filters can read without re-evaluating it.

    Predicate pushdown inlines a projected expression into the filter, which would parse a payload
    once per field. Spark does not inline the output of a generator.
    """
    return df.select("*", explode(array(expr)).alias(name))


def with_json_fields(df: DataFrame, document: JsonObject) -> DataFrame:
    """Parse ``document`` once per row, so that its fields can be read."""
    return evaluate_once(df, document.column, document.parsed())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with any extra ``aggregates``.

    Uses an aggregation so that duplicates of a hot key are combined before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("_row"), *agg_exprs
    )
    return latest.select(*keys, "_row.*", *aggregates)


def explode_range(
    df: DataFrame, name: str, first: Column, last: Column, tasks: int | None = None
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, inclusive.

    Rows with an empty range are dropped. Ranges are split into chunks to bound array size. If
    ``tasks`` is set, the chunks are repartitioned to spread very long ranges across tasks.
    """
    chunks = (
        df.withColumns({"_first": first.cast("long"), "_last": last.cast("long")})
        .filter("_first <= _last")
        .withColumn(
            "_run", F.expr(f"explode(sequence(_first, _last, {_RANGE_CHUNK_SIZE}))")
        )
    )
    if tasks is not None:
        chunks = chunks.repartition(tasks, *df.columns, "_run")
    range_values = F.expr(
        f"explode(sequence(_run, least(_run + {_RANGE_CHUNK_SIZE - 1}, _last)))"
    )
    return chunks.withColumn(name, range_values).drop("_first", "_last", "_run")


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count and is intended for narrow, materialized inputs. Above ``max_rows`` the
    join shuffles, and adaptive query execution handles skewed keys.
    """
    return broadcast(df) if df.count() <= max_rows else df


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that an unbounded input is not broadcast through the driver.

    Spark estimates size from the files, where millions of symbol-minute rows compress to a few MB.
    """
    return df.hint("merge")

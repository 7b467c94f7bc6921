"""Write rejected rows to the quarantine tables, preserving their duplicate counts from bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from ticklake.functions import epoch
from ticklake.operators import ticks
from ticklake.operators.rows import broadcast_if_small, explode_range
from ticklake.operators.ticks import TickKind
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import ScratchSpace

_IDENTITY_COLUMNS = [*ticks.ARRIVAL_COLUMNS, "raw_json"]
_ROWS_PER_TASK = 100_000


def quarantine_rejects(lake: Lake, kind: TickKind) -> None:
    """Validate a bronze table and quarantine its rejected rows without modifying silver."""
    checked_df = kind.check(lake.table(kind.bronze_table).read())
    with lake.exclusive(kind.name), ScratchSpace(lake.spark) as scratch:
        insert_missing_rejects(
            lake,
            kind,
            scratch.hold(
                ticks.deduplicate_with_counts(kind, ticks.filter_rejected(checked_df))
            ),
        )


def insert_missing_rejects(
    lake: Lake,
    kind: TickKind,
    rejected_df: DataFrame,
    new_rows: DataFrame | None = None,
) -> None:
    """Append the ``copies`` of each deduplicated rejected row that are not yet quarantined.

    Pass ``new_rows`` if ``rejected_df`` comes from only that subset of bronze.
    """
    table = lake.table(kind.quarantine_table)
    incoming_df = rejected_df.select(
        *_IDENTITY_COLUMNS, "rejection_code", "rejection_reason", "copies"
    ).withColumn("ingestion_date", epoch.utc_date("ingestion_timestamp"))
    with ScratchSpace(lake.spark) as scratch:
        counts_df = incoming_df.withColumn("held", lit(0))
        if table.exists():
            existing_counts_df = _count(table.read_partitions_of(incoming_df), "held")
            counts_df = scratch.hold(
                incoming_df.join(existing_counts_df, _IDENTITY_COLUMNS, "left").fillna(
                    0, ["held"]
                )
            )
        if new_rows is not None and not counts_df.filter("held > 0").isEmpty():
            # An already quarantined row may be a replay or a new duplicate, so recount from bronze.
            bronze_df = lake.table(kind.bronze_table).read_partitions_of(new_rows)
            arrival_keys_df = broadcast_if_small(
                counts_df.select(*ticks.ARRIVAL_COLUMNS)
            )
            bronze_df = bronze_df.join(
                arrival_keys_df, list(ticks.ARRIVAL_COLUMNS), "left_semi"
            )
            counts_df = scratch.hold(
                counts_df.drop("copies").join(
                    _count(bronze_df, "copies"), _IDENTITY_COLUMNS
                )
            )
        if missing_count := counts_df.selectExpr(
            "sum(greatest(copies - held, 0))"
        ).first()[0]:
            num_tasks = missing_count // _ROWS_PER_TASK or None
            missing_df = explode_range(
                counts_df, "copy", col("held") + 1, col("copies"), num_tasks
            )
            metadata = {
                "rejection_timestamp": epoch.now(),
                "source_table": kind.bronze_table,
            }
            table.append(
                missing_df.withColumns(
                    {name: lit(value) for name, value in metadata.items()}
                )
            )


def _count(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy(*_IDENTITY_COLUMNS).agg(count("*").alias(name))

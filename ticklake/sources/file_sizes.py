"""Input size estimation and task sizing for parsing and writing."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from ticklake.session import parallelism, session_setting

# Measured in shuffle bytes; the Parquet output is about half this size.
MIN_TASK_BYTES = 2**20
MAX_TASK_BYTES = 256 * 2**20

# Rows are several times larger in a shuffle than in their source files, and buckets fill unevenly.
_BUCKETS_PER_TASK = 32

# Above this many buckets, Spark tracks only the average size and would miss a skewed one.
_MAX_BUCKETS = 2_000

# Up to this multiple of the average rows per core, a straggler task costs less than a shuffle.
_MAX_SKEW_FACTOR = 1.4


@contextmanager
def file_sizing(rows: DataFrame) -> Iterator[None]:
    """Make AQE split partitions that exceed one task's share of ``rows`` or the target file size.

    Opening a file costs more than writing a few rows, so even a tiny write uses all cores.
    The advisory partition size is session-wide. Concurrent writes use the largest requested value,
    so a small write cannot fragment a large one into small files, and no task exceeds the target
    file size.
    """
    spark = rows.sparkSession
    target_bytes = _target_task_bytes(spark, _estimate_input_bytes(rows))
    with (
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", target_bytes, max
        ),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
        ),
    ):
        yield


def estimate_write_buckets(rows: DataFrame) -> int:
    """Estimate a shuffle bucket count at which only skewed partitions cause oversized buckets.

    Spark coalesces small buckets into one task, but splits an oversized bucket across all the table
    partitions in it. Each of those partitions, however small, then gets one file per split.
    """
    spark = rows.sparkSession
    input_bytes = _estimate_input_bytes(rows)
    num_buckets = (
        _BUCKETS_PER_TASK * input_bytes // _target_task_bytes(spark, input_bytes)
    )
    return max(min(num_buckets, _MAX_BUCKETS), parallelism(spark))


def repartition_if_skewed(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` across all cores if the input is concentrated in a few tasks.

    Intended for expensive transformations on data that is cheap to read. Spark cannot split a row
    group, and a row group of highly compressed text can hold millions of rows.
    """
    if scanned_bytes(rows) < MIN_TASK_BYTES:
        return rows
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partition_counts_df = rows.groupBy(spark_partition_id()).count()
    (largest_share,) = partition_counts_df.selectExpr(
        "coalesce(max(count) / sum(count), 0)"
    ).first()
    return (
        rows.repartition(2 * cores)
        if largest_share * cores > _MAX_SKEW_FACTOR
        else rows
    )


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size of the files scanned to compute ``rows``, after pruning."""
    leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
    leaf_nodes = [leaves.apply(i) for i in range(leaves.size())]
    scans = [
        node
        for node in leaf_nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    if not scans:
        return _estimate_input_bytes(rows)
    return sum(scan.selectedPartitions().totalFileSize() for scan in scans)


def _target_task_bytes(spark: SparkSession, total: int) -> int:
    cores = min(parallelism(spark), spark.sparkContext.defaultParallelism)
    return min(max(total // (2 * cores), MIN_TASK_BYTES), MAX_TASK_BYTES)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the input size of ``rows`` from plan statistics, without triggering a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )

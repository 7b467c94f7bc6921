"""Spark session configuration, checkpointing and concurrency helpers."""

import re
import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from operator import itemgetter
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Defaults for sessions created by the library. Query results do not depend on these settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Without this, a long-running stream would never clean up its checkpointed data.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A refresh generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the Python call site of every column expression takes extra calls to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

Result = TypeVar("Result")

_settings_lock = threading.Lock()

# Maps (session ID, setting name) to the original value and the active overrides by context token.
_overrides: dict[tuple[int, str], tuple[str | None, dict[object, object]]] = {}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with recommended settings. ``spark-submit`` sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def _is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which must be accessible to all executors.

    Configure it with ``spark.checkpoint.dir``. Only local sessions fall back to a temp directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ticklake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a reliable checkpoint that survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for stages that adaptive query execution cannot size."""
    if _is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def session_setting(
    spark: SparkSession,
    name: str,
    value: object,
    choose: Callable[[list], object] = itemgetter(-1),
) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring the original value afterwards.

    Contexts in different threads may overlap. ``choose`` selects the effective value from the
    active overrides and defaults to the most recent.
    """
    key, token = (id(spark), name), object()
    with _settings_lock:
        original, active_values = _overrides.get(key, (spark.conf.get(name, None), {}))
        spark.conf.set(name, choose([*active_values.values(), value]))
        active_values[token] = value
        _overrides[key] = original, active_values
    try:
        yield
    finally:
        with _settings_lock:
            del active_values[token]
            if not active_values:
                del _overrides[key]
            effective_value = (
                choose(list(active_values.values())) if active_values else original
            )
            if effective_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, effective_value)


def batch_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one wave of tasks. Spark defaults to one per path, up to 10,000."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return session_setting(spark, config_key, spark.sparkContext.defaultParallelism)


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to make use of idle executor cores.

    All steps finish before the first exception, if any, is raised.
    """
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]

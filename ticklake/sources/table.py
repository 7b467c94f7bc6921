"""A partitioned, file-based table with a declared schema, written only through Spark's writers."""

import dataclasses
import logging
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, isnull, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import NumericType, StructType

from ticklake import schemas
from ticklake.operators.key_filter import exclude_keys
from ticklake.operators.rows import union_all
from ticklake.session import (
    batch_file_listing,
    parallelism,
    session_setting,
    run_concurrently,
)
from ticklake.sources import storage
from ticklake.sources.file_sizes import file_sizing, estimate_write_buckets
from ticklake.sources.listings import ListingCache
from ticklake.sources.literals import no_rows
from ticklake.sources.partitions import PartitionFilter, partition_value_from_path

BATCH_BYTES = 256 * 2**30

# Above this many top-level directories, partition discovery is too slow even for two levels.
MAX_DISCOVERED_FOLDERS = 1_000

_DISABLE_PARTITION_TYPE_INFERENCE = (
    "spark.sql.sources.partitionColumnTypeInference.enabled",
    "false",
)

_IS_PLACEHOLDER = "_is_placeholder"

# Distributes rows across tasks, and therefore output files, just before a write.
LayoutTransform = Callable[[DataFrame], DataFrame]

logger = logging.getLogger(__name__)


class SchemaMismatchError(ValueError):
    """The files of a table do not have the declared columns and types."""


def file_id() -> Column:
    """Return a column that identifies each row's source file. A rewritten file gets a new ID."""
    return expr(
        """xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)
           AS file_id"""
    )


def _conform_to_schema(
    df: DataFrame, schema: StructType, optional: Iterable[str]
) -> DataFrame:
    """Select and cast the columns of ``schema``. Missing ``optional`` columns become null."""
    missing_columns = set(optional) - set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({'NULL' if field.name in missing_columns else field.name} AS {field.dataType.simpleString()}) "
            f"AS {field.name}"
            for field in schema
        )
    )


def _staging_options(schema: StructType) -> dict[str, bool]:
    """Return Parquet options that disable statistics and dictionary encoding of numeric columns.

    Staged data is read back in full, so neither is worth the write cost.
    """
    numeric_columns = [
        field.name for field in schema if isinstance(field.dataType, NumericType)
    ]
    dictionary_options = [
        f"parquet.enable.dictionary#{name}" for name in numeric_columns
    ]
    statistics_options = [
        "parquet.column.statistics.enabled",
        "parquet.size.statistics.enabled",
    ]
    return dict.fromkeys(dictionary_options + statistics_options, False)


@dataclasses.dataclass(frozen=True)
class Table:
    """A file-based table with a user-facing ``schema``.

    ``extras`` declares metadata columns that other writers may omit.
    ``guard`` is called before every write and partition swap, and can abort it by raising.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    extras: StructType = dataclasses.field(default_factory=StructType)
    file_format: str = "parquet"
    read_only: bool = False
    guard: Callable[[], None] | None = None
    listings: ListingCache = dataclasses.field(
        default_factory=ListingCache, init=False, compare=False
    )

    @property
    def stored_schema(self) -> StructType:
        return schemas.struct(self.schema, self.extras)

    def as_input(self, path: str) -> "Table":
        """Return a read-only table at ``path`` with the same schema and layout."""
        return dataclasses.replace(self, path=path, read_only=True)

    def exists(self) -> bool:
        self._require_plain_files()
        return storage.exists(self.spark, self.path)

    def has_files(self) -> bool:
        """Return whether the table has data files.

        Unlike ``exists``, this is false for the empty directory left by a failed first write.
        """
        return self.exists() and not self.files().isEmpty()

    def no_rows(self) -> DataFrame:
        return no_rows(self.spark, self.schema)

    def read(self, extras: bool = False) -> DataFrame:
        """Read all rows. A missing table reads as empty; any other error is raised."""
        if self.exists():
            df = self._load(self.file_format, self.stored_schema)
        else:
            df = no_rows(self.spark, self.stored_schema)
        return df.selectExpr(*(self.stored_schema if extras else self.schema).names)

    def read_stream(
        self,
        max_files: int | None = None,
        max_bytes: int | None = BATCH_BYTES,
        allow_rewrites: bool = False,
        extras: bool = False,
    ) -> DataFrame:
        """Stream existing and new files in micro-batches limited by file count, or else by bytes.

        A rewrite deletes files and redelivers their rows in new ones. Readers that tolerate
        duplicates can set ``allow_rewrites``; otherwise, a missing file fails the stream.
        """
        self._require_plain_files()
        # Micro-batches put partition columns last, even if the table had no partitions at startup.
        fields = [
            field for field in self.stored_schema if field.name not in self.partition_by
        ]
        fields += [self.stored_schema[name] for name in self.partition_by]
        reader = self.spark.readStream.schema(StructType(fields))
        reader = reader.option("ignoreMissingFiles", allow_rewrites)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        elif max_bytes is not None:
            reader = reader.option("maxBytesPerTrigger", max_bytes)
        # The file source accepts a single-file table only if its path is a glob pattern.
        is_file = storage.is_file(self.spark, self.path)
        source_path = f"{self.path[:-1]}[{self.path[-1]}]" if is_file else self.path
        with batch_file_listing(self.spark):
            df = reader.load(source_path, self.file_format)
        return df.selectExpr(*(self.stored_schema if extras else self.schema).names)

    def read_partitions_of(self, df: DataFrame, extras: bool = False) -> DataFrame:
        """Read only the partitions that occur in ``df``."""
        if not self.exists():
            return self.read(extras)
        return PartitionFilter(df, self.partition_by).inside(self.read(extras))

    def files(self) -> DataFrame:
        """List each file's ``file_id``, partition values, ``length`` and ``modificationTime``.

        The files are not opened.
        """
        partition_types = {
            name: self.stored_schema[name].dataType for name in self.partition_by
        }
        listing_schema = schemas.struct(
            schemas.FILES,
            length=schemas.LONG,
            modificationTime=schemas.TIMESTAMP,
            **partition_types,
        )
        if not self.exists():
            return no_rows(self.spark, listing_schema)
        with session_setting(self.spark, *_DISABLE_PARTITION_TYPE_INFERENCE):
            files_df = self._load("binaryFile").select("*", file_id())
        return _conform_to_schema(
            files_df, listing_schema, optional=partition_types
        ).coalesce(parallelism(self.spark))

    def verify_schema(self) -> None:
        """Raise unless the files' merged schema has exactly the declared columns and types."""
        if not self.has_files():
            return
        actual_schema = self.spark.read.load(
            self.path, self.file_format, mergeSchema=True
        ).schema
        actual_types = {field.name: field.dataType for field in actual_schema}
        missing_columns = set(self.schema.names) - set(actual_types)
        unexpected_columns = set(actual_types) - set(self.stored_schema.names)
        type_mismatches = {
            field.name
            for field in self.stored_schema
            if field.name not in self.partition_by
            and actual_types.get(field.name, field.dataType) != field.dataType
        }
        if invalid_columns := missing_columns | unexpected_columns | type_mismatches:
            raise SchemaMismatchError(
                f"{self.path} differs from its schema in {sorted(invalid_columns)}"
            )

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        self.recover()
        self._write(self._balance(df), "append")

    def overwrite(self, df: DataFrame, arrange: LayoutTransform | None = None) -> None:
        """Overwrite the partitions in ``df`` without staging. Only for data a retry can rebuild."""
        self._write((arrange or self._balance)(df), "overwrite")

    def replace(self, df: DataFrame, arrange: LayoutTransform | None = None) -> None:
        """Replace the entire table with ``df``, which may be derived from the table itself."""
        self.recover()
        self.replace_partitions(
            df, self.files() if self.partition_by else None, arrange
        )

    def clear(self) -> None:
        """Truncate an unpartitioned work queue table. If interrupted, some rows may remain."""
        self.overwrite(no_rows(self.spark, self.stored_schema))

    def upsert(
        self, df: DataFrame, keys: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Insert the rows of ``df`` and delete the existing rows that they replace.

        ``replacing`` identifies the rows to delete by key and partition. Only those partitions are
        rewritten; others are appended to. By default, ``df`` replaces matching keys in its own
        partitions. Both inputs are evaluated several times, so they should be cheap to compute.
        """
        self.recover()
        deletes_df = df if replacing is None else replacing
        if (
            not self.exists()
            or (
                rewrite_filter := PartitionFilter(deletes_df, self.partition_by)
            ).is_empty
        ):
            self.append(df)
            return
        existing_df = rewrite_filter.inside(self.read(extras=True))
        retained_df = exclude_keys(existing_df, deletes_df, keys)
        self.replace_partitions(
            retained_df.unionByName(self._conform(rewrite_filter.inside(df))), replacing
        )
        if replacing is not None:
            self.append(rewrite_filter.outside(df))

    def replace_partitions(
        self,
        df: DataFrame,
        vacated: DataFrame | None = None,
        arrange: LayoutTransform | None = None,
    ) -> None:
        """Overwrite the partitions in ``df``, and truncate those in ``vacated`` with no new rows.

        Spark swaps partitions one at a time, so an interruption could lose rows. The new data is
        therefore fully staged first, and ``recover`` completes an interrupted swap.
        """
        self._require_writable()
        self.recover()
        if not self.exists():
            self._write((arrange or self._balance)(df), "append")
            return
        staging_dir = storage.OwnedPath(self.spark, self._staging, "rows")
        if vacated is not None:
            placeholders_df = vacated.select(*self.partition_by).distinct()
            df = union_all([df, placeholders_df.withColumn(_IS_PLACEHOLDER, lit(True))])
        try:
            df.write.options(**_staging_options(df.schema)).parquet(staging_dir.path)
        except Exception:
            staging_dir.remove()
            raise
        ready_marker = storage.OwnedPath(
            self.spark, self._staging, f"{staging_dir.name}.ready"
        )
        storage.touch(self.spark, ready_marker.path)
        self._swap_in(
            self.spark.read.schema(df.schema).parquet(staging_dir.path), arrange
        )
        ready_marker.remove()
        staging_dir.remove()

    def recover(self) -> None:
        """Finish any overwrite that an earlier run staged but did not complete."""
        if self.read_only:
            return
        entries = storage.children(self.spark, self._staging)
        for staged_name in (
            name.partition(".")[0] for name in entries if ".ready-" in name
        ):
            if f"{staged_name}.done" not in entries:
                logger.warning("Finishing an interrupted overwrite of %s.", self.path)
                self._swap_in(self.spark.read.parquet(f"{self._staging}/{staged_name}"))
                storage.touch(self.spark, f"{self._staging}/{staged_name}.done")

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends through Spark's exactly-once file sink."""
        self._require_writable()
        writer = (
            self._conform(df)
            .writeStream.format(self.file_format)
            .option("path", self.path)
        )
        return writer.partitionBy(*self.partition_by) if self.partition_by else writer

    def _load(self, file_format: str, schema: StructType | None = None) -> DataFrame:
        return self.listings.get(file_format, partial(self._list, file_format, schema))

    def _list(self, file_format: str, schema: StructType | None) -> DataFrame:
        """List the table's files and return a DataFrame that reads them as ``file_format``.

        Partition discovery on the driver is quadratic in the number of partitions. When there may
        be many, tasks parse partition values from file paths instead. Filters still prune files.
        """
        partition_depth = len(self.partition_by)
        pattern = (
            f"{self.path}/{self.partition_by[0]}=*" if partition_depth > 1 else None
        )
        num_dirs = storage.count_glob_matches(self.spark, pattern) if pattern else 0
        with batch_file_listing(self.spark):
            if not num_dirs or (
                partition_depth == 2 and num_dirs <= MAX_DISCOVERED_FOLDERS
            ):
                return self.spark.read.load(self.path, file_format, schema)
            df = self.spark.read.load(
                pattern, file_format, schema, recursiveFileLookup=True
            )
        partition_types = {
            name: self.stored_schema[name].dataType for name in self.partition_by
        }
        return df.withColumns(
            {
                name: partition_value_from_path(name).cast(data_type)
                for name, data_type in partition_types.items()
            }
        )

    @property
    def _staging(self) -> str:
        parent, _, name = self.path.rstrip("/").rpartition("/")
        return f"{parent or '.'}/_staging/{name}"

    def _swap_in(
        self, staged_df: DataFrame, arrange: LayoutTransform | None = None
    ) -> None:
        if _IS_PLACEHOLDER not in staged_df.columns:
            self.overwrite(staged_df, arrange)
            return
        is_data_row = isnull(_IS_PLACEHOLDER)
        row_counts_df = staged_df.groupBy(*self.partition_by).agg(
            count_if(is_data_row).alias("size")
        )
        empty_partitions_df = row_counts_df.filter("size = 0")
        write_data = partial(self.overwrite, staged_df.filter(is_data_row), arrange)
        all_populated, _ = run_concurrently(
            self.spark, [empty_partitions_df.isEmpty, write_data]
        )
        if not all_populated:
            self._empty_partitions(empty_partitions_df)

    def _empty_partitions(self, partitions_df: DataFrame) -> None:
        """Truncate partitions by overwriting each with a hidden marker file.

        A dynamic overwrite only replaces partitions that receive a file.
        """
        self._require_writable()
        options = self._write_options() | {"mapreduce.output.basename": "_emptied"}
        markers_df = partitions_df.select(*self.partition_by, lit("").alias("_marker"))
        with self.listings.writing():
            markers_df.write.save(
                self.path, "text", "overwrite", list(self.partition_by), **options
            )

    def _write_options(self) -> dict[str, str]:
        return {"partitionOverwriteMode": "dynamic"} | storage.write_options(self.spark)

    def _conform(self, df: DataFrame) -> DataFrame:
        return _conform_to_schema(df, self.stored_schema, optional=self.extras.names)

    def _balance(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and skewed ones are split across tasks.

        Each task creates all parent directories of its files, and the driver then merges the shared
        ones. Only the first two partition columns are used, so deeper partitions stay colocated.
        """
        if not self.partition_by:
            return df
        return df.hint("rebalance", estimate_write_buckets(df), *self.partition_by[:2])

    def _write(self, df: DataFrame, mode: str) -> None:
        self._require_writable()
        df = self._conform(df)
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        options = self._write_options()
        with self.listings.writing(), (
            file_sizing(df) if self.partition_by else nullcontext()
        ):
            df.write.save(
                self.path, self.file_format, mode, list(self.partition_by), **options
            )

    def _require_writable(self) -> None:
        if self.read_only:
            raise PermissionError(
                f"{self.path} is an input of this lake and cannot be written."
            )
        if self.guard is not None:
            self.guard()
        self._require_plain_files()

    def _require_plain_files(self) -> None:
        """Reject Delta tables: plain reads would return deleted rows and writes would corrupt them."""
        if storage.is_delta_table(self.spark, self.path):
            raise ValueError(
                f"{self.path} is a Delta table. Export it to Parquet first."
            )

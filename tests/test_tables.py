"""Tests for table reads and writes, locking and the shared directory."""

import os
import time
from pathlib import Path

import pytest
from py4j.protocol import Py4JError, Py4JJavaError
from pyspark.sql.functions import col, raise_error

from tests.support import NOON, list_data_files, create_df, append_rows, trade, values
from ticklake import session
from ticklake.schemas import LONG, STRING, struct
from ticklake.sources import file_sizes, lock, partitions, storage
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import ScratchSpace
from ticklake.sources.snapshot import Snapshot
from ticklake.sources.table import SchemaMismatchError, Table

SCHEMA = struct(id=LONG, hour=STRING)


def create_id_hour_df(spark, *pairs):
    values_sql = ", ".join(f"({row_id}L, '{hour}')" for row_id, hour in pairs)
    return spark.sql(f"VALUES {values_sql} AS given(id, hour)")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, ["hour"])
    seeded_table.append(create_id_hour_df(spark, (1, "07"), (2, "08"), (3, "09")))
    return seeded_table


def test_missing_table_reads_empty_and_corrupt_table_raises(spark, tmp_path):
    missing_table = Table(spark, str(tmp_path / "table"), SCHEMA)
    assert missing_table.read().dtypes == [("id", "bigint"), ("hour", "string")]
    assert missing_table.read().isEmpty()
    # Synthetic test data: a file that is not valid Parquet.
    (tmp_path / "table").write_text("not a table")
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        missing_table.read().collect()


def test_missing_snapshot_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Snapshot(spark, tmp_path / "misspelt")


@pytest.mark.parametrize("listed_partitions", [100, 0], ids=["filter", "join"])
def test_upsert_rewrites_only_affected_partitions(
    spark, table, monkeypatch, listed_partitions
):
    monkeypatch.setattr(partitions, "MAX_LISTED", listed_partitions)
    unaffected_files = list_data_files(table.path) - list_data_files(
        f"{table.path}/hour=07"
    )
    table.upsert(
        create_id_hour_df(spark, (1, "08")),
        ["id"],
        replacing=create_id_hour_df(spark, (1, "07")),
    )
    assert values(table.read()) == [(1, "08"), (2, "08"), (3, "09")]
    assert unaffected_files < list_data_files(table.path)
    assert not list_data_files(f"{table.path}/hour=07")
    assert not list_data_files(f"{table.path}/../_staging")


def test_append_splits_only_skewed_partition_across_tasks(spark, tmp_path):
    skewed_table = Table(spark, str(tmp_path / "skewed"), SCHEMA, ["hour"])
    ids_df = spark.range(1_000_000, numPartitions=8)
    skewed_table.append(
        ids_df.selectExpr("xxhash64(id) AS id", "if(id % 100 = 0, '07', '08') AS hour")
    )
    assert len(list_data_files(f"{skewed_table.path}/hour=07")) == 1
    assert len(list_data_files(f"{skewed_table.path}/hour=08")) > 3


def test_large_append_writes_one_file_per_small_partition(spark, tmp_path):
    uniform_table = Table(spark, str(tmp_path / "even"), SCHEMA, ["hour"])
    ids_df = spark.range(3_000_000, numPartitions=8)
    uniform_table.append(
        ids_df.selectExpr("xxhash64(id) AS id", "string(id % 200) AS hour")
    )
    assert len(list_data_files(uniform_table.path)) == 200
    assert uniform_table.read().count() == 3_000_000


def test_nested_partitions_are_parsed_from_paths_and_pruned(spark, tmp_path, capsys):
    schema = struct(id=LONG, symbol=STRING, day=STRING, hour=STRING)
    nested_table = Table(
        spark, str(tmp_path / "day=x y" / "deep"), schema, ["symbol", "day", "hour"]
    )
    # Synthetic test data: symbols that must be escaped in partition paths.
    symbols = [
        "plain",
        "a/b",
        "a b+c",
        "100%",
        "%2F",
        "x/hour=1",
        "a:b*[c]?{d,e}",
        "_a",
        None,
    ]
    rows = [
        (row_id, symbol, "2026-01-05", "07") for row_id, symbol in enumerate(symbols)
    ]
    input_df = create_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )
    nested_table.append(input_df)
    assert values(nested_table.read()) == rows
    assert values(nested_table.files(), *nested_table.partition_by) == values(
        input_df, *nested_table.partition_by
    )

    pruned_df = nested_table.read_partitions_of(input_df.filter("symbol = 'a/b'"))
    pruned_df.explain()
    assert "PartitionFilters: []" in capsys.readouterr().out
    assert values(pruned_df, "id") == [1]
    assert [file_sizes.scanned_bytes(pruned_df)] == values(
        nested_table.files().filter("symbol = 'a/b'"), "length"
    )


def test_spark_job_count_does_not_scale_with_emptied_partitions(spark, table):
    def replace_and_count_jobs(condition):
        spark.sparkContext.setJobGroup(condition, "")
        table.replace(table.read().filter(condition))
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(condition))

    table.append(
        create_id_hour_df(spark, *((hour, str(hour)) for hour in range(10, 24)))
    )
    assert replace_and_count_jobs("id > 1") >= replace_and_count_jobs("id = 2") - 1
    assert values(table.read()) == [(2, "08")]
    assert values(table.files(), "hour") == ["08"]


def test_replace_accepts_dataframe_derived_from_same_table(table):
    table.replace(table.read().filter("id > 1").withColumn("id", col("id") * 10))
    assert values(table.read()) == [(20, "08"), (30, "09")]


def test_failed_replace_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="no luck"):
        table.replace(
            table.read().withColumn("id", raise_error("no luck").cast("long"))
        )
    table.recover()
    assert values(table.read(), "id") == [1, 2, 3]


def test_next_write_completes_interrupted_replace(spark, table, monkeypatch):
    def empty_partition_and_fail(self, *_):
        self._empty_partitions(create_id_hour_df(spark, (0, "08")))
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite", empty_partition_and_fail)
        table.replace(table.read().filter("id > 1"))
    assert values(table.read(), "id") == [1, 3]

    table.append(create_id_hour_df(spark, (4, "08")))
    table.append(create_id_hour_df(spark, (5, "08")))
    assert values(table.read(), "id") == [2, 3, 4, 5]


def test_delta_table_is_rejected_on_read_and_write(spark, table):
    Path(table.path, "_delta_log").mkdir()
    for operation in (
        table.read,
        table.read_stream,
        lambda: table.append(create_id_hour_df(spark, (9, "07"))),
    ):
        with pytest.raises(ValueError, match="Delta"):
            operation()


def test_input_table_is_read_only(spark, table):
    source = table.as_input(table.path)
    for write in (
        source.append,
        source.overwrite,
        source.replace,
        source.stream_writer,
    ):
        with pytest.raises(PermissionError):
            write(create_id_hour_df(spark, (9, "07")))


@pytest.mark.parametrize(
    "columns", [["int(id) AS id"], ["id", "1 AS surplus"], ["id AS renamed"]]
)
def test_verify_schema_raises_on_mismatch(spark, tmp_path, columns):
    path = str(tmp_path / "table")
    create_id_hour_df(spark, (1, "07")).selectExpr("hour", *columns).write.partitionBy(
        "hour"
    ).parquet(path)
    with pytest.raises(SchemaMismatchError):
        Table(spark, path, SCHEMA, ["hour"]).verify_schema()


def test_lock_is_renewed_while_held_and_released_on_exit(spark, tmp_path):
    with lock.exclusive(spark, str(tmp_path), lease_ms=1500):
        time.sleep(2)
        with pytest.raises(lock.LakeBusyError), lock.exclusive(
            spark, str(tmp_path), lease_ms=1500
        ):
            pass
    assert not list(tmp_path.iterdir())


def test_stale_lock_expires(spark, tmp_path):
    stale_lock_file = tmp_path / "claim-abandoned"
    stale_lock_file.touch()
    os.utime(stale_lock_file, (0, 0))
    with lock.exclusive(spark, str(tmp_path)):
        assert stale_lock_file.exists()


def test_scratch_tables_use_shared_directory_and_are_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        materialized_df = scratch.hold(spark.range(3))
        data_file = Path(materialized_df.inputFiles()[0].removeprefix("file://"))
        assert data_file.is_relative_to(
            session.shared_folder(spark).removeprefix("file:")
        )
        assert materialized_df.count() == 3
    assert not data_file.exists()


def test_overlapping_config_overrides_restore_original_value(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    first, second = (session.session_setting(spark, config_key, "2k") for _ in range(2))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(config_key) == "2k"
    second.__exit__(None, None, None)
    assert spark.conf.get(config_key, None) is None


def test_small_write_does_not_reduce_file_size_of_concurrent_large_write(spark):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    large_sizing, small_sizing = (
        file_sizes.file_sizing(spark.range(count)) for count in (10**12, 1)
    )
    large_sizing.__enter__()
    with small_sizing:
        concurrent_bytes = int(spark.conf.get(config_key))
        large_sizing.__exit__(None, None, None)
        small_only_bytes = int(spark.conf.get(config_key))
    assert (concurrent_bytes, small_only_bytes) == (
        file_sizes.MAX_TASK_BYTES,
        file_sizes.MIN_TASK_BYTES,
    )
    assert spark.conf.get(config_key, None) is None


def test_failed_lease_renewal_blocks_further_writes(lake, monkeypatch):
    def raise_storage_error(*_):
        raise Py4JError("the store does not answer")

    lake.lease_ms = 300
    with lake.exclusive():
        with monkeypatch.context() as patch:
            patch.setattr(storage, "touch", raise_storage_error)
            time.sleep(0.5)
        time.sleep(0.2)
        with pytest.raises(lock.LeaseLostError):
            lake.alerts.append(lake.alerts.no_rows())
    lake.alerts.append(lake.alerts.no_rows())


def test_locked_table_caches_file_listing_until_next_write(spark, lake):
    trades = lake.silver_trades
    sc = spark.sparkContext
    append_rows(trades, *(trade(1, NOON, symbol=f"s{i}") for i in range(40)))
    with lake.exclusive():
        sc.setJobGroup(lake.root, "")
        for _ in range(3):
            trades.read()
        assert len(sc.statusTracker().getJobIdsForGroup(lake.root)) == 1
        assert trades.files().count() == 40
        append_rows(trades, trade(2, NOON))
        assert trades.read().count() == trades.files().count() == 41

    append_rows(Lake(spark, lake.root).silver_trades, trade(3, NOON))
    assert trades.read().count() == 42

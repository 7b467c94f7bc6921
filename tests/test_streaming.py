"""Streams match batch results regardless of micro-batch boundaries, order, restarts and replays."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import (
    NOON,
    make_bronze_row,
    create_df,
    make_log_record,
    run_sql,
    trade_json,
    values,
    write_snapshot,
)
from ticklake import schemas
from ticklake.functions.epoch import HOUR, MINUTE
from ticklake.plans import sql
from ticklake.sources.table import Table
from ticklake.streaming import bronze

TABLES = odd_rows.tables()
BRONZE_TABLES = ("bronze_trades", "bronze_book_ticker")


@pytest.fixture(scope="module")
def expected(tmp_path_factory):
    snapshot_dir = write_snapshot(tmp_path_factory.mktemp("odd"), **TABLES)
    return lambda name: run_sql(sql(name), snapshot_dir)


def delete_last_checkpoint_commit(lake):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    for commits_dir in Path(lake.checkpoint("")).glob("*/commits"):
        last_batch_id = max(
            int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def test_running_ingest_reads_new_records_from_initially_empty_log(spark, lake):
    Path(lake.log_records.path).mkdir(parents=True)
    with ThreadPoolExecutor(1) as pool:
        job = pool.submit(bronze.ingest_bronze, lake, every="100 milliseconds")
        while not spark.streams.active and not job.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            lake.log_records.append(
                create_df(
                    spark, schemas.LOG_RECORDS, [make_log_record(trade_json(), 7)]
                )
            )
            query.processAllAvailable()
        finally:
            query.stop()
        job.result()
    assert values(lake.bronze_trades.read(), "symbol", "kafka_offset") == [
        ("aaausdt", 7)
    ]


def make_on_time_trade(trade_id, minute):
    trade_timestamp = NOON + minute * MINUTE
    return make_bronze_row(
        trade_json(t=trade_id, T=trade_timestamp), trade_id, trade_timestamp + 5
    )

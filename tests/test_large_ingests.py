"""Ingestion uses all cores and avoids unnecessary directories and shuffles."""

from collections import defaultdict

from tests.support import (
    NOON,
    list_data_files,
    append_rows,
    make_log_record,
    count_max_shuffle_rows,
    trade_json,
    values,
)
from ticklake.functions.epoch import HOUR
from ticklake.session import session_setting
from ticklake.sources.table import Table
from ticklake.streaming import bronze


def test_hourly_partitions_of_low_volume_day_are_written_by_one_task(lake):
    payloads = [
        trade_json(s=symbol, T=NOON + hour * HOUR)
        for symbol in "AB"
        for hour in range(24)
    ]
    append_rows(
        lake.log_records,
        *(make_log_record(payload, offset) for offset, payload in enumerate(payloads)),
    )
    bronze.ingest_bronze(lake)
    files = list_data_files(lake.bronze_trades.path)
    names_by_day = defaultdict(set)
    for file in files:
        names_by_day[file.parent.parent].add(file.name)
    assert [len(names) for names in names_by_day.values()] == [1] * 4
    assert len(files) == lake.bronze_trades.read().count() == len(payloads)


def test_dead_letter_replay_does_not_shuffle_existing_bronze_rows(
    spark, lake, monkeypatch
):
    original_append = Table.append
    shuffle_row_counts = []

    def spy_append(table, df):
        shuffle_row_counts.append(count_max_shuffle_rows(df))
        original_append(table, df)

    # Synthetic payload containing an invalid UTF-8 byte.
    corrupt_record = make_log_record(b"\xff" + trade_json().encode(), 1_000)
    append_rows(
        lake.log_records,
        corrupt_record,
        *(make_log_record(trade_json(), offset) for offset in range(1_000)),
    )
    bronze.ingest_bronze(lake)
    monkeypatch.setattr(Table, "append", spy_append)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert bronze.replay_dead_letters(lake) == 1
    assert shuffle_row_counts == [1]
    assert values(lake.bronze_trades.read(), "kafka_offset") == list(range(1_001))

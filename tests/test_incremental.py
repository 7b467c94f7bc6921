"""Incremental jobs converge to the batch result despite outages, failures and corrections."""

import os
import re
from functools import partial
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.support import (
    NOON,
    make_bronze_row,
    list_data_files,
    failing_writes,
    create_df,
    make_fx_response,
    append_rows,
    trade,
    trade_json,
    values,
)
from ticklake.functions.epoch import DAY, HOUR, MINUTE
from ticklake.jobs import backfill, gates, gold
from ticklake.jobs.refresh import refresh_lake, refresh_silver
from ticklake.jobs.restatement import restate_rates
from ticklake.operators.ticks import TRADES
from ticklake.plans import sql
from ticklake.sources.scratch import ScratchSpace
from ticklake.sources.tick_index import TickIndex
from ticklake.streaming.silver import follow_bronze

RATE = {"02/01/2026": "5.0"}
STREAM = partial(follow_bronze, with_gold=True)


@pytest.fixture(params=[refresh_lake, STREAM], ids=["job", "stream"])
def run(request, lake):
    """Load a trade priced at 100 into silver and gold, and return a callable to rerun the job."""
    append_rows(lake.fx_responses, make_fx_response(RATE))
    append_rows(lake.bronze_trades, make_bronze_row(trade_json(p=100)))
    job = partial(request.param, lake, retries=0, retry_delay_seconds=0)
    job()
    return job


def read_prices(lake):
    """Return the silver trade prices and the gold close prices, both in BRL."""
    trades = lake.silver_trades.read()
    candles = lake.fact_ohlcv_1m.read()
    return values(trades, "price_brl"), values(candles, "close_brl")


def test_trades_from_fx_outage_are_restated_without_new_bronze_files(lake, run):
    append_rows(lake.fx_responses, make_fx_response(None, 2))
    append_rows(
        lake.bronze_trades,
        make_bronze_row(trade_json(p=10), 1),
        make_bronze_row(trade_json(t=2, p=2, T=NOON + MINUTE), 2),
    )
    run()
    assert read_prices(lake) == ([11.0, 500.0],) * 2

    append_rows(lake.fx_responses, make_fx_response(RATE, 3))
    run()
    assert read_prices(lake) == ([10.0, 50.0],) * 2
    assert lake.deferred_trades.read().isEmpty()


def test_trade_before_first_rate_keeps_default_rate_without_look_ahead(lake):
    lake.look_ahead = False
    append_rows(lake.fx_responses, make_fx_response(RATE))
    append_rows(lake.bronze_trades, make_bronze_row(trade_json(p=100)))
    refresh_lake(lake, default_rate=4.0, retries=0)
    assert read_prices(lake) == ([500.0],) * 2

    append_rows(
        lake.bronze_trades, make_bronze_row(trade_json(p=10, T=NOON - 30 * DAY), 1)
    )
    refresh_lake(lake, default_rate=4.0, retries=0)
    assert restate_rates(lake) == 0
    assert read_prices(lake) == ([40.0],) * 2

    append_rows(lake.fx_responses, make_fx_response(RATE | {"01/12/2025": "6.0"}, 2))
    refresh_lake(lake, default_rate=4.0, retries=0)
    assert read_prices(lake) == ([60.0],) * 2


def test_global_ids_deduplicate_trades_across_symbols(lake):
    lake.global_ids = True
    append_rows(lake.fx_responses, make_fx_response(RATE))
    first, second, third = (
        make_bronze_row(trade_json(s=symbol, p=offset), offset)
        for offset, symbol in enumerate(["AUSDT", "BUSDT", "CUSDT"], 1)
    )
    append_rows(lake.bronze_trades, first, second)
    refresh_lake(lake, retries=0)
    assert values(lake.silver_trades.read(), "symbol") == ["busdt"]

    append_rows(lake.bronze_trades, third)
    refresh_lake(lake, retries=0)
    assert values(lake.silver_trades.read(), "symbol") == ["cusdt"]
    assert read_prices(lake) == ([15.0],) * 2


def test_late_arriving_rate_is_applied_and_rerun_writes_nothing(lake, run):
    append_rows(lake.fx_responses, make_fx_response(RATE | {"05/01/2026": "6.0"}, 2))
    run()
    assert read_prices(lake) == ([600.0],) * 2
    files = list_data_files(lake.root)
    run()
    assert list_data_files(lake.root) == files


def test_failed_silver_write_alerts_retries_and_leaves_gold_unchanged(
    lake, run, monkeypatch
):
    append_rows(lake.bronze_trades, make_bronze_row(trade_json(t=2, p=10), 1))
    with failing_writes(monkeypatch, lake.silver_trades, 2), pytest.raises(
        Exception, match="full"
    ):
        run(retries=1, hourly_price=1.0)
    assert read_prices(lake) == ([500.0],) * 2
    assert values(lake.alerts.read(), "alert_type") == ["job_failed"] * 2
    assert values(lake.run_attempts.read(), "stage", "attempt", "outcome") == [
        ("silver", 1, "failed"),
        ("silver", 2, "failed"),
    ]
    run()
    assert read_prices(lake) == ([50.0, 500.0], [50.0])


def test_next_run_recovers_from_failure_between_silver_and_gold(lake, run, monkeypatch):
    append_rows(lake.bronze_trades, make_bronze_row(trade_json(p=10, T=NOON + HOUR), 1))
    with failing_writes(monkeypatch, lake.candle_changes), pytest.raises(
        Exception, match="full"
    ):
        run()
    assert read_prices(lake) == ([50.0], [500.0])
    run()
    assert read_prices(lake) == ([50.0],) * 2


def test_strict_gate_validates_only_new_rows_and_fails_before_silver(lake, run):
    append_rows(lake.bronze_trades, make_bronze_row(trade_json(p=0), 1))
    run()
    append_rows(lake.bronze_trades, make_bronze_row(trade_json(p=20), 2))
    run(gate="strict", hourly_price=1.0)
    metric_checks = "bytes_read > 0", "bytes_written > 0", "estimated_cost > 0"
    assert values(lake.run_attempts.read(), "stage", *metric_checks) == [
        ("bronze_gate", True, False, True),
        ("gold", True, True, True),
        ("silver", True, True, True),
        ("silver_gate", True, False, True),
    ]
    append_rows(
        lake.bronze_trades,
        make_bronze_row(trade_json(p=30), 3),
        make_bronze_row("[]", 4),
    )
    with pytest.raises(
        (gates.QualityError, StreamingQueryException), match="broken_schema"
    ):
        run(gate="strict")
    assert read_prices(lake) == ([100.0],) * 2


def test_missing_bronze_file_fails_run(lake, run):
    existing_files = list_data_files(lake.bronze_trades.path)
    append_rows(lake.bronze_trades, make_bronze_row(trade_json(t=2), 1))
    (new_file,) = list_data_files(lake.bronze_trades.path) - existing_files

    def delete_file_and_run(stage):
        new_file.unlink(missing_ok=True)
        return stage.run()

    with pytest.raises(
        (Py4JJavaError, StreamingQueryException), match="FILE_NOT_EXIST"
    ):
        run(runner=delete_file_and_run)


def test_merge_prunes_files_by_key_range(spark, lake):
    # IDs grow at a different rate per symbol, so new IDs overlap the old IDs of faster symbols.
    history = [
        trade(10 * id_rate * day + id_offset, NOON + day * DAY, symbol=f"s{id_rate}")
        for id_rate in range(1, 7)
        for day in range(60)
        for id_offset in (0, 9)
    ]
    append_rows(lake.silver_trades, *history, trade(2**60, NOON, symbol="s1"))
    new_trades = [
        trade(600 * id_rate, NOON + 60 * DAY, symbol=f"s{id_rate}")
        for id_rate in range(1, 7)
    ]
    moved_trade = trade(49, NOON + 60 * DAY, symbol="s2")
    batch_df = create_df(spark, lake.silver_trades.schema, [*new_trades, moved_trade])
    candidates_df = TickIndex(lake, TRADES).near_keys(batch_df)
    assert values(candidates_df, "symbol", "trade_id") == [("s2", 40), ("s2", 49)]

    # Zero out the other files, preserving size and mtime, so the merge fails if it reads any.
    matching_partition = Path(
        lake.silver_trades.path, "symbol=s2", "partition_date=2026-01-07"
    )
    pruned_files = list_data_files(lake.silver_trades.path) - list_data_files(
        matching_partition
    )
    original_contents = {file: file.read_bytes() for file in pruned_files}
    for file, content in original_contents.items():
        overwrite_preserving_mtime(file, bytes(len(content)))
    append_rows(lake.fx_responses, make_fx_response(RATE))
    append_rows(
        lake.bronze_trades,
        *(to_bronze_row(trade) for trade in [*new_trades, moved_trade]),
    )
    refresh_silver(lake)
    for file, content in original_contents.items():
        overwrite_preserving_mtime(file, content)
    stored_df = lake.silver_trades.read()
    assert stored_df.count() == len(history) + 1 + len(new_trades)
    assert values(
        stored_df.filter("symbol = 's2' AND trade_id = 49"), "trade_date"
    ) == ["2026-03-06"]


def test_index_returns_file_once_for_multiple_matching_keys(lake, monkeypatch):
    append_rows(
        lake.silver_trades, *(trade(i, NOON + i * MINUTE) for i in range(-300, 300))
    )
    index = TickIndex(lake, TRADES)
    assert (
        index.near_keys(lake.silver_trades.read().filter("trade_id = -1")).count()
        == 600
    )
    monkeypatch.setattr(index, "read", lambda extents: extents)
    assert (
        index.near_keys(lake.silver_trades.read().filter("trade_id >= 0")).count() == 1
    )


def overwrite_preserving_mtime(file, content):
    original_stat = file.stat()
    file.write_bytes(content)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def to_bronze_row(row):
    payload = trade_json(s=row["symbol"], t=row["trade_id"], T=row["trade_timestamp"])
    return make_bronze_row(payload, row["trade_id"], row["trade_timestamp"])


def test_backfill_and_refresh_correct_each_others_candles(lake):
    def make_page(page_id, *candles):
        request = {"symbol": "AAAUSDT", "kline_interval": "1m", "http_status": 200}
        body = [
            [NOON + minute * MINUTE, price, price, price, price, 1, 0, 1, count]
            for minute, price, count in candles
        ]
        return request | {
            "page_id": page_id,
            "fetched_timestamp": NOON + HOUR,
            "body": str(body),
        }

    def read_candles():
        rows = values(
            lake.fact_ohlcv_1m.read(extras=True), "trade_dt", "origin", "close"
        )
        return [row[1:] for row in rows]

    append_rows(lake.fx_responses, make_fx_response(RATE))
    append_rows(lake.bronze_trades, make_bronze_row(trade_json()))
    refresh_lake(lake, retries=0)
    append_rows(
        lake.kline_pages,
        make_page(5, (0, 1, 1), (1, 2, 1), (2, 3, 1)),
        make_page(6) | {"body": "["},
    )
    assert backfill.load_klines(lake) == {"unreadable": 1}
    backfill.backfill_candles(lake)
    assert read_candles() == [("trades", 10.0), ("kline", 2.0), ("kline", 3.0)]

    append_rows(lake.bronze_trades, make_bronze_row(trade_json(T=NOON + 9 * MINUTE), 1))
    refresh_lake(lake, retries=0)
    append_rows(
        lake.kline_pages, make_page(4, (0, 7, 1)), make_page(7, (1, 8, 1), (2, 9, 0))
    )
    assert backfill.load_klines(lake) == {}
    backfill.backfill_candles(lake)
    assert read_candles() == [("kline", 1.0), ("kline", 8.0), ("trades", 10.0)]


def test_backfill_does_not_broadcast_minute_keys(lake, monkeypatch, capsys):
    request = {"symbol": "AAAUSDT", "kline_interval": "1m", "http_status": 200}
    body = str([[NOON + MINUTE, 2, 2, 2, 2, 1, 0, 1, 1]])
    page = request | {"page_id": 1, "fetched_timestamp": NOON + HOUR, "body": body}
    append_rows(lake.fx_responses, make_fx_response(RATE))
    append_rows(lake.silver_trades, trade(1, NOON))
    append_rows(lake.kline_pages, page)
    backfill.backfill_candles(lake)
    append_rows(lake.kline_pages, page | {"page_id": 2})
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    backfill.backfill_candles(lake)
    minute_join_pattern = r"(\w+Join) \[.*(?:trade_dt|open_time).*Left(?:Semi|Anti)"
    assert set(re.findall(minute_join_pattern, capsys.readouterr().out)) == {
        "SortMergeJoin"
    }
    assert values(lake.fact_ohlcv_1m.read(), "close") == [2.0, 10.0]


def test_trades_are_aggregated_before_joining_stale_minutes(lake, monkeypatch, capsys):
    append_rows(lake.silver_trades, trade(1, NOON), trade(2, NOON + MINUTE))
    gold.publish_candles(lake)
    append_rows(lake.silver_trades, trade(3, NOON + 1, 20.0))
    gold.mark_stale(lake, TRADES, lake.silver_trades.read().filter("trade_id = 3"))
    original_hold = ScratchSpace.hold
    monkeypatch.setattr(
        ScratchSpace, "hold", lambda self, df: df.explain() or original_hold(self, df)
    )
    assert gold.correct_candles(lake).rows_read == 2
    plan = capsys.readouterr().out
    assert re.search(r"Join \[.*trade_dt", plan).start() < plan.index(
        "partial_min_by(price"
    )
    assert values(lake.fact_ohlcv_1m.read(), "close", "trade_count") == [
        (10.0, 1),
        (20.0, 2),
    ]
    assert values(lake.candle_changes.read(), "change_kind") == ["recomputed"]

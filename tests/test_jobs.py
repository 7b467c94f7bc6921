"""Tests for batch job idempotency, corrections and failure handling."""

import random

import pyarrow.parquet as pq
import pytest

from tests import odd_rows
from tests.support import (
    NOON,
    assert_same_rows,
    make_bronze_row,
    list_data_files,
    make_fx_response,
    append_rows,
    quote_json,
    run_sql,
    trade,
    trade_json,
    values,
    write_snapshot,
)
from ticklake.functions.epoch import DAY, HOUR, MINUTE
from ticklake.jobs import (
    alerting,
    backfill,
    gates,
    gold,
    quarantine,
    refresh,
    reporting,
    silver,
)
from ticklake.jobs.exchange_rates import load_rates
from ticklake.jobs.restatement import restate_rates
from ticklake.jobs.stages import StageReport
from ticklake.operators import candles, liquidity, merging, ticks, versions
from ticklake.plans import sql
from ticklake.plans.silver import silver_quotes_upsert
from ticklake.session import session_setting
from ticklake.sources.lock import LakeBusyError


@pytest.fixture
def landed(lake):
    """A lake with a rate, two trades a minute apart, a duplicated invalid trade and a quote."""
    invalid_row = make_bronze_row(trade_json(t=3, p=0), 3)
    append_rows(lake.fx_responses, make_fx_response({"02/01/2026": "5.0"}))
    append_rows(
        lake.bronze_trades,
        make_bronze_row(trade_json(), 1),
        make_bronze_row(trade_json(t=2, T=NOON + MINUTE), 2),
        invalid_row,
        invalid_row,
    )
    append_rows(lake.bronze_book_ticker, make_bronze_row(quote_json()))
    return lake


def test_repeated_merge_recounts_only_rejected_bronze_rows(landed, monkeypatch):
    original_count = quarantine._count
    input_counts = {}

    def spy_count(df, name):
        input_counts[name] = df.count()
        return original_count(df, name)

    monkeypatch.setattr(quarantine, "_count", spy_count)
    rates = load_rates(landed)
    for _ in range(2):
        silver.merge_ticks(
            landed, ticks.TRADES, rates, new_rows=landed.bronze_trades.read()
        )
    assert input_counts == {"held": 2, "copies": 2}
    assert landed.quarantine_trades.read().count() == 2


def test_full_rerun_does_not_rewrite_silver_or_duplicate_facts(landed):
    first_run = refresh.refresh_lake(landed, retries=0)
    assert first_run[refresh.TRADES_STAGE] == StageReport(
        rows_read=4, rows_rejected=2, keys_inserted=2
    )
    files = list_data_files(f"{landed.root}/silver")
    facts = values(landed.fact_ohlcv_1m.read()), values(
        landed.fact_market_metrics.read()
    )

    second_run = refresh.refresh_lake(landed, retries=0, full=True)
    assert second_run[refresh.TRADES_STAGE] == StageReport(
        rows_read=4, rows_rejected=2, keys_matched=2
    )
    assert list_data_files(f"{landed.root}/silver") == files
    assert (
        values(landed.fact_ohlcv_1m.read()),
        values(landed.fact_market_metrics.read()),
    ) == facts
    timestamps = values(landed.quarantine_trades.read(), "rejection_timestamp")
    assert len(timestamps) == 2 and len(set(timestamps)) == 1


def test_corrections_move_rows_and_facts_out_of_their_old_partitions(landed):
    refresh.refresh_lake(landed, retries=0)
    corrected_time = NOON + 40 * DAY
    append_rows(
        landed.bronze_trades,
        *(
            make_bronze_row(trade_json(t=i, T=corrected_time), 10 + i, corrected_time)
            for i in (1, 2)
        ),
    )
    append_rows(
        landed.bronze_book_ticker, make_bronze_row(quote_json(a=12), 1, corrected_time)
    )
    refresh.refresh_lake(landed, retries=0)

    trades = landed.silver_trades.read()
    quotes = landed.silver_book_ticker.read()
    assert values(trades, "partition_date") == ["2026-02-14"] * 2
    assert values(quotes, "partition_date", "spread") == [("2026-02-14", 3.0)]
    assert_same_rows(landed.fact_ohlcv_1m.read(), candles.build_candles(trades))
    assert_same_rows(
        landed.fact_market_metrics.read(), liquidity.market_metrics(quotes)
    )
    assert (
        values(landed.candle_changes.read(), "change_kind")
        == ["deleted"] * 2 + ["inserted"] * 3
    )


def test_fx_outage_preserves_existing_conversions_until_restatement(landed):
    def merge_trades():
        silver.merge_ticks(landed, ticks.TRADES, load_rates(landed))

    def read_conversions():
        return values(
            landed.silver_trades.read(), "trade_id", "price_brl", "exchange_date"
        )

    merge_trades()
    append_rows(landed.fx_responses, make_fx_response(None, 2))
    append_rows(
        landed.bronze_trades,
        make_bronze_row(trade_json(p=99), 5),
        make_bronze_row(trade_json(t=4), 6),
    )
    merge_trades()
    assert read_conversions() == [
        (1, 50.0, "2026-01-02"),
        (2, 50.0, "2026-01-02"),
        (4, 55.0, None),
    ]
    assert values(landed.alerts.read(), "alert_type") == ["rate_fallback"]
    assert restate_rates(landed) == 0

    append_rows(landed.fx_responses, make_fx_response({"02/01/2026": "5.0"}, 3))
    gold.publish_candles(landed)
    assert restate_rates(landed) == 1
    assert values(landed.fact_ohlcv_1m.read(), "high_brl") == [50.0, 495.0]
    assert read_conversions()[::2] == [
        (1, 495.0, "2026-01-02"),
        (4, 50.0, "2026-01-02"),
    ]
    assert restate_rates(landed) == 0


def test_only_quarantine_is_written_when_no_rows_are_valid(lake):
    append_rows(lake.bronze_trades, make_bronze_row("[]"))
    reports = refresh.refresh_lake(lake, retries=0)
    assert [report.skipped for report in reports.values()] == [False, True, True, True]
    assert lake.quarantine_trades.read().count() == 1
    assert not lake.silver_trades.exists() and not lake.fact_ohlcv_1m.exists()


def test_lake_lock_prevents_concurrent_refresh(lake):
    with lake.exclusive(), pytest.raises(LakeBusyError):
        refresh.refresh_lake(lake)


def test_strict_gate_fails_run_before_silver(landed):
    with pytest.raises(
        gates.QualityError, match="bronze_trades fails the bad_value check in 2"
    ):
        refresh.refresh_lake(landed, gate="strict")
    assert not landed.silver_trades.exists()


def test_strict_gate_fails_run_before_gold_and_alerts_once(lake):
    append_rows(lake.silver_trades, trade(1, NOON, price_brl=None))
    with pytest.raises(gates.QualityError, match="missing_rate"):
        refresh.refresh_lake(lake, gate="strict", full=True)
    assert not lake.fact_ohlcv_1m.exists()
    alerting.collect_alerts(lake)
    assert values(lake.alerts.read(), "alert_type") == [
        "check_failed",
        "job_failed",
        "rate_fallback",
    ]


def test_rebuild_preserves_backfilled_candles_until_trades_replace_them(lake):
    page = [[NOON + minute * MINUTE, 1, 1, 1, 1, 1, 0, 1, 1] for minute in range(3)]
    request = {
        "page_id": 1,
        "symbol": "AAAUSDT",
        "kline_interval": "1m",
        "http_status": 200,
    }
    append_rows(
        lake.kline_pages,
        request | {"fetched_timestamp": NOON + HOUR, "body": str(page)},
    )
    append_rows(lake.silver_trades, trade(1, NOON))
    gold.publish_candles(lake)
    backfill.backfill_candles(lake)
    backfill.backfill_candles(lake)

    append_rows(lake.silver_trades, trade(2, NOON + MINUTE))
    gold.publish_candles(lake)
    stored_df = lake.fact_ohlcv_1m.read(extras=True)
    assert [
        row[1:] for row in values(stored_df, "trade_dt", "origin", "close_brl")
    ] == [
        ("trades", 50.0),
        ("trades", 50.0),
        ("kline", 5.5),
    ]


def test_export_overwrites_previous_output_and_is_globally_sorted(spark, lake):
    append_rows(
        lake.silver_trades,
        *(trade(i, NOON - i * MINUTE, symbol="béa"[i % 3]) for i in range(300)),
    )
    reporting.export_candles(lake)
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        reporting.export_candles(lake)
    files = sorted(list_data_files(lake.candle_series.path))
    assert len(files) > 1
    positions = [
        pos
        for file in files
        for pos in pq.read_table(file)["series_position"].to_pylist()
    ]
    assert positions == list(range(1, 301))


def test_trade_versions_support_point_in_time_queries(lake):
    prices = [1, 1, 2, 1]
    append_rows(
        lake.bronze_trades,
        *(
            make_bronze_row(trade_json(p=price), i, NOON + i)
            for i, price in enumerate(prices)
        ),
    )
    silver.publish_trade_versions(lake)
    history = lake.trade_versions.read()
    snapshots = [
        values(versions.as_of(history, NOON + offset_ms), "version_number", "price")
        for offset_ms in (-1, 1, 2, 9)
    ]
    assert snapshots == [[], [(1, 1.0)], [(2, 2.0)], [(3, 1.0)]]


@pytest.mark.parametrize(
    "max_stretches", [1000, 1], ids=["clustered ids", "scattered ids"]
)
def test_merge_above_broadcast_limit_matches_reference_sql(
    spark, tmp_path, monkeypatch, max_stretches
):
    monkeypatch.setattr(merging, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(merging, "_STRETCHES", 10)
    monkeypatch.setattr(merging, "_MAX_STRETCHES", max_stretches)
    snapshot_dir = write_snapshot(tmp_path, **odd_rows.tables())
    expected = run_sql(sql("silver_quotes_upsert"), snapshot_dir)
    assert_same_rows(silver_quotes_upsert(spark, snapshot_dir), expected)

"""Tests for named queries, using small inputs with hand-calculated expected results."""

import math

import pytest

from tests.support import (
    NOON,
    make_bronze_row,
    make_fx_response,
    make_log_record,
    make_quote,
    trade,
    trade_json,
    values,
    write_snapshot,
)
from ticklake.functions.epoch import DAY, HOUR, MINUTE
from ticklake.plans import (
    dashboard,
    exchange_rates,
    history,
    microstructure,
    operations,
    risk,
)


@pytest.fixture
def ask(spark, tmp_path):
    def run_query(query, *args, **tables):
        return query(spark, write_snapshot(tmp_path, **tables), *args)

    return run_query


def make_trades_from_prices(step_ms, *prices):
    return [
        trade(i, NOON + i * step_ms, float(price)) for i, price in enumerate(prices)
    ]


def minutes_since_noon_sql(column):
    return f"(unix_millis({column}) - {NOON}) div {MINUTE}"


def test_same_day_fx_join_returns_null_rate_for_sunday_trade(ask):
    result_df = ask(
        exchange_rates.fx_same_day_join,
        bronze_trades=[
            make_bronze_row(trade_json(T=NOON - DAY)),
            make_bronze_row(trade_json(t=2), 1),
        ],
        fx_responses=[make_fx_response({"02/01/2026": 5, "05/01/2026": 6})],
    )
    assert values(result_df, "trade_id", "usd_brl", "price_brl") == [
        (1, None, None),
        (2, 6.0, 60.0),
    ]


def test_row_retained_by_deduplication_is_counted_on_its_ingestion_date(ask):
    original_row = make_bronze_row(trade_json())
    rows = [
        original_row,
        original_row,
        make_bronze_row("[]", 1),
        make_bronze_row(trade_json(), 2, NOON + DAY),
    ]
    result_df = ask(operations.row_accounting, bronze_trades=rows)
    count_columns = "rows_read", "rows_rejected", "duplicates_removed", "rows_kept"
    assert values(result_df, "partition_date", *count_columns) == [
        ("2026-01-05", 3, 1, 2, 0),
        ("2026-01-06", 1, 0, 0, 1),
    ]


def test_kline_range_includes_start_time_and_applies_limit(ask):
    page = {
        "page_id": 1,
        "symbol": "aaausdt",
        "kline_interval": "1m",
        "http_status": 200,
    }
    pages = [page | {"body": "[[40, 4], [10, 1], [30, 3], [20, 2]]"}]
    result_df = ask(history.kline_range, "aaaUSDT", "1m", 20, 0, 2, kline_pages=pages)
    assert values(result_df, "candle_number", "open_time", "open") == [
        (1, 20, 2.0),
        (2, 30, 3.0),
    ]


def test_price_change_uses_latest_close_at_least_24h_earlier(ask):
    result_df = ask(
        dashboard.price_change_24h,
        silver_trades=make_trades_from_prices(12 * HOUR, 1, 8, 99, 10),
    )
    change_columns = "change_usd", "change_usd_pct", "change_brl", "change_brl_pct"
    assert values(result_df, minutes_since_noon_sql("prior_dt"), *change_columns) == [
        (720, 2.0, 25.0, 10.0, 25.0)
    ]


def test_volume_and_market_share_by_symbol(ask):
    trades = [
        trade(1, NOON, 10.0, 2.0),
        trade(2, NOON, 5.0, 2.0, price_brl=None),
        trade(1, NOON, symbol="b", price_brl=None),
    ]
    assert values(ask(dashboard.volume_by_symbol, silver_trades=trades)) == [
        ("aaausdt", 2, 4.0, 30.0, 100.0, 1, 0.75),
        ("b", 1, 1.0, 10.0, None, 1, 0.25),
    ]


def test_intraday_spread_aggregates_by_hour_or_custom_interval(ask):
    quotes = [
        make_quote(1, NOON),
        make_quote(1, NOON),
        make_quote(2, NOON + 7 * MINUTE, 12.0, 11.0),
    ]
    assert values(ask(dashboard.spread_intraday, silver_book_ticker=quotes)) == [
        ("aaausdt", "2026-01-05", "12", 1.0, 2.0, -1.0, 10.0, 11.0, 3)
    ]
    five_minute_df = ask(dashboard.spread_intraday, "5m", silver_book_ticker=quotes)
    assert values(
        five_minute_df, minutes_since_noon_sql("period_start"), "avg_spread"
    ) == [(0, 2.0), (5, -1.0)]


def test_volatility_is_sample_stddev_of_log_returns(ask):
    row = ask(
        risk.volatility_usd_brl, silver_trades=make_trades_from_prices(MINUTE, 1, 2, 1)
    ).first()
    assert (row.week_start, row.usd_return_count) == ("2026-01-05", 2)
    assert [row.volatility_usd, row.volatility_brl] == pytest.approx(
        [2**0.5 * math.log(2)] * 2
    )


def test_fact_join_matches_metrics_on_candle_date(ask):
    trades = [trade(1, NOON, partition_date="2026-01-06"), trade(2, NOON + DAY)]
    result_df = ask(
        dashboard.fact_join,
        silver_trades=trades,
        silver_book_ticker=[make_quote(1, NOON)],
    )
    assert values(result_df, "partition_date", "avg_spread") == [
        ("2026-01-05", 2.0),
        ("2026-01-06", None),
    ]


def test_market_correlation_between_volume_and_spread(ask):
    result_df = ask(
        risk.market_correlation,
        silver_trades=[
            trade(day, NOON + day * DAY, quantity=day + 1.0) for day in range(3)
        ],
        silver_book_ticker=[
            make_quote(day, NOON + day * DAY, 9.0, 9.0 + spread)
            for day, spread in enumerate([1, 3, 2])
        ],
    )
    assert values(
        result_df.filter("driver = 'spread'"), "measure", "day_count", "correlation"
    ) == [
        ("return", 2, None),
        ("volatility", 0, None),
        ("volume", 3, pytest.approx(0.5)),
    ]


def test_latency_quantiles_are_interpolated(ask):
    rows = [
        make_bronze_row(trade_json(E=NOON - latency_ms), latency_ms)
        for latency_ms in (10, 20, 120)
    ] + [make_bronze_row("é")]
    result_df = ask(operations.ingest_metrics, bronze_trades=rows)
    latency_columns = "latency_p50_ms", "latency_p95_ms", "latency_max_ms"
    assert values(
        result_df, "record_count", "peak_per_minute", "timed_count", *latency_columns
    ) == [(4, 4, 3, 20.0, pytest.approx(110), 120)]


def test_consumer_lag_uses_latest_commit_after_offset_rewind(ask):
    commit = {"topic": "market.trades", "kafka_partition": 0, "commit_timestamp": NOON}
    result_df = ask(
        operations.consumer_lag,
        log_records=[
            make_log_record("abc", offset, log_timestamp=offset) for offset in (0, 1, 5)
        ],
        offset_commits=[
            commit | {"commit_id": 1, "committed_offset": 6},
            commit | {"commit_id": 2, "committed_offset": 1},
        ],
    )
    assert values(result_df) == [("market.trades", 0, 6, 1, 2, 6, 1)]


def test_asof_join_matches_latest_quote_at_or_before_trade(ask):
    result_df = ask(
        microstructure.trade_quote_asof,
        silver_trades=[trade(1, NOON - 1), trade(2, NOON), trade(3, NOON + DAY)],
        silver_book_ticker=[
            make_quote(8, NOON),
            make_quote(7, NOON),
            make_quote(9, NOON + DAY + 1),
        ],
    )
    assert values(result_df, "trade_id", "update_id", "quote_age_ms") == [
        (1, None, None),
        (2, 8, 0),
        (3, 8, DAY),
    ]


def test_max_drawdown_is_relative_to_running_peak(ask):
    result_df = ask(
        risk.max_drawdown,
        silver_trades=make_trades_from_prices(MINUTE, 2, 4, 4, 1, 100, 50),
    )
    assert values(
        result_df,
        "currency",
        "max_drawdown",
        minutes_since_noon_sql("peak_dt"),
        minutes_since_noon_sql("trough_dt"),
    ) == [
        ("brl", 0.75, 1, 3),
        ("usd", 0.75, 1, 3),
    ]


def test_value_at_risk_is_second_lowest_of_21_returns(ask):
    result_df = ask(
        risk.value_at_risk,
        silver_trades=make_trades_from_prices(HOUR, 16, 8, *[6] * 20),
    )
    metrics = values(result_df, "return_count", "var_return", "shortfall_return")
    assert metrics == [(21, -0.25, -0.375)] * 2

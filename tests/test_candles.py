import pytest

from tests import odd_rows
from tests.support import NOON, assert_same_rows, create_df, trade, values
from ticklake import schemas
from ticklake.functions import epoch
from ticklake.functions.epoch import MINUTE
from ticklake.operators import candles


def build_minute_candles(spark, *trades):
    return candles.build_candles(create_df(spark, schemas.SILVER_TRADES, trades))


def test_aggregates_trades_into_minute_candles(spark):
    candles_df = build_minute_candles(
        spark,
        trade(1, NOON + 15_000, 100.0, 1.0, price_brl=550.0),
        trade(2, NOON + 30_000, 105.0, 2.0, price_brl=577.5),
        trade(3, NOON + 65_000, 102.0, 1.5, price_brl=561.0),
    )
    assert values(candles_df, "unix_millis(trade_dt)", *schemas.CANDLES.names[2:]) == [
        (NOON, 100.0, 105.0, 100.0, 105.0, 3.0, 550.0, 577.5, 550.0, 577.5, 2),
        (NOON + MINUTE, 102.0, 102.0, 102.0, 102.0, 1.5, 561.0, 561.0, 561.0, 561.0, 1),
    ]


def test_minute_window_is_start_inclusive_and_end_exclusive(spark):
    candles_df = build_minute_candles(
        spark, trade(1, NOON), trade(2, NOON + 59_999), trade(3, NOON + MINUTE)
    )
    assert values(candles_df, "unix_millis(trade_dt)", "trade_count") == [
        (NOON, 2),
        (NOON + MINUTE, 1),
    ]


def test_trade_ids_of_any_magnitude_only_break_timestamp_ties(spark):
    candles_df = build_minute_candles(
        spark,
        trade(2**63 - 1, NOON, 2.0),
        trade(2**47, NOON, 1.0, price_brl=None),
        trade(-(2**63), NOON + 1, 3.0),
        trade(0, NOON + 1, 4.0),
        trade(-1, NOON + 1, 5.0),
    )
    assert values(candles_df, "open", "close", "open_brl", "low_brl") == [
        (1.0, 4.0, None, 10.0)
    ]


@pytest.mark.parametrize("interval", ["5m", "3d"])
def test_resampled_candles_equal_those_built_from_trades(spark, interval):
    trades_df = create_df(
        spark, schemas.SILVER_TRADES, odd_rows.tables()["silver_trades"]
    )
    resampled_df = candles.resample(candles.build_candles(trades_df), [interval]).drop(
        "candle_interval"
    )
    assert_same_rows(
        resampled_df, candles.build_candles(trades_df.repartition(5), interval)
    )


@pytest.mark.parametrize("interval", ["", "m", "0m", "1w", "-1h", "1.5h"])
def test_rejects_invalid_interval(interval):
    with pytest.raises(ValueError, match="Not an interval"):
        epoch.interval_to_millis(interval)

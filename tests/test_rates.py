import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NOON,
    to_epoch_millis,
    create_df,
    make_fx_response,
    trade,
    values,
)
from ticklake import schemas
from ticklake.functions import epoch
from ticklake.jobs.exchange_rates import load_rates
from ticklake.operators import rates
from ticklake.sources.lake import Lake

FRIDAY_AND_MONDAY = {"02/01/2026": "5.0", "5/1/2026": 6}
FALLBACK = [("2026-01-05", 5.5, True)]


def build_rate_series(spark, *responses):
    return rates.get_latest_series(create_df(spark, schemas.FX_RESPONSES, responses))


def create_trades_df(spark, *dates):
    rows = [
        trade(trade_id, to_epoch_millis(date)) for trade_id, date in enumerate(dates)
    ]
    return create_df(spark, schemas.TYPED_TRADES, rows)


def test_rate_series_skips_blank_items_and_keeps_last_item_per_date(spark):
    items = {
        "02/01/2026": "5.0",
        "03/01/2026": "",
        "04/01/2026": None,
        "2/1/2026": 5.25,
        "": 1,
    }
    items["06/01/2026"] = False
    assert values(build_rate_series(spark, make_fx_response(items))) == [
        ("2026-01-02", 5.25, False)
    ]


@pytest.mark.parametrize(
    "bad",
    [
        make_fx_response(FRIDAY_AND_MONDAY, 2, http_status=503),
        make_fx_response(FRIDAY_AND_MONDAY | {"31/02/2024": "5"}, 2),
        make_fx_response(FRIDAY_AND_MONDAY | {"06/01/2026": "5,1"}, 2),
        make_fx_response("[]", 2),
    ],
)
def test_invalid_latest_response_falls_back_to_default_rate(spark, bad):
    assert (
        values(build_rate_series(spark, bad, make_fx_response(FRIDAY_AND_MONDAY, 1)))
        == FALLBACK
    )


def test_conversion_uses_latest_rate_on_or_before_trade_date(spark):
    trades = create_trades_df(
        spark, "1970-01-21", "2026-01-04 23:59:59.999", "2026-01-05", "9999-12-31"
    )
    converted_df = rates.convert_trades(
        trades, build_rate_series(spark, make_fx_response(FRIDAY_AND_MONDAY))
    )
    assert values(converted_df, "trade_date", "exchange_date", "price_brl") == [
        ("1970-01-21", "2026-01-02", 50.0),
        ("2026-01-04", "2026-01-02", 50.0),
        ("2026-01-05", "2026-01-05", 60.0),
        ("9999-12-31", "2026-01-05", 60.0),
    ]


def test_look_ahead_to_first_rate_can_be_disabled(spark):
    official_rates = build_rate_series(spark, make_fx_response(FRIDAY_AND_MONDAY))
    day = epoch.date_to_epoch_day(lit("2026-01-01"))
    result_df = rates.with_rate(
        spark.range(1), official_rates, day, default_rate=4.0, look_ahead=False
    )
    assert values(result_df, "usd_brl", "exchange_date") == [(4.0, None)]


@pytest.mark.parametrize("responses", [[], [make_fx_response(None)]])
def test_missing_official_rates_yield_default_rate_and_null_exchange_date(
    spark, responses
):
    converted_df = rates.convert_trades(
        create_trades_df(spark, "2026-01-05"), build_rate_series(spark, *responses)
    )
    assert values(converted_df, "usd_brl", "price_brl", "exchange_date") == [
        (5.5, 55.0, None)
    ]


def test_unreachable_source_alerts_instead_of_failing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path), {"fx_responses": "nowhere://rates"})
    assert load_rates(lake).isEmpty()
    load_rates(lake)
    assert values(lake.alerts.read(), "alert_type") == ["rate_fallback"]


def test_filled_rate_is_null_when_all_rates_are_missing(spark):
    trades = create_df(spark, schemas.SILVER_TRADES, [trade(1, NOON, usd_brl=None)])
    filled_df = rates.fill_missing_rates(trades)
    assert values(filled_df, "filled_rate", "fill_kind") == [(None, "none")]

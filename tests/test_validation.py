"""Tests for payload parsing, validation and deduplication. Malformed payloads are synthetic."""

import pytest

from tests.support import (
    ABSENT,
    NOON,
    make_bronze_row,
    create_df,
    quote_json,
    trade_json,
    values,
)
from ticklake import schemas
from ticklake.functions.epoch import YEAR_10000_MILLIS
from ticklake.operators import ticks

INGESTION_TIMESTAMP = NOON + 77
PARSING_REJECTION = {"rejection_code": "PARSING_ERROR"}

TRADE_CASES = [
    (
        trade_json(p=50000.0, q=1.0, T=1_000_000),
        {"price": 50000.0, "trade_timestamp": 1_000_000},
    ),
    (trade_json(p=-100.0), {"rejection_code": "INVALID_PRICE_NON_POSITIVE"}),
    (trade_json(q=0.0), {"rejection_code": "INVALID_QUANTITY_NON_POSITIVE"}),
    (trade_json(p=ABSENT), {"rejection_code": "INVALID_PRICE_NON_POSITIVE"}),
    (trade_json(p=0, q=0, T=0), {"rejection_code": "INVALID_PRICE_NON_POSITIVE"}),
    (trade_json(T=0), {"rejection_code": "INVALID_TIMESTAMP_NON_POSITIVE"}),
    (trade_json(p=None), PARSING_REJECTION | {"rejection_reason": "PARSING_ERROR: p"}),
    (trade_json(p=-1, q="x"), PARSING_REJECTION),
    (trade_json(p="nan"), PARSING_REJECTION),
    (trade_json(p="Infinity"), PARSING_REJECTION),
    (trade_json(p="1e999"), PARSING_REJECTION),
    (trade_json(p="12,5"), PARSING_REJECTION),
    (trade_json(p="1d"), PARSING_REJECTION),
    (trade_json(p=" +1.5e1 "), {"price": 15.0}),
    (trade_json(t=ABSENT), PARSING_REJECTION),
    (trade_json(t="1.9"), PARSING_REJECTION),
    (trade_json(t=True), PARSING_REJECTION),
    (trade_json(t=2**63), PARSING_REJECTION),
    (trade_json(t=1.9), {"trade_id": 1}),
    (trade_json(t=str(2**53 + 1)), {"trade_id": 2**53 + 1}),
    (trade_json(T=ABSENT), {"trade_timestamp": INGESTION_TIMESTAMP}),
    (trade_json(T=None), PARSING_REJECTION),
    (trade_json(T=YEAR_10000_MILLIS), PARSING_REJECTION),
    (trade_json(T=YEAR_10000_MILLIS - 1), {"trade_timestamp": YEAR_10000_MILLIS - 1}),
    (trade_json(s=ABSENT), {"symbol": "unknown"}),
    (trade_json(s=""), {"symbol": "unknown"}),
    (trade_json(s=" BtC "), {"symbol": " btc "}),
    (trade_json(s="404"), {"symbol": "404"}),
    (trade_json(s=404), PARSING_REJECTION),
    (trade_json(s=None), PARSING_REJECTION),
    (trade_json(m="true"), {"is_buyer_maker": True}),
    (trade_json(m=2), {"is_buyer_maker": True}),
    (trade_json(m="false"), {"is_buyer_maker": False}),
    (trade_json(m="1"), {"is_buyer_maker": False}),
    (trade_json(m=ABSENT, M=True), {"is_buyer_maker": False}),
    (trade_json(t=ABSENT, x={"t": 5}), PARSING_REJECTION),
    (trade_json(x=float("nan")), PARSING_REJECTION),
    (trade_json()[:-1], PARSING_REJECTION),
    (trade_json() + " and more", PARSING_REJECTION),
    (f"[{trade_json()}]", PARSING_REJECTION),
    ("", PARSING_REJECTION),
]

QUOTE_CASES = [
    (
        quote_json(b=49990.0, a=50010.0),
        {"spread": 20.0, "best_bid_qty": 3.0, "best_ask_qty": 4.0},
    ),
    (quote_json(b=0), {"spread": 11.0}),
    (quote_json(b=12), {"spread": -1.0}),
    (quote_json(A=-1), {"best_ask_qty": -1.0}),
    (quote_json(a="-1"), {"rejection_code": "INVALID_BID_ASK_PRICE_NEGATIVE"}),
    (quote_json(b=-1, B="x"), {"rejection_code": "INVALID_BID_ASK_PRICE_NEGATIVE"}),
    (quote_json(b=1, B="x"), PARSING_REJECTION),
    (quote_json(b=-1, u=None), PARSING_REJECTION),
    (quote_json(), {"quote_timestamp": INGESTION_TIMESTAMP}),
    (quote_json(E=5, T=6), {"quote_timestamp": 5}),
    (quote_json(E=0, T=6), {"quote_timestamp": 6}),
    (quote_json(E="5", T=6.0), {"quote_timestamp": INGESTION_TIMESTAMP}),
    ("{}", {"update_id": 0, "symbol": "unknown", "spread": 0.0}),
]


def validate_cases(spark, kind, cases):
    bronze_df = create_df(
        spark,
        schemas.BRONZE,
        [make_bronze_row(payload, 0, INGESTION_TIMESTAMP) for payload, _ in cases],
    )
    return {row.raw_json: row.asDict() for row in kind.check(bronze_df).collect()}


@pytest.fixture(scope="module")
def checked(spark):
    return validate_cases(spark, ticks.TRADES, TRADE_CASES) | validate_cases(
        spark, ticks.QUOTES, QUOTE_CASES
    )


@pytest.mark.parametrize(("payload", "expected"), TRADE_CASES + QUOTE_CASES)
def test_payload_is_parsed_or_rejected(checked, payload, expected):
    expected = {"rejection_code": None} | expected
    assert {name: checked[payload][name] for name in expected} == expected


def test_deduplication_keeps_latest_valid_record_per_key(spark):
    rows = [
        make_bronze_row(trade_json(t=101, p=1), offset=9, ingested=NOON),
        make_bronze_row(
            trade_json(t=101, p=2), offset=1, ingested=NOON + 1, kafka_partition=1
        ),
        make_bronze_row(trade_json(t=101, p=3), offset=5, ingested=NOON + 1),
        make_bronze_row(trade_json(t=101, p=-4), offset=6, ingested=NOON + 2),
        make_bronze_row(trade_json(t=102, p=5), offset=7),
    ]
    latest_df = ticks.get_latest_valid_ticks(
        ticks.TRADES, create_df(spark, schemas.BRONZE, rows + rows)
    )
    assert values(latest_df, "trade_id", "price") == [(101, 2.0), (102, 5.0)]


def test_deduplication_key_includes_symbol_and_trade_id(spark):
    rows = [
        make_bronze_row(trade_json(s=symbol), offset)
        for offset, symbol in enumerate(["A", "a", "B"])
    ]
    trades_df = ticks.filter_valid(
        ticks.check_trades(create_df(spark, schemas.BRONZE, rows))
    )
    assert values(ticks.deduplicate(trades_df, ticks.TRADES.keys), "symbol") == [
        "a",
        "b",
    ]
    collisions_df = ticks.count_key_collisions(trades_df, ["trade_id"])
    assert values(collisions_df, "symbol", "copy_count", "symbol_count") == [
        ("b", 3, 2)
    ]

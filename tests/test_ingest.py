"""Tests for ingestion from feed frames to records to bronze. The corrupt values are synthetic."""

import json

from tests.support import NOON, to_epoch_millis, create_df, values
from ticklake import schemas
from ticklake.operators import feed


def unwrap_frames(spark, *texts):
    rows = [
        {"frame_id": i, "received_timestamp": NOON, "frame_text": text}
        for i, text in enumerate(texts)
    ]
    return feed.parse_envelopes(create_df(spark, schemas.FEED_FRAMES, rows))


def make_envelope(stream, data):
    return json.dumps({"stream": stream, "data": data})


def test_builds_trade_and_quote_stream_names_per_symbol():
    assert list(feed.build_stream_names(" BTCusdt,,ethusdt ,btcusdt")) == [
        "btcusdt@trade",
        "btcusdt@bookTicker",
        "ethusdt@trade",
        "ethusdt@bookTicker",
    ]


def test_subscription_matches_stream_names_exactly(spark):
    streams = ["a@trade", "A@trade", "a@trade@100ms", "b@trade", "a@bookTicker"]
    parsed_df = unwrap_frames(
        spark, *(make_envelope(name, {"s": "OTHER"}) for name in streams)
    )
    assert values(feed.filter_subscribed(parsed_df, "A"), "frame_id", "symbol") == [
        (0, "a"),
        (4, "a"),
    ]
    assert feed.filter_subscribed(parsed_df, " , ").isEmpty()


def test_frame_is_classified_by_first_matching_rule(spark):
    cases = {
        make_envelope("a@trade", {"t": 1})[:-1]: "malformed",
        make_envelope(7, {}): "no_stream",
        make_envelope("a@trade", {}): "no_data",
        make_envelope("a@trade", '{"t": 1}'): "no_data",
        make_envelope("a@aggTrade", {"s": 1}): "other_stream",
        make_envelope("a@trade", {"s": None}): "bad_symbol",
        make_envelope("a@bookTicker@trade", {"t": 1}): "market.trades",
        make_envelope("a@bookTicker@100ms", {"u": 1}): "market.book_ticker",
    }
    assert dict(values(unwrap_frames(spark, *cases), "frame_text", "outcome")) == cases


def test_records_preserve_payload_and_symbol_case(spark):
    payloads = [
        {"s": "BtC", "t": 2**60 + 1, "T": 1.0, "note": "é\n"},
        {"t": 1},
        {"s": ""},
    ]
    records_df = feed.to_records(
        unwrap_frames(
            spark, *(make_envelope("a@trade", payload) for payload in payloads)
        )
    )
    rows = records_df.orderBy("kafka_offset").collect()
    assert [bytes(row.record_key) for row in rows] == [b"BtC", b"UNKNOWN", b""]
    assert [json.loads(row.record_value) for row in rows] == payloads

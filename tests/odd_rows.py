"""A small synthetic snapshot covering the edge cases that the table schemas allow."""

import json
import random

from tests.support import (
    ABSENT,
    NOON,
    make_bronze_row,
    make_partition_values,
    make_fx_response,
    make_log_record,
    make_quote,
    quote_json,
    trade,
    trade_json,
)
from ticklake.functions.epoch import DAY, HOUR, MINUTE, YEAR_10000_MILLIS

# The first symbol is a hot key (half of all rows); the rest must round-trip through partition paths.
SYMBOLS = ["zarkousdt"] * 4 + ["007", " a/b=c%2f ", "it's:[x]*", "ação"]

# Saturday 23:00 UTC, so the data crosses day and week boundaries and a weekend without FX rates.
START = NOON - 37 * HOUR

EDGE_CASE_AMOUNTS = [
    ABSENT,
    None,
    "",
    " 7.5 ",
    "+.5",
    "1e2",
    "1e999",
    "nan",
    "12,5",
    "1f",
    "0x1p3",
]
EDGE_CASE_AMOUNTS += ["-1", "0", 0, 3, 2.25, True, [1], {"p": 1}]
EDGE_CASE_IDS = [
    ABSENT,
    None,
    "12",
    " 13 ",
    "1.9",
    1.9,
    -4,
    1e2,
    2**53 + 1,
    2**63 - 1,
    2**63,
    True,
    [],
]
EDGE_CASE_TIMESTAMPS = [
    ABSENT,
    None,
    0,
    -5,
    "",
    "soon",
    str(NOON),
    NOON + 0.5,
    NOON // 1000,
    NOON * 1000,
]
EDGE_CASE_TIMESTAMPS += [False, True, [], {}, YEAR_10000_MILLIS]
EDGE_CASE_SYMBOLS = [
    ABSENT,
    None,
    "",
    "true",
    True,
    404,
    "404",
    ["X"],
    "ZarkoUSDT",
    " PAD ",
]
EDGE_CASE_FLAGS = [ABSENT, None, "true", "TRUE", "false", "1", 1, 0, -0.5, []]
EDGE_CASE_FIELDS = {
    trade_json: {
        "p": EDGE_CASE_AMOUNTS,
        "q": EDGE_CASE_AMOUNTS,
        "t": EDGE_CASE_IDS,
        "m": EDGE_CASE_FLAGS,
    },
    quote_json: dict.fromkeys("bBaA", EDGE_CASE_AMOUNTS) | {"u": EDGE_CASE_IDS},
}


def _random_timestamp(rng: random.Random) -> int:
    """Return a timestamp biased towards ties and minute, hour and day boundaries."""
    hour = rng.choice([0, 0, 1, 1, *range(40), 75])
    offset_millis = rng.choice(
        [0, 0, 1, 999, 1000, 1001, 59_999, MINUTE, 30 * MINUTE, HOUR - 1]
    )
    return START + hour * HOUR + offset_millis


def _random_price(rng: random.Random) -> float:
    return rng.randrange(9_500, 10_500) / 100


def _generate_payloads(rng: random.Random, build_json) -> list[tuple[str, int]]:
    """Return valid, edge-case and malformed payloads as ``(text, event_time)`` pairs."""

    def make_payload(**overrides: object) -> tuple[str, int]:
        event_time = _random_timestamp(rng)
        price = str(_random_price(rng))
        if build_json is trade_json:
            specific_fields = {
                "t": rng.randrange(150),
                "p": price,
                "m": rng.random() < 0.5,
            }
        else:
            specific_fields = {
                "u": rng.randrange(150),
                "b": price,
                "a": str(_random_price(rng)),
            }
        common_fields = {
            "s": rng.choice(SYMBOLS).upper(),
            "E": event_time + 2,
            "T": event_time,
        }
        return build_json(**specific_fields | common_fields | overrides), event_time

    edge_cases = EDGE_CASE_FIELDS[build_json] | {
        "s": EDGE_CASE_SYMBOLS,
        "E": EDGE_CASE_TIMESTAMPS,
        "T": EDGE_CASE_TIMESTAMPS,
    }
    payloads = [make_payload() for _ in range(250)]
    payloads += [
        make_payload(**{key: value})
        for key, choices in edge_cases.items()
        for value in choices
    ]
    payloads += [make_payload(E=0, T=value) for value in EDGE_CASE_TIMESTAMPS]
    payloads += [make_payload(x={"t": 5, "u": 5, "s": 1}, note='é\n"p": 1 �')]
    text, event_time = payloads[0]
    edge_case_texts = [
        "",
        " ",
        "null",
        "7",
        '"x"',
        "{}",
        f"[{text}]",
        text[:-1],
        text[:20],
        text + "}",
    ]
    edge_case_texts += [
        text + " x",
        text + text,
        text.replace('"', "'"),
        f"\n {text}\t",
    ]
    payloads += [(payload, event_time) for payload in edge_case_texts]
    rng.shuffle(payloads)
    return payloads


def _generate_bronze_rows(rng: random.Random, build_json) -> list[dict]:
    rows = [
        make_bronze_row(
            text,
            offset=i + rng.choice([0, 0, 0, 1, 200]),
            ingested=event_time
            + rng.choice([-1, 0, 40, 900, MINUTE + 1, 2 * MINUTE, DAY]),
            kafka_partition=rng.randrange(2),
            symbol=rng.choice(SYMBOLS[3:6]),
            **make_partition_values(event_time - event_time % DAY),
        )
        for i, (text, event_time) in enumerate(_generate_payloads(rng, build_json))
    ]
    return rows + rows[:40] + [rows[0]] * 150


def _generate_silver_trades(rng: random.Random) -> list[dict]:
    fx_overrides = [{}] * 3 + [
        {"usd_brl": None, "price_brl": None, "exchange_date": None},
        {"usd_brl": 5.5, "exchange_date": None},
        {"price_brl": None},
        {"price_brl": 0.0},
        {"usd_brl": 5.25, "exchange_date": "2026-01-02"},
    ]
    trade_ids = [*range(-3, 600), 2**47 - 1, 2**47, 2**47 + 1, 2**62, -(2**61)]
    rows = [
        trade(
            trade_id,
            _random_timestamp(rng) if abs(trade_id) < 1000 else START,
            _random_price(rng),
            rng.randrange(1, 400) / 8,
            symbol=rng.choice(SYMBOLS),
            is_buyer_maker=rng.random() < 0.5,
            **rng.choice(fx_overrides),
        )
        for trade_id in trade_ids
    ]
    rows[5] |= make_partition_values(START + 9 * DAY)
    constant_price_rows = [
        trade(hour, START + hour * HOUR, symbol="flat") for hour in range(30)
    ]
    return rows + constant_price_rows + [trade(1, START, symbol="once")]


def _generate_silver_quotes(rng: random.Random) -> list[dict]:
    keys = {
        (rng.choice(SYMBOLS), rng.randrange(500), _random_timestamp(rng))
        for _ in range(700)
    }
    rows = []
    for symbol, update_id, event_time in sorted(keys):
        bid = _random_price(rng)
        bid, ask = rng.choice(
            [(bid, bid + 0.25), (bid, bid + 2), (bid, bid - 1), (bid, bid)] * 3
            + [(0.0, bid), (bid, 0.0)]
        )
        bid_qty = rng.choice([2.0, 5.0, 0.0, -1.0])
        rows.append(
            make_quote(
                update_id, event_time, bid, ask, symbol=symbol, best_bid_qty=bid_qty
            )
        )
    rng.shuffle(rows)
    return (
        rows
        + rows[:30]
        + [rows[0]] * 300
        + [make_quote(1, START, symbol="quoted_only")]
    )


def _generate_feed_frames(rng: random.Random) -> list[dict]:
    stream_templates = ["zarkousdt{}"] * 12 + [
        "quelmusdt{}",
        "ZARKOUSDT{}",
        "x{}@100ms",
        "x@depth",
        "",
    ]
    frames = [
        (
            f'{{"stream": "{rng.choice(stream_templates).format(suffix)}", "data": {text}}}',
            event_time,
        )
        for build_json, suffix in ((trade_json, "@trade"), (quote_json, "@bookTicker"))
        for text, event_time in _generate_payloads(rng, build_json)
    ]
    valid_payload = json.loads(trade_json())
    envelopes = [
        {"result": None},
        {"stream": "a@trade"},
        {"stream": "a@trade", "data": trade_json()},
    ]
    envelopes += [
        {"stream": name, "data": valid_payload}
        for name in (None, 7, ["a@trade"], "a@bookTicker@trade")
    ]
    frames += [(json.dumps(envelope), START) for envelope in envelopes] + [
        ("pong", START)
    ]
    return [
        {
            "frame_id": frame_id,
            "received_timestamp": START + event_time % HOUR,
            "frame_text": text,
        }
        for frame_id, (text, event_time) in enumerate(frames)
    ]


def _generate_log_records(rng: random.Random) -> list[dict]:
    payloads = _generate_payloads(rng, trade_json)[:300]
    payloads += [
        (value, START)
        for value in (
            None,
            b"",
            b"\xff{}",
            b'{"s": "\xe2\x82 \xef\xbf\xbd\xed\xa0\x80"}',
        )
    ]
    topics = ["market.trades"] * 6 + [
        "market.book_ticker",
        "market.status",
        "MARKET.TRADES",
    ]
    return [
        make_log_record(
            value,
            offset,
            topic=rng.choice(topics),
            kafka_partition=rng.randrange(2),
            log_timestamp=START + event_time % HOUR,
        )
        for offset, (value, event_time) in enumerate(payloads)
    ]


def _generate_offset_commits(rng: random.Random) -> list[dict]:
    return [
        {
            "commit_id": commit_id,
            "topic": rng.choice(["market.trades", "market.status", "elsewhere"]),
            "kafka_partition": rng.randrange(3),
            "committed_offset": rng.randrange(0, 350, 50),
            "commit_timestamp": START + rng.choice([-1, 0, 1000, MINUTE, HOUR]),
        }
        for commit_id in range(60)
    ]


def _generate_kline_pages(rng: random.Random) -> list[dict]:
    def make_kline() -> list:
        open_time = START + rng.randrange(70) * MINUTE + rng.choice([0] * 9 + [1])
        fields = [
            open_time,
            *[str(_random_price(rng))] * 5,
            open_time + 59_999,
            "1",
            rng.randrange(3),
        ]
        fields += [2.5, "3", "0", "surplus"]
        fields[rng.randrange(13)] = rng.choice(
            [None, "n/a", 1.5, "7", 7.0, True, [1], "1e999"]
        )
        return fields[: rng.choice([13, 12, 12, 12, 9, 6, 0])]

    bodies = [json.dumps([make_kline() for _ in range(25)]) for _ in range(12)]
    bodies += [
        None,
        "",
        "[]",
        "{}",
        "[1]",
        bodies[0][:-1],
        bodies[0][:-1] + ", null]",
        "<html>",
    ]
    future_klines = [[1_774_051_200_000 + step * MINUTE, "1"] for step in range(-1, 3)]
    return [
        {
            "page_id": page_id,
            "symbol": rng.choice(["zarkousdt", "ZARKOUSDT", "007"]),
            "kline_interval": "1h" if page_id % 7 == 3 else "1m",
            "fetched_timestamp": START + rng.choice([30, 90, 90]) * MINUTE,
            "http_status": {1: None, 2: 429, 4: 299}.get(page_id, 200),
            "body": body,
        }
        for page_id, body in enumerate([*bodies, json.dumps(future_klines)])
    ]


def _generate_fx_responses() -> list[dict]:
    items = [{"data": "6/1/2026", "valor": 5.5}, {"data": "02/01/2026", "valor": "5.0"}]
    items += [
        {"data": "05/01/2026", "valor": " 5.125 "},
        {"data": "02/01/2026", "valor": "5.25"},
    ]
    items += [{"valor": "9"}, {"data": "", "valor": "x"}, {"data": "x", "valor": 0}, {}]
    invalid_items = [
        None,
        7,
        {"data": "31/02/2026", "valor": "5"},
        {"data": "1/1/26", "valor": "5"},
    ]
    invalid_items += [
        {"data": "1/1/2026", "valor": value} for value in ("5,1", "nan", True)
    ]
    bodies = [
        None,
        "",
        "[]",
        "[{}]",
        '{"data": "1/1/2026", "valor": "5"}',
        json.dumps(items)[:-1],
    ]
    bodies += [json.dumps([*items, invalid_item]) for invalid_item in invalid_items]
    valid_body = json.dumps(items)
    failed_responses = [
        make_fx_response(valid_body, 90, http_status=None),
        make_fx_response(valid_body, 91, http_status=503),
    ]
    edge_case_responses = [
        make_fx_response(body, fetch_id) for fetch_id, body in enumerate(bodies)
    ]
    return [make_fx_response(valid_body, 99), *failed_responses, *edge_case_responses]


def _generate_job_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "job_name": rng.choice(["silver", "gold", "Gold"]),
            "scheduled_timestamp": START + rng.randrange(8) * 7 * HOUR,
            "attempt": 1,
            "start_timestamp": START,
            "end_timestamp": rng.choice([None, START + 1234]),
            "outcome": rng.choice(["success", "failed", "Success"]),
            "rows_read": rng.choice([None, 5]),
        }
        for run_id in range(40)
    ]


def tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "feed_frames": _generate_feed_frames(rng),
        "log_records": _generate_log_records(rng),
        "offset_commits": _generate_offset_commits(rng),
        "bronze_trades": _generate_bronze_rows(rng, trade_json),
        "bronze_book_ticker": _generate_bronze_rows(rng, quote_json),
        "silver_trades": _generate_silver_trades(rng),
        "silver_book_ticker": _generate_silver_quotes(rng),
        "kline_pages": _generate_kline_pages(rng),
        "fx_responses": _generate_fx_responses(),
        "job_runs": _generate_job_runs(rng),
    }

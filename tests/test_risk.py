"""Compare EWMA volatility, blockwise correlation and correlation groups with reference results."""

import math
import random
from itertools import pairwise

import pytest

from tests import odd_rows
from tests.support import NOON, assert_same_rows, create_df, trade, values
from ticklake import schemas
from ticklake.functions.epoch import MINUTE
from ticklake.operators import correlation, risk
from ticklake.schemas import DOUBLE, STRING, struct


@pytest.mark.parametrize("decay", [0.01, 0.94, 0.9999])
def test_ewma_matches_recurrence_across_blocks(spark, decay):
    rng = random.Random(0)
    minutes = [*range(300), *sorted(rng.sample(range(300, 90_000), 200))]
    prices = [10.0] * 5 + [rng.uniform(5, 20) for _ in minutes[5:]]
    rows = [
        trade(minute, NOON + minute * MINUTE, price)
        for minute, price in zip(minutes, prices, strict=True)
    ]

    variances = []
    for previous_price, price in pairwise(prices):
        squared_return = math.log(price / previous_price) ** 2
        variances.append(
            decay * variances[-1] + (1 - decay) * squared_return
            if variances
            else squared_return
        )

    volatility_df = risk.ewma_volatility(
        create_df(spark, schemas.SILVER_TRADES, rows), decay
    )
    actual = [
        volatility for _, volatility in values(volatility_df, "trade_dt", "volatility")
    ]
    assert actual == pytest.approx(
        [math.sqrt(variance) for variance in variances], rel=1e-10
    )


def test_block_size_does_not_change_correlations(spark):
    trades = create_df(spark, schemas.SILVER_TRADES, odd_rows.tables()["silver_trades"])
    hourly_closes = correlation.compute_hourly_closes(trades)
    baseline_df = correlation.symbol_correlation(hourly_closes)
    assert_same_rows(
        correlation.symbol_correlation(hourly_closes, block_symbols=2, block_hours=7),
        baseline_df,
    )
    assert set(
        values(baseline_df.filter("'flat' IN (symbol_a, symbol_b)"), "correlation")
    ) == {None}


def test_long_chain_of_correlated_symbols_forms_one_group(spark):
    chain = [f"s{i:02}" for i in range(40)]
    pairs = [(a, b, 0.1 + i / 100) for i, (a, b) in enumerate(pairwise(chain))]
    pairs += [
        ("x", "y", 0.5),
        ("x", "z", 0.5),
        ("y", "z", 0.5),
        ("alone", "x", -0.9),
        ("alone", "y", None),
    ]
    schema = struct(symbol_a=STRING, symbol_b=STRING, correlation=DOUBLE)
    matrix = create_df(
        spark, schema, [dict(zip(schema.names, pair, strict=True)) for pair in pairs]
    )
    symbols = create_df(
        spark,
        struct(symbol=STRING),
        [{"symbol": symbol} for symbol in [*chain, *"xyz", "alone"]],
    )

    groups = {
        row.symbol: tuple(row)[1:]
        for row in correlation.correlation_groups(symbols, matrix).collect()
    }
    assert {groups[symbol][1:] for symbol in chain} == {("s00", 40)}
    assert [groups[symbol] for symbol in "xyz"] == [
        ("y", "x", 3),
        ("x", "x", 3),
        ("x", "x", 3),
    ]
    assert groups["alone"] == (None, "alone", 1)

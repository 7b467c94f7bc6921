"""Validate queries that have no SQL equivalent against exact values or held-out data."""

import random
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tests import odd_rows
from tests.support import (
    NOON,
    assert_same_rows,
    data_dir,
    create_df,
    make_quote,
    run_sql,
    trade,
    values,
    write_snapshot,
)
from ticklake import schemas
from ticklake.functions.epoch import HOUR
from ticklake.models.anomalies import score_hours
from ticklake.models.evaluation import TEST_DAYS, get_test_start
from ticklake.models.range_forecast import forecast_ranges
from ticklake.models.regimes import FEATURES, find_regimes
from ticklake.models.spread_regression import fit_spreads
from ticklake.models.trade_side import infer_sides
from ticklake.plans import gold, learned, microstructure, operations, sql
from ticklake.sources.snapshot import Snapshot


@pytest.fixture(scope="module", params=["market", "odd"])
def folder(request, tmp_path_factory):
    if request.param == "market":
        return data_dir("sf0.01")
    return write_snapshot(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="module")
def market(spark):
    return Snapshot(spark, data_dir("sf0.01")).silver()


def groups_with_overall(query, snapshot_dir, group_keys):
    pdf = run_sql(query, snapshot_dir).to_pandas()
    return dict(
        list(
            pd.concat([pdf, pdf.assign(**{group_keys[-1]: "ALL"})]).groupby(group_keys)[
                "value"
            ]
        )
    )


def assert_quantiles(estimates_df, groups, probabilities):
    rows = estimates_df.collect()
    assert len(rows) == len(groups)
    for first_key, second_key, count, *quantiles in rows:
        group_values = groups[first_key, second_key].to_numpy()
        assert count == len(group_values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(probabilities, quantiles, strict=True):
            is_equal = np.isclose(group_values, quantile, rtol=1e-14, atol=0)
            assert is_equal.any()
            assert ((group_values < quantile) & ~is_equal).sum() <= (
                probability + 0.005
            ) * count + 1
            assert ((group_values < quantile) | is_equal).sum() >= (
                probability - 0.005
            ) * count - 1


def test_latency_quantiles_are_within_rank_error(spark, folder):
    query = f"SELECT *, latency AS value FROM ({sql('latencies')}) WHERE latency IS NOT NULL"
    groups = groups_with_overall(query, folder, ["source_table", "symbol"])
    assert_quantiles(
        operations.latency_quantiles_approx(spark, folder), groups, [0.5, 0.95, 0.99]
    )


def test_spread_quantiles_are_within_rank_error(spark, folder):
    query = """SELECT *, 20000 * spread / (best_bid_price + best_ask_price) AS value
                   FROM silver_book_ticker
                   WHERE best_bid_price > 0 AND best_ask_price >= best_bid_price"""
    groups = groups_with_overall(query, folder, ["symbol", "partition_date"])
    assert_quantiles(
        microstructure.spread_quantiles_approx(spark, folder), groups, [0.5, 0.9, 0.99]
    )


def test_approx_distinct_payload_counts_are_within_five_percent(spark, folder):
    query = f"SELECT *, raw_json AS value FROM ({sql('latencies')})"
    groups = groups_with_overall(query, folder, ["source_table", "partition_date"])
    rows = operations.distinct_payloads_approx(spark, folder).collect()
    assert len(rows) == len(groups)
    for table, date, count, estimate in rows:
        assert count == len(groups[table, date]) >= estimate >= 1
        assert estimate == pytest.approx(groups[table, date].nunique(), rel=0.05, abs=2)


def test_symbol_surrogate_keys_are_unique_and_deterministic(spark, folder):
    dim_symbol_df = gold.dim_symbol(spark, folder)
    assert_same_rows(
        dim_symbol_df.drop("symbol_key"), run_sql(sql("symbol_activity"), folder)
    )
    assert len(set(values(dim_symbol_df, "symbol_key"))) == dim_symbol_df.count()
    assert_same_rows(gold.dim_symbol(spark, folder), dim_symbol_df)


HOURLY_SQL = """SELECT symbol, date_trunc('hour', epoch_ms(trade_timestamp)) AS hour_start,
               ln(max(price) / min(price)) AS log_range, ln(sum(price * quantity)) AS log_notional,
               ln(count(*)) AS log_trades
           FROM silver_trades GROUP BY ALL"""


def test_forecast_covers_every_held_out_hour_with_history(spark, folder):
    query = f"""SELECT symbol, hour_start, log_range AS actual_range,
                        lag(log_range) OVER (PARTITION BY symbol ORDER BY hour_start) AS naive_range
                    FROM ({HOURLY_SQL})
                    QUALIFY naive_range >= 0 AND hour_start >= max(hour_start::DATE) OVER () - 4"""
    forecasts_df = learned.volatility_forecast(spark, folder).where(
        "forecast_range BETWEEN 0 AND 9"
    )
    assert_same_rows(forecasts_df.drop("forecast_range"), run_sql(query, folder))


def test_every_hour_is_assigned_a_regime(spark, folder):
    regimes_df = learned.market_regimes(spark, folder).where("regime BETWEEN 0 AND 3")
    assert_same_rows(regimes_df.drop("regime"), run_sql(HOURLY_SQL, folder))


def test_every_held_out_trade_has_probability_and_rule_prediction(spark, folder):
    query = f"""SELECT symbol, trade_id, is_buyer_maker,
                        (price < (best_bid_price + best_ask_price) / 2) IS TRUE AS rule_guess
                    FROM ({sql("quoted_trades")})
                    QUALIFY trade_date::DATE >= max(trade_date::DATE) OVER () - 4"""
    predictions_df = learned.trade_side_model(spark, folder).where(
        "maker_probability BETWEEN 0 AND 1"
    )
    assert_same_rows(
        predictions_df.drop("maker_probability", "model_guess"), run_sql(query, folder)
    )


def test_anomaly_scores_cover_all_messages_and_hours_without_gaps(spark, folder):
    query = """SELECT symbol, count(*) AS messages,
                       max(time) // 3600000 - min(time) // 3600000 + 1 AS hours
                   FROM (SELECT symbol, trade_timestamp AS time FROM silver_trades
                         UNION ALL SELECT symbol, quote_timestamp FROM silver_book_ticker)
                   GROUP BY symbol"""
    scored_df = learned.feed_anomaly_scores(spark, folder).where(
        "anomaly_score BETWEEN 0 AND 1000"
    )
    agg_exprs = [
        F.sum("message_count").alias("messages"),
        F.sum("hour_count").alias("hours"),
    ]
    assert_same_rows(
        scored_df.groupBy("symbol").agg(*agg_exprs), run_sql(query, folder)
    )


def test_range_forecast_meets_baselines_without_lookahead_bias(market):
    trades_df, _ = market
    evaluation = forecast_ranges(trades_df)
    assert evaluation.scores["model_rmse"] < evaluation.scores["naive_rmse"]
    assert (
        evaluation.scores["model_rmse"] < 1.05 * evaluation.scores["training_mean_rmse"]
    )
    forecasts = values(evaluation.predictions, "forecast_range")
    assert 0 <= forecasts[0] < forecasts[-1]

    hours = values(evaluation.predictions, "unix_millis(hour_start)")
    cutoff = hours[len(hours) // 2]
    perturbed_df = trades_df.withColumn(
        "price", expr(f"if(trade_timestamp < {cutoff}, price, 1 + trade_id % 7)")
    )
    before_df, after_df = (
        result.predictions.where(f"unix_millis(hour_start) <= {cutoff}").drop(
            "actual_range"
        )
        for result in (evaluation, forecast_ranges(perturbed_df))
    )
    assert_same_rows(after_df, before_df)


def test_range_forecast_is_robust_to_outlier_symbol(spark):
    rng = random.Random(0)
    rows = []
    for symbol, hour in product(range(60), range(0, 480, 6)):
        high = (5000 if symbol == 0 else 1) * rng.uniform(1, 1.01)
        for price in (1.0, high):
            rows.append(trade(len(rows), NOON + hour * HOUR, price, symbol=str(symbol)))
    scores = forecast_ranges(create_df(spark, schemas.SILVER_TRADES, rows)).scores
    assert scores["model_rmse"] < scores["naive_rmse"]


def test_side_model_is_comparable_to_rule_baseline_without_label_leakage(market):
    trades_df, quotes_df = market
    evaluation = infer_sides(trades_df, quotes_df)
    assert (
        evaluation.scores["model_accuracy"] > evaluation.scores["rule_accuracy"] - 0.02
    )

    is_test = col("trade_timestamp") >= get_test_start(
        trades_df, "trade_timestamp", TEST_DAYS
    )
    flipped_evaluation = infer_sides(
        trades_df.withColumn("is_buyer_maker", col("is_buyer_maker") != is_test),
        quotes_df,
    )
    assert_same_rows(
        flipped_evaluation.predictions.drop("is_buyer_maker"),
        evaluation.predictions.drop("is_buyer_maker"),
    )


def test_side_model_corrects_rule_errors_despite_trade_burst(spark):
    rows = [
        trade(i, NOON + i * HOUR // 5, 9.0 + i % 2 * 2, is_buyer_maker=i % 2 == 1)
        for i in range(1200)
    ]
    burst_rows = [
        trade(5000 + i, NOON + 99 * HOUR + 1, 9 - i / 1e4, is_buyer_maker=True)
        for i in range(1, 3000)
    ]
    trades_df = create_df(spark, schemas.SILVER_TRADES, rows + burst_rows)
    quotes_df = create_df(spark, schemas.SILVER_QUOTES, [make_quote(1, NOON)])
    assert infer_sides(trades_df, quotes_df).scores == {
        "model_accuracy": 1.0,
        "rule_accuracy": 0.0,
    }


def test_regimes_are_converged_ordered_and_have_lower_inertia_than_quartiles(market):
    hourly_pdf = find_regimes(market[0]).toPandas()
    points = hourly_pdf[list(FEATURES)]
    points = (points - points.mean()) / points.std()

    def compute_inertia(labels):
        return ((points - points.groupby(labels).transform("mean")) ** 2).sum().sum()

    centroids = points.groupby(hourly_pdf.regime).mean()
    nearest_centroid = (
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.log_range.is_monotonic_increasing
    )
    assert (nearest_centroid == hourly_pdf.regime).mean() > 0.95
    assert compute_inertia(hourly_pdf.regime) < compute_inertia(
        pd.qcut(hourly_pdf.log_notional, 4, labels=False)
    )


@pytest.mark.parametrize(
    ("prices", "regimes"), [([5.0, 5.0], [0, 0]), ([5.0, 5.0, 9.0], [0, 0, 1])]
)
def test_hours_with_identical_features_share_a_regime(spark, prices, regimes):
    rows = [
        trade(2 * hour + trade_index, NOON + hour * HOUR, price if trade_index else 5.0)
        for hour, price in enumerate(prices)
        for trade_index in (0, 1)
    ]
    regimes_df = find_regimes(create_df(spark, schemas.SILVER_TRADES, rows))
    assert [
        regime for _, regime in values(regimes_df, "hour_start", "regime")
    ] == regimes


def test_spread_regression_recovers_known_coefficients(spark):
    rng = random.Random(0)
    trades, quotes = [], []
    for hour in range(20):
        high = rng.uniform(1, 3)
        start = NOON + hour * HOUR
        quantity = rng.uniform(1, 9)
        half_spread = (7 + 2 * np.log(quantity * (1 + high)) + 30 * np.log(high)) / 2
        trades += [
            trade(2 * hour, start, 1.0, quantity),
            trade(2 * hour + 1, start, high, quantity),
        ]
        quotes.append(
            make_quote(hour, start, 10_000 - half_spread, 10_000 + half_spread)
        )
    regression_df = fit_spreads(
        create_df(spark, schemas.SILVER_TRADES, trades),
        create_df(spark, schemas.SILVER_QUOTES, quotes),
    )
    assert tuple(regression_df.first())[1:] == pytest.approx((20, 7, 2, 30, 1))


def test_flags_exactly_the_injected_anomalies(spark):
    rng = random.Random(0)
    injected = {10: "lull", 20: "burst", 30: "wide_spread", 40: "price_move"}
    trades, quotes = [], []
    for hour in range(100):
        count = {"lull": 0, "burst": 400}.get(injected.get(hour), rng.randrange(15, 25))
        price_move = 20 if injected.get(hour) == "price_move" else rng.uniform(0.2, 0.4)
        spread = 5 if injected.get(hour) == "wide_spread" else rng.uniform(0.1, 0.2)
        for step in range(count):
            trades.append(
                trade(
                    len(trades), NOON + hour * HOUR + step, 100 + step % 2 * price_move
                )
            )
            quotes.append(
                make_quote(len(quotes), NOON + hour * HOUR + step, 100.0, 100 + spread)
            )
    scored_df = score_hours(
        create_df(spark, schemas.SILVER_TRADES, trades),
        create_df(spark, schemas.SILVER_QUOTES, quotes),
    )
    flagged = values(
        scored_df.where("is_anomaly"),
        f"(unix_millis(hour_start) - {NOON}) div {HOUR}",
        "cause",
    )
    assert dict(flagged) == injected


def test_outlier_timestamp_adds_two_rows_without_changing_other_scores(spark, market):
    trades_df, quotes_df = market
    outlier_df = create_df(
        spark,
        schemas.SILVER_TRADES,
        [trade(-1, 1_000, symbol=trades_df.first().symbol)],
    )
    before_df = score_hours(trades_df, quotes_df)
    after_df = score_hours(trades_df.union(outlier_df), quotes_df)
    assert after_df.count() == before_df.count() + 2
    assert_same_rows(after_df.where("year(hour_start) > 1970"), before_df)


def test_side_model_trains_on_second_trade_with_same_timestamp(spark):
    def predict_maker_probability(second_label):
        tied_trades = [trade(1, NOON), trade(2, NOON, is_buyer_maker=second_label)]
        trades_df = create_df(
            spark, schemas.SILVER_TRADES, [*tied_trades, trade(3, NOON + 999 * HOUR)]
        )
        quotes_df = create_df(spark, schemas.SILVER_QUOTES, [])
        return infer_sides(trades_df, quotes_df).predictions.first().maker_probability

    assert predict_maker_probability(True) > predict_maker_probability(False)


def test_range_forecast_uses_same_method_regardless_of_training_size(spark, caplog):
    def evaluate_forecast(training_hours):
        rows = [
            trade(
                2 * hour + trade_index,
                NOON + hour * HOUR,
                1 + trade_index * (0.05 if hour % 2 else 0.01),
            )
            for hour in range(11 - training_hours, 14)
            for trade_index in (0, 1)
        ]
        return forecast_ranges(
            create_df(spark, schemas.SILVER_TRADES, rows), test_days=1
        ).scores

    # Only the regression can learn that hourly price ranges alternate between wide and narrow.
    rmse_30h, rmse_99h, rmse_101h = (
        evaluate_forecast(hours)["model_rmse"] for hours in (30, 99, 101)
    )
    assert rmse_30h < 0.01 and rmse_99h == pytest.approx(rmse_101h, rel=0.05)
    assert "No hour to fit" not in caplog.text
    assert (
        evaluate_forecast(1)["model_rmse"] > 0
        and evaluate_forecast(0)["model_rmse"] > 0
    )
    assert caplog.text.count("No hour to fit") == 1

"""Infer the aggressor side of trades whose payloads omit it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, when

from ticklake.functions import book
from ticklake.models.evaluation import TEST_DAYS, Evaluation, evaluate, get_test_start
from ticklake.operators import series
from ticklake.operators.matching import with_standing_quote
from ticklake.session import checkpoint

# Low-cardinality features, ordered from the coarsest grouping level to the finest.
FEATURES = ("rule_guess", "placement", "staleness", "tick")

# Smoothing strength: a group needs about this many trades to outweigh its parent's estimate.
_PRIOR_TRADES = 50


def infer_sides(
    trades: DataFrame, quotes: DataFrame, test_days: int = TEST_DAYS
) -> Evaluation:
    """Train on all but the last ``test_days`` and predict ``is_buyer_maker`` for those days.

    The estimate is the positive rate among trades with the same feature values, shrunk
    hierarchically towards coarser groups and finally the mid-price rule (Lee and Ready, 1991).
    Training is therefore one counting pass, and the model has at most a few hundred rows. Trades
    in the same millisecond are usually fills of one order, so they share the weight of one trade.
    """
    features = checkpoint(
        _build_features(
            trades, quotes, get_test_start(trades, "trade_timestamp", test_days)
        )
    )
    counts = checkpoint(_weighted_counts(features.filter("NOT is_test")))

    scored = features.filter("is_test").withColumn(
        "maker_probability", expr("if(rule_guess, 0.75D, 0.25D)")
    )
    smoothed_probability = expr(
        f"(coalesce(makers, 0) + {_PRIOR_TRADES} * maker_probability) "
        f"/ (coalesce(seen, 0) + {_PRIOR_TRADES})"
    )
    for depth in range(1, len(FEATURES) + 1):
        join_keys = list(FEATURES[:depth])
        level_counts = counts.groupBy(*join_keys).agg(
            F.sum("seen").alias("seen"), F.sum("makers").alias("makers")
        )
        scored = scored.join(broadcast(level_counts), join_keys, "left")
        scored = scored.withColumn("maker_probability", smoothed_probability).drop(
            "seen", "makers"
        )

    predictions = scored.selectExpr(
        "symbol",
        "trade_id",
        "is_buyer_maker",
        "rule_guess",
        "maker_probability",
        "maker_probability >= 0.5 AS model_guess",
    )
    return evaluate(
        "trade_side",
        predictions,
        model_accuracy="avg(double(model_guess = is_buyer_maker))",
        rule_accuracy="avg(double(rule_guess = is_buyer_maker))",
    )


def _weighted_counts(training: DataFrame) -> DataFrame:
    """Compute weighted counts of trades and positive labels per feature combination.

    Trades with the same symbol and timestamp are pre-aggregated to keep window partitions small.
    """
    burst_keys = ["symbol", "trade_timestamp"]
    return (
        training.groupBy(*burst_keys, *FEATURES)
        .agg(count("*").alias("seen"), count_if("is_buyer_maker").alias("makers"))
        .withColumn("fills", F.sum("seen").over(Window.partitionBy(*burst_keys)))
        .groupBy(*FEATURES)
        .agg(expr("sum(seen / fills) AS seen"), expr("sum(makers / fills) AS makers"))
    )


def _build_features(trades: DataFrame, quotes: DataFrame, test_start: int) -> DataFrame:
    columns = ["symbol", "trade_id", "trade_timestamp", "is_buyer_maker"]
    trade_prices = trades.select(*columns, "price")
    with_quotes = with_standing_quote(
        trade_prices, quotes, last_price=series.previous_value("price")
    )
    placement = expr(
        "tinyint(sign(price - best_bid_price) + sign(price - best_ask_price))"
    )
    return with_quotes.select(
        *columns,
        (col("trade_timestamp") >= test_start).alias("is_test"),
        (col("price") < book.mid_price()).eqNullSafe(True).alias("rule_guess"),
        # -2 below the bid, -1 at it, 0 inside, 1 at the ask, 2 above it, 3 without a usable quote.
        when(book.is_tradable(), placement).otherwise(3).alias("placement"),
        expr("tinyint(coalesce(floor(log10(1 + quote_age_ms)), -1)) AS staleness"),
        expr("tinyint(coalesce(sign(price - last_price), 0)) AS tick"),
    )

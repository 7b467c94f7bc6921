"""Parse the official daily USD/BRL rates and convert prices to BRL.

Markets trade every day but the rate is set on business days only, so conversion is an as-of join.
A rate series has at most one row per calendar day, regardless of tick volume. It is therefore small
enough to fit in one task and to be broadcast, which avoids shuffling the ticks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    regexp_replace,
    regexp_substr,
    sort_array,
    struct,
    to_json,
    when,
)

from ticklake.functions import epoch
from ticklake.functions.json_text import FALSY_JSON_VALUES, parse_json
from ticklake.functions.text import finite_number
from ticklake.operators import series
from ticklake.operators.rows import evaluate_once

# Fallback rate in BRL per USD, used when no official rate is available.
DEFAULT_RATE = 5.50

# Items are {"data": "day/month/year", "valor": rate}; zero-padding is optional.
_ITEMS_SCHEMA = "array<struct<data: variant, valor: variant>>"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def decode_responses(
    responses: DataFrame, default_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Parse each response into rows of ``fetch_id, exchange_date, usd_brl, is_fallback``.

    Blank items are skipped, and the last item for each date is kept. Validation is all-or-nothing:
    a response that failed, has no non-blank items or contains an unparseable item yields a single
    fallback row with the default rate on its fetch date.
    """
    is_parsed = when(col("is_filled"), isnotnull("date") & isnotnull("rate"))
    is_valid = bool_and(is_parsed).over(Window.partitionBy("fetch_id")).eqNullSafe(True)
    is_fallback = col("is_fallback")
    date = when(is_fallback, epoch.utc_date("fetched_timestamp")).otherwise(col("date"))
    rate = when(is_fallback, default_rate).otherwise(max_by("rate", "position"))
    return (
        _explode_items(responses)
        .withColumn("is_fallback", ~is_valid)
        .filter("is_filled OR is_fallback")
        .groupBy("fetch_id", date.alias("exchange_date"), "is_fallback")
        .agg(rate.alias("usd_brl"))
    )


def _explode_items(responses: DataFrame) -> DataFrame:
    """Return one row per item, or one row of nulls if a response is not an array of objects."""
    items = when(
        col("http_status").between(200, 299), parse_json("body", _ITEMS_SCHEMA)
    )
    exploded = evaluate_once(responses, "items", items).selectExpr(
        "fetch_id",
        "fetched_timestamp",
        "posexplode_outer(if(exists(items, it -> it IS NULL), NULL, items)) AS (position, item)",
    )
    has_date, has_rate = (
        ~to_json(field).isin(*FALSY_JSON_VALUES)
        for field in ("item.data", "item.valor")
    )
    raw_date = regexp_substr(
        col("item.data").try_cast("string"), lit(_DAY_FIRST_DATE_PATTERN)
    )
    date = regexp_replace(raw_date, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast(
        "date"
    )
    return exploded.withColumns(
        {
            "is_filled": has_date & has_rate,
            "date": date.cast("string"),
            "rate": finite_number("try_cast(item.valor AS string)"),
        }
    )


def get_latest_series(
    responses: DataFrame, default_rate: float = DEFAULT_RATE
) -> DataFrame:
    """Return the rates from the latest response only, as each one contains the full history."""
    latest_response = responses.orderBy(
        desc("fetched_timestamp"), desc("fetch_id")
    ).limit(1)
    return decode_responses(latest_response, default_rate).select(
        "exchange_date", "usd_brl", "is_fallback"
    )


def is_official(rates: DataFrame) -> bool:
    """Return whether the series contains at least one non-fallback rate."""
    return not rates.filter("NOT is_fallback").isEmpty()


def first_changed_day(old_rates: DataFrame, new_rates: DataFrame) -> int | None:
    """Return the first epoch day on which two official series may convert differently, if any."""
    old, new = (
        {day: rate for day, _, rate in _select_official_rates(df).collect()}
        for df in (old_rates, new_rates)
    )
    changed_day = min(
        (day for day in old | new if old.get(day) != new.get(day)), default=None
    )
    # The first rate is backfilled, so changing it also affects all earlier days.
    return 0 if changed_day == min(old | new) else changed_day


def summarize_fetch_status(responses: DataFrame) -> DataFrame:
    """Return each response's fallback status, rate count, date range and latest rate."""
    date = expr("if(is_fallback, NULL, exchange_date)")
    return (
        decode_responses(responses)
        .groupBy("fetch_id", "is_fallback")
        .agg(
            count(date).alias("rate_count"),
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            max_by("usd_brl", "exchange_date").alias("last_rate"),
        )
    )


def with_same_day_rate(df: DataFrame, rates: DataFrame, day: Column) -> DataFrame:
    """Add the ``usd_brl`` set on exactly ``day`` (days since the epoch), or null."""
    return (
        df.withColumn("_rate_day", day)
        .join(broadcast(_select_official_rates(rates)), "_rate_day", "left")
        .drop("_rate_day", "exchange_date")
    )


def with_rate(
    df: DataFrame,
    rates: DataFrame,
    day: Column,
    *,
    default_rate: float | None = DEFAULT_RATE,
    look_ahead: bool = True,
) -> DataFrame:
    """Add ``usd_brl`` and ``exchange_date`` from the latest rate on or before ``day``.

    Days before the series starts use its first rate, unless ``look_ahead`` is false. Unmatched
    rows get ``default_rate`` and a null ``exchange_date``, which marks them for restatement.
    """
    official_rates = _select_official_rates(rates)
    first_day, last_day = official_rates.selectExpr(
        "min(_rate_day)", "max(_rate_day)"
    ).first()
    clamped_day = least(day, lit(last_day))
    if look_ahead:
        clamped_day = greatest(clamped_day, lit(first_day))
    return (
        df.withColumn("_rate_day", clamped_day)
        .join(broadcast(_forward_fill_daily_rates(official_rates)), "_rate_day", "left")
        .withColumn("usd_brl", coalesce("usd_brl", lit(default_rate)))
        .drop("_rate_day")
    )


def _select_official_rates(rates: DataFrame) -> DataFrame:
    day = epoch.date_to_epoch_day("exchange_date").alias("_rate_day")
    return (
        rates.filter("NOT is_fallback")
        .select(day, "exchange_date", "usd_brl")
        .coalesce(1)
    )


def _forward_fill_daily_rates(official_rates: DataFrame) -> DataFrame:
    """Forward-fill rates to every calendar day between the first and last rate."""
    sorted_rates = official_rates.agg(
        sort_array(collect_list(struct("*"))).alias("rates")
    )
    intervals = sorted_rates.selectExpr(
        "inline(transform(rates, (rate, i) -> struct(rate, get(rates, i + 1)))) AS (rate, next)"
    )
    days = "explode(sequence(rate._rate_day, coalesce(next._rate_day - 1, rate._rate_day)))"
    return intervals.selectExpr(
        f"{days} AS _rate_day", "rate.exchange_date", "rate.usd_brl"
    )


def convert_trades(
    trades: DataFrame,
    rates: DataFrame,
    default_rate: float = DEFAULT_RATE,
    look_ahead: bool = True,
) -> DataFrame:
    """Add ``trade_date``, its as-of rate (see ``with_rate``) and ``price_brl``."""
    day = epoch.period_index("trade_timestamp", epoch.DAY)
    return _with_date_and_brl_price(
        with_rate(trades, rates, day, default_rate=default_rate, look_ahead=look_ahead)
    )


def convert_trades_same_day(trades: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert trades at the same-day rate, leaving weekend and holiday trades unconverted."""
    day = epoch.period_index("trade_timestamp", epoch.DAY)
    return _with_date_and_brl_price(with_same_day_rate(trades, rates, day))


def _with_date_and_brl_price(trades: DataFrame) -> DataFrame:
    return trades.withColumns(
        {
            "trade_date": epoch.utc_date("trade_timestamp"),
            "price_brl": expr("price * usd_brl"),
        }
    )


def restate_trades(
    trades: DataFrame, rates: DataFrame, look_ahead: bool = True
) -> DataFrame:
    """Reconvert and return trades whose conversion is missing or differs from the official one.

    ``old_usd_brl`` and ``old_exchange_date`` hold the previous values. No trades are restated
    if official rates are unavailable.
    """
    old_trades = trades.withColumnsRenamed(
        {name: f"old_{name}" for name in ("usd_brl", "exchange_date", "price_brl")}
    )
    has_same_rate = expr(
        "old_usd_brl <=> usd_brl AND old_exchange_date <=> exchange_date"
    )
    needs_restatement = ~has_same_rate | isnull("old_price_brl")
    converted = convert_trades(old_trades, rates, look_ahead=look_ahead)
    return converted.filter(isnotnull("exchange_date") & needs_restatement).drop(
        "old_price_brl"
    )


def fill_missing_rates(trades: DataFrame) -> DataFrame:
    """Return trades that lack a rate, forward-filling it where possible and backfilling otherwise.

    Rates are filled across all symbols, because the rate does not depend on the symbol.
    """
    order_by = ["trade_timestamp", "symbol", "trade_id"]
    filled = series.scan(
        trades.select(*order_by, "price", "usd_brl"),
        [],
        order_by,
        earlier=series.forward_fill("usd_brl"),
        later=series.backward_fill("usd_brl"),
    )
    return filled.filter(isnull("usd_brl")).selectExpr(
        "symbol",
        "trade_id",
        "trade_timestamp",
        "coalesce(earlier, later) AS filled_rate",
        """CASE WHEN earlier IS NOT NULL THEN 'forward'
                WHEN later IS NOT NULL THEN 'backward' ELSE 'none' END AS fill_kind""",
        "price * coalesce(earlier, later) AS filled_price_brl",
    )

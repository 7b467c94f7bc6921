"""The exchange's historical candles ("klines"), decoded from raw API responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    forall,
    get,
    isnotnull,
    isnull,
    posexplode_outer,
    unix_millis,
    upper,
    when,
)

from ticklake import schemas
from ticklake.functions import epoch
from ticklake.functions.json_text import parse_json
from ticklake.functions.text import finite_number, whole_number
from ticklake.operators import candles
from ticklake.operators.rates import with_rate
from ticklake.operators.rows import evaluate_once, latest_per_key, prevent_broadcast
from ticklake.session import parallelism

# Maximum number of candles that the exchange returns per request.
PAGE_SIZE = 1_000

KEYS = ("open_time", "symbol", "kline_interval")
RECENCY_ORDER = ("fetched_timestamp", "page_id")

_PRICES = ("open", "high", "low", "close")


def week_of(open_time: Column | str) -> Column:
    """Return the ``open_week`` partition value for a kline."""
    return epoch.period_index(open_time, 7 * epoch.DAY).alias("open_week")


def _is_http_success() -> Column:
    return expr("(http_status BETWEEN 200 AND 299) IS TRUE")


def _parse_candle_arrays() -> Column:
    """Parse a page's candles as string arrays; null unless it is a 2xx response of only arrays."""
    body = array(when(_is_http_success(), parse_json("body", "array<array<string>>")))
    return get(
        F.filter(body, lambda page: forall(page, lambda candle: candle.isNotNull())), 0
    )


def _repartition_pages(pages: DataFrame) -> DataFrame:
    """Repartition by page id. Pages are few and large, so file splits would leave most cores idle."""
    return pages.repartition(parallelism(pages.sparkSession), "page_id")


def _classify_problem() -> Column:
    return when(_is_http_success(), "unreadable").otherwise("failed")


def find_unusable_pages(pages: DataFrame) -> DataFrame:
    """Return undecodable pages, with ``problem`` set to ``failed`` or ``unreadable``."""
    classified = evaluate_once(
        _repartition_pages(pages),
        "problem",
        when(_parse_candle_arrays().isNull(), _classify_problem()),
    )
    return classified.filter(isnotnull("problem")).drop("body")


def decode(pages: DataFrame) -> DataFrame:
    """Decode one typed kline per symbol, interval and open time, all fields from the latest page.

    Missing or non-numeric fields become null, and extra fields are ignored.
    """
    return (
        decode_with_problems(pages)
        .filter(isnull("problem"))
        .select(*schemas.KLINES.names)
    )


def decode_with_problems(pages: DataFrame) -> DataFrame:
    """Return the rows of ``decode`` plus ``problem`` rows with a count of ``pages``, in one pass."""
    open_time_field, *value_fields = schemas.KLINE_ITEMS
    parsed = evaluate_once(
        _repartition_pages(pages), "arrays", _parse_candle_arrays()
    ).select(
        upper("symbol").alias("symbol"),
        "kline_interval",
        *RECENCY_ORDER,
        when(isnull("arrays"), _classify_problem()).alias("problem"),
        "arrays",
    )
    parsed = parsed.select("*", posexplode_outer("arrays").alias("position", "items"))
    with_open_time = evaluate_once(
        parsed, open_time_field.name, whole_number("get(items, 0)")
    )
    parsers = {schemas.LONG: whole_number, schemas.DOUBLE: finite_number}
    value_columns = {
        field.name: parsers[field.dataType](f"get(items, {index})")
        for index, field in enumerate(value_fields, start=1)
    }
    return latest_per_key(
        with_open_time.filter("open_time IS NOT NULL OR problem IS NOT NULL")
        .withColumns(value_columns)
        .drop("arrays", "items"),
        [*KEYS, "problem"],
        [*RECENCY_ORDER, "position"],
        pages=count("problem"),
    ).select(*schemas.KLINES.names, "problem", "pages")


def select_range(
    klines: DataFrame,
    symbols: str = "",
    interval: str = "1m",
    start_time: int = 0,
    end_time: int = 0,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return each symbol's first ``limit`` klines within the bounds, as a history request would.

    Bounds are inclusive, and 0 means unbounded. ``symbols`` is comma-separated; empty means all.
    """
    predicate = col("kline_interval") == interval
    if symbols:
        predicate &= col("symbol").isin(
            [name.strip() for name in symbols.upper().split(",")]
        )
    if start_time:
        predicate &= col("open_time") >= start_time
    if end_time:
        predicate &= col("open_time") <= end_time
    row_number = F.row_number().over(Window.partitionBy("symbol").orderBy("open_time"))
    return (
        klines.filter(predicate)
        .withColumn("candle_number", row_number)
        .filter(col("candle_number") <= limit)
    )


def select_closed_minutes(klines: DataFrame) -> DataFrame:
    """Return complete one-minute klines that were fetched after they closed, as USD candles."""
    is_closed = f"""kline_interval = '1m' AND open_time % {epoch.MINUTE} = 0
                   AND open_time BETWEEN {epoch.YEAR_1_MILLIS} AND fetched_timestamp - {epoch.MINUTE}"""
    return (
        klines.filter(is_closed)
        .selectExpr(
            "lower(symbol) AS symbol",
            "timestamp_millis(open_time) AS trade_dt",
            *_PRICES,
            "volume",
            "number_of_trades AS trade_count",
        )
        .dropna()
    )


def find_missing_candles(
    klines: DataFrame,
    lake_candles: DataFrame,
    rates: DataFrame,
    look_ahead: bool = True,
) -> DataFrame:
    """Return USD and BRL candles for minutes with exchange trades but no candle in the lake."""
    traded_minutes = select_closed_minutes(klines).filter("trade_count > 0")
    missing = traded_minutes.join(
        prevent_broadcast(lake_candles), candles.KEYS, "left_anti"
    )
    day = epoch.period_index(unix_millis("trade_dt"), epoch.DAY)
    with_fx_rate = with_rate(missing, rates, day, look_ahead=look_ahead)
    converted = with_fx_rate.withColumns(
        {f"{name}_brl": expr(f"{name} * usd_brl") for name in _PRICES}
    )
    return converted.select(*schemas.CANDLES.names)


def reconcile(
    klines: DataFrame, lake_candles: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare closed klines with lake candles: ``match``, ``mismatch``, ``missing`` or ``quiet``.

    Prices and volume match within ``tolerance``, relative to the lake's value.
    """
    is_match = expr("theirs.trade_count = ours.trade_count")
    for name in (*_PRICES, "volume"):
        is_match &= (
            expr(f"abs(theirs.{name} - ours.{name})")
            <= F.abs(f"ours.{name}") * tolerance
        )
    verdict = (
        when(is_match, "match")
        .when(isnotnull("ours.trade_count"), "mismatch")
        .when(col("theirs.trade_count") == 0, "quiet")
        .otherwise("missing")
    )
    joined = (
        select_closed_minutes(klines)
        .alias("theirs")
        .join(lake_candles.alias("ours"), candles.KEYS, "left")
    )
    return joined.select(
        *candles.KEYS,
        expr("theirs.trade_count AS kline_trades"),
        expr("coalesce(ours.trade_count, 0) AS lake_trades"),
        expr("theirs.volume AS kline_volume"),
        expr("coalesce(ours.volume, 0) AS lake_volume"),
        verdict.alias("verdict"),
    )

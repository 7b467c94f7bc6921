"""Queries for historical exchange candles (klines), gap detection and backfills."""

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs import backfill, gold, refresh
from ticklake.operators import candles, gaps, klines
from ticklake.sources.replay import replay
from ticklake.sources.snapshot import Snapshot

# 21 March 2026, 00:00 UTC.
RANGE_START = 1_774_051_200_000


def kline_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the landed pages into one typed candle table, and return it."""
    lake = Snapshot(spark, data_dir).lake(reading=["kline_pages"])
    backfill.load_klines(lake)
    return lake.klines.read()


def kline_unusable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages to refetch because the request failed or the response cannot be parsed."""
    return klines.find_unusable_pages(Snapshot(spark, data_dir).read("kline_pages"))


def kline_range(
    spark: SparkSession,
    data_dir: str,
    symbols: str = "",
    interval: str = "1m",
    start_time: int = RANGE_START,
    end_time: int = 0,
    limit: int = klines.PAGE_SIZE,
) -> DataFrame:
    """Select klines by symbol, time range and limit, as a backfill request would."""
    decoded = klines.decode(Snapshot(spark, data_dir).read("kline_pages"))
    selected = klines.select_range(
        decoded, symbols, interval, start_time, end_time, limit
    )
    value_columns = ["open", "high", "low", "close", "volume", "number_of_trades"]
    return selected.select("symbol", "open_time", "candle_number", *value_columns)


def kline_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing minutes from klines and return all candles with their source."""
    lake = Snapshot(spark, data_dir).lake(
        reading=["silver_trades", "kline_pages", "fx_responses"]
    )
    gold.publish_candles(lake)
    backfill.backfill_candles(lake)
    return lake.fact_ohlcv_1m.read(extras=True).drop("trade_month")


def backfill_refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two backfill and refresh cycles on one lake and return the full candle table."""
    snapshot = Snapshot(spark, data_dir)
    lake = snapshot.lake(
        reading=["bronze_trades", "fx_responses"], copying=["silver_trades"]
    )
    gold.publish_candles(lake)
    for _ in replay(
        snapshot.read("kline_pages"), lake.kline_pages, 2, by="fetched_timestamp"
    ):
        backfill.backfill_candles(lake)
        refresh.refresh_lake(lake, retries=0)
    return lake.fact_ohlcv_1m.read(extras=True).drop("trade_month")


def kline_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile one-minute candles built from silver trades against the exchange's klines."""
    snapshot = Snapshot(spark, data_dir)
    trade_candles = candles.build_candles(snapshot.read("silver_trades"))
    return klines.reconcile(klines.decode(snapshot.read("kline_pages")), trade_candles)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the kline requests needed to backfill all missing one-minute candles."""
    return gaps.plan_backfill(Snapshot(spark, data_dir).read("silver_trades"))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing trades from gaps in each symbol's trade ID sequence."""
    return gaps.trade_id_gaps(Snapshot(spark, data_dir).read("silver_trades"))

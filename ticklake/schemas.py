"""Explicit table schemas.

Schemas are never inferred, so hour ``07`` stays a string and empty tables keep their column types.

Columns named ``*_timestamp`` are epoch milliseconds. Dates (``yyyy-MM-dd``) and hours (``00`` to
``23``) are strings in UTC. Prices are in USD unless the column name ends in ``_brl``.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# Landing tables, written by the collectors.

FEED_FRAMES = struct(frame_id=LONG, received_timestamp=LONG, frame_text=STRING)

LOG_RECORDS = struct(
    topic=STRING,
    kafka_partition=LONG,
    kafka_offset=LONG,
    log_timestamp=LONG,
    record_key=BINARY,
    record_value=BINARY,
)

OFFSET_COMMITS = struct(
    commit_id=LONG,
    topic=STRING,
    kafka_partition=LONG,
    committed_offset=LONG,
    commit_timestamp=LONG,
)

FX_RESPONSES = struct(
    fetch_id=LONG, fetched_timestamp=LONG, http_status=INT, body=STRING
)

KLINE_PAGES = struct(
    page_id=LONG,
    symbol=STRING,
    kline_interval=STRING,
    fetched_timestamp=LONG,
    http_status=INT,
    body=STRING,
)

JOB_RUNS = struct(
    run_id=LONG,
    job_name=STRING,
    scheduled_timestamp=LONG,
    attempt=LONG,
    start_timestamp=LONG,
    end_timestamp=LONG,
    outcome=STRING,
    rows_read=LONG,
    rows_written=LONG,
    bytes_read=LONG,
    bytes_written=LONG,
    error_text=STRING,
)

# Bronze.

# Ingestion metadata. Deduplication keeps the latest row per key, ordered by these columns.
ARRIVAL = struct(ingestion_timestamp=LONG, kafka_partition=LONG, kafka_offset=LONG)

BRONZE = struct(
    raw_json=STRING,
    symbol=STRING,
    partition_date=STRING,
    partition_hour=STRING,
    kafka_partition=LONG,
    kafka_offset=LONG,
    ingestion_timestamp=LONG,
)

DEAD_LETTERS = struct(
    original_topic=STRING,
    kafka_partition=LONG,
    kafka_offset=LONG,
    original_message=STRING,
    error=STRING,
    failed_timestamp=LONG,
    failed_date=STRING,
)

# Silver.

FX_RATES = struct(exchange_date=STRING, usd_brl=DOUBLE, is_fallback=BOOLEAN)

TYPED_TRADES = struct(
    trade_id=LONG,
    symbol=STRING,
    price=DOUBLE,
    quantity=DOUBLE,
    trade_timestamp=LONG,
    is_buyer_maker=BOOLEAN,
    partition_date=STRING,
    partition_hour=STRING,
)

SILVER_TRADES = struct(
    TYPED_TRADES,
    trade_date=STRING,
    usd_brl=DOUBLE,
    price_brl=DOUBLE,
    exchange_date=STRING,
)

SILVER_QUOTES = struct(
    update_id=LONG,
    symbol=STRING,
    best_bid_price=DOUBLE,
    best_bid_qty=DOUBLE,
    best_ask_price=DOUBLE,
    best_ask_qty=DOUBLE,
    spread=DOUBLE,
    partition_date=STRING,
    partition_hour=STRING,
    quote_timestamp=LONG,
)

QUARANTINE = struct(
    ARRIVAL,
    raw_json=STRING,
    rejection_code=STRING,
    rejection_reason=STRING,
    rejection_timestamp=LONG,
    source_table=STRING,
)

# Fields of a historical candle ("kline"), in the order the exchange returns them.
KLINE_ITEMS = struct(
    open_time=LONG,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
    close_time=LONG,
    quote_asset_volume=DOUBLE,
    number_of_trades=LONG,
    taker_buy_base_asset_volume=DOUBLE,
    taker_buy_quote_asset_volume=DOUBLE,
)

KLINES = struct(
    struct(symbol=STRING, kline_interval=STRING),
    KLINE_ITEMS,
    page_id=LONG,
    fetched_timestamp=LONG,
)

TRADE_VERSIONS = struct(
    symbol=STRING,
    trade_id=LONG,
    version_number=INT,
    price=DOUBLE,
    quantity=DOUBLE,
    trade_timestamp=LONG,
    is_buyer_maker=BOOLEAN,
    valid_from=LONG,
    valid_to=LONG,
)

# Job state for incremental processing.

FILES = struct(file_id=LONG)

TICK_EXTENTS = struct(
    FILES,
    symbol=STRING,
    hour=LONG,
    first_id=LONG,
    last_id=LONG,
    checksum=DecimalType(38, 0),
)

ARRIVED_TRADES = struct(TYPED_TRADES, ARRIVAL)

STALE_CANDLES = struct(symbol=STRING, trade_dt=TIMESTAMP)

STALE_METRICS = struct(symbol=STRING, partition_date=STRING)

# Candle finalization state: the latest batch ID and the maximum landing time across batches, the
# same two values as of the last finalization, and the watermark before which all minutes are final.
CLOSINGS = struct(
    batch_id=LONG,
    taken_until=LONG,
    closing_batch_id=LONG,
    landed_until=LONG,
    closed_until=LONG,
)

# Gold.

_OHLCV = struct(
    symbol=STRING,
    trade_dt=TIMESTAMP,
    open=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
    close=DOUBLE,
    volume=DOUBLE,
)

USD_CANDLES = struct(_OHLCV, trade_count=LONG)

CANDLES = struct(
    _OHLCV,
    open_brl=DOUBLE,
    high_brl=DOUBLE,
    low_brl=DOUBLE,
    close_brl=DOUBLE,
    trade_count=LONG,
)

CANDLE_SERIES = struct(struct(series_position=LONG), CANDLES)

MARKET_METRICS = struct(
    symbol=STRING,
    partition_date=STRING,
    avg_spread=DOUBLE,
    max_spread=DOUBLE,
    min_spread=DOUBLE,
    avg_bid_price=DOUBLE,
    avg_ask_price=DOUBLE,
    ticker_count=LONG,
)

DIM_SYMBOL = struct(
    symbol=STRING,
    symbol_key=LONG,
    trade_count=LONG,
    first_trade_timestamp=LONG,
    last_trade_timestamp=LONG,
    quote_count=LONG,
    first_quote_timestamp=LONG,
    last_quote_timestamp=LONG,
)

DIM_DATE = struct(
    calendar_date=STRING,
    day_of_week=INT,
    has_own_rate=BOOLEAN,
    usd_brl=DOUBLE,
    exchange_date=STRING,
)

# Tables maintained by streaming queries.

PRICE_BOARD = struct(
    symbol=STRING,
    trade_id=LONG,
    trade_timestamp=LONG,
    price=DOUBLE,
    price_brl=DOUBLE,
    update_id=LONG,
    quote_timestamp=LONG,
    best_bid_price=DOUBLE,
    best_ask_price=DOUBLE,
)

SPREAD_WINDOWS = struct(
    symbol=STRING,
    window_start=TIMESTAMP,
    avg_spread=DOUBLE,
    max_spread=DOUBLE,
    min_spread=DOUBLE,
    ticker_count=LONG,
)

SILENCES = struct(symbol=STRING, first_seen=LONG, silent_since=LONG, resumed_at=LONG)

SILENCE_ALERTS = struct(
    symbol=STRING, silent_since=LONG, resumed_at=LONG, silent_ms=LONG
)

_QUOTE_RANGE = struct(quote_count=LONG, lowest_bid=DOUBLE, highest_ask=DOUBLE)
_TRADE_PRICE = struct(symbol=STRING, trade_id=LONG, price=DOUBLE)

MATCH_TICKS = struct(_TRADE_PRICE, _QUOTE_RANGE, tick_timestamp=LONG)

TRADE_MATCHES = struct(_TRADE_PRICE, _QUOTE_RANGE, is_outside=BOOLEAN)

# Operations.

ALERTS = struct(
    alert_type=STRING, subject=STRING, detail=STRING, event_count=LONG, message=STRING
)

RUN_LEDGER = struct(
    JOB_RUNS, rows_rejected=LONG, duration_seconds=DOUBLE, estimated_cost=DOUBLE
)

RUN_ATTEMPTS = struct(
    job_name=STRING,
    run_timestamp=LONG,
    stage=STRING,
    attempt=INT,
    outcome=STRING,
    row_count=LONG,
    flagged_count=LONG,
    alert_count=LONG,
    bytes_read=LONG,
    bytes_written=LONG,
    duration_seconds=DOUBLE,
    estimated_cost=DOUBLE,
    error_text=STRING,
)

CANDLE_CHANGES = struct(
    symbol=STRING, trade_dt=TIMESTAMP, change_kind=STRING, changed_timestamp=LONG
)

RESTATEMENTS = struct(
    symbol=STRING,
    trade_id=LONG,
    old_usd_brl=DOUBLE,
    old_exchange_date=STRING,
    restated_timestamp=LONG,
)

MODEL_SCORES = struct(model=STRING, metric=STRING, value=DOUBLE, scored_timestamp=LONG)

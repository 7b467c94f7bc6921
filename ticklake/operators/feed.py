"""Convert multiplexed feed frames, ``{"stream": ..., "data": {...}}``, to keyed log records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    isnotnull,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    schema_of_variant,
    when,
)

from ticklake.functions import epoch
from ticklake.functions.json_text import JsonObject
from ticklake.operators.rows import evaluate_once, with_json_fields

# Maps each per-symbol stream suffix to its destination topic. The first match takes precedence.
STREAM_TOPICS = {"@trade": "market.trades", "@bookTicker": "market.book_ticker"}

# Fallback record key for payloads without a symbol.
UNKNOWN_KEY = "UNKNOWN"

_ENVELOPE = JsonObject("frame_text", ["stream", "data"])


def build_stream_names(symbols: str) -> list[str]:
    """Return stream names for comma-separated symbols, ignoring case and surrounding whitespace."""
    unique_symbols = dict.fromkeys(
        symbol.strip().lower() for symbol in symbols.split(",")
    )
    return [
        symbol + suffix
        for symbol in unique_symbols
        if symbol
        for suffix in STREAM_TOPICS
    ]


def parse_envelopes(frames: DataFrame) -> DataFrame:
    """Parse each frame's JSON envelope without dropping any frames.

    Adds ``stream_name``, ``payload`` (JSON text; null unless ``data`` is a non-empty object),
    ``payload_symbol`` and ``outcome``, which is the frame's topic or its first rejection reason.
    """
    # Parse as a struct: as text, an object is indistinguishable from a string that contains one.
    data = from_json("frame_text", "data struct<s: variant>")["data"]
    stream_name = when(
        _ENVELOPE.is_string_or_absent("stream"), _ENVELOPE.text("stream")
    )
    payload = when(isnotnull("_data"), nullif(_ENVELOPE.text("data"), lit("{}")))
    parsed = evaluate_once(with_json_fields(frames, _ENVELOPE), "_data", data)
    extracted = parsed.withColumns({"stream_name": stream_name, "payload": payload})

    stream = col("stream_name")
    topic = coalesce(
        *(
            when(stream.contains(suffix), topic_name)
            for suffix, topic_name in STREAM_TOPICS.items()
        )
    )
    outcome = (
        when(_ENVELOPE.is_malformed(), "malformed")
        .when(stream.isNull() | (stream == ""), "no_stream")
        .when(isnull("payload"), "no_data")
        .when(topic.isNull(), "other_stream")
        .when(schema_of_variant("_data.s") != "STRING", "bad_symbol")
        .otherwise(topic)
    )
    return evaluate_once(extracted, "outcome", outcome).select(
        *frames.columns,
        "stream_name",
        "payload",
        col("_data.s").try_cast("string").alias("payload_symbol"),
        "outcome",
    )


def filter_subscribed(parsed_frames: DataFrame, symbols: str) -> DataFrame:
    """Keep frames with a payload that exactly match a stream of ``symbols``, and add ``symbol``."""
    is_subscribed = col("stream_name").isin(list(build_stream_names(symbols)))
    return parsed_frames.filter(is_subscribed & isnotnull("payload")).withColumn(
        "symbol", regexp_replace("stream_name", "@[^@]*$", "")
    )


def to_records(parsed_frames: DataFrame) -> DataFrame:
    """Convert frames that have a topic to log records keyed by symbol.

    Frames from one connection are ordered, so the records use partition 0 of their topic with
    the frame ids as offsets. A broker assigns its own partitions and offsets instead.
    """
    return parsed_frames.filter(col("outcome").isin(*STREAM_TOPICS.values())).select(
        col("outcome").alias("topic"),
        lit(0).cast("long").alias("kafka_partition"),
        col("frame_id").alias("kafka_offset"),
        col("received_timestamp").alias("log_timestamp"),
        coalesce("payload_symbol", lit(UNKNOWN_KEY)).cast("binary").alias("record_key"),
        col("payload").cast("binary").alias("record_value"),
    )


def count_hourly_outcomes(parsed_frames: DataFrame) -> DataFrame:
    """Count frames and bytes per UTC hour and outcome."""
    hour = epoch.period_start("received_timestamp", epoch.HOUR).alias("hour_start")
    return parsed_frames.groupBy(hour, "outcome").agg(
        count("*").alias("frame_count"),
        F.sum(octet_length("frame_text")).alias("byte_count"),
    )

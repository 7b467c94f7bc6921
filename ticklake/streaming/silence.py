"""Alerts for symbols whose quotes have stopped."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag

from ticklake.functions import epoch
from ticklake.operators import gaps
from ticklake.operators.ticks import check_quotes, filter_valid
from ticklake.sources.lake import Lake
from ticklake.streaming import runner


def watch_for_silence(
    lake: Lake,
    limit_ms: int = 30 * epoch.MINUTE,
    from_bronze: bool = False,
    every: str | None = None,
) -> None:
    """Maintain an alert for each gap longer than ``limit_ms`` in a symbol's quotes.

    An alert opens once the latest event time across all symbols passes the limit, and closes when
    the symbol's quotes resume. Only the gaps are stored as state, not the quotes. A late quote,
    however late, shortens, splits or removes its gap, and duplicates have no effect.
    ``from_bronze`` reads quotes on ingestion instead of after they are merged into silver.
    """

    def update_alerts(quotes: DataFrame, batch_id: int) -> None:
        lake.silences.recover()
        new_spans = gaps.find_activity_spans(
            quotes, ["symbol"], "quote_timestamp", limit_ms
        )
        spans = _spans_between_gaps(lake.silences.read()).unionByName(new_spans)
        lake.silences.replace(gaps.silences(spans, ["symbol"], limit_ms))
        lake.silence_alerts.replace(
            _build_silence_alerts(lake.silences.read(), limit_ms)
        )

    if from_bronze:
        stream = filter_valid(check_quotes(lake.bronze_book_ticker.read_stream()))
    else:
        stream = lake.silver_book_ticker.read_stream(allow_rewrites=True)
    quotes = stream.select("symbol", "quote_timestamp")
    runner.run(lake, {"silence": quotes.writeStream.foreachBatch(update_alerts)}, every)


def _spans_between_gaps(silences: DataFrame) -> DataFrame:
    """Return the activity spans between gaps. Each gap exceeds the limit, so a symbol has few."""
    prev_resumed_at = lag("resumed_at").over(
        Window.partitionBy("symbol").orderBy("silent_since")
    )
    return silences.select(
        "symbol",
        coalesce(prev_resumed_at, "first_seen").alias("first_timestamp"),
        col("silent_since").alias("last_timestamp"),
    )


def _build_silence_alerts(silences: DataFrame, limit_ms: int) -> DataFrame:
    max_ts = silences.agg(F.max("silent_since")).scalar()
    with_duration = silences.withColumn(
        "silent_ms", coalesce("resumed_at", max_ts) - col("silent_since")
    )
    return with_duration.filter(col("silent_ms") > limit_ms)

"""Gap detection for trade ids, Kafka offsets and timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from ticklake.functions import epoch
from ticklake.operators import series
from ticklake.operators.klines import PAGE_SIZE
from ticklake.operators.rows import explode_range
from ticklake.session import checkpoint


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Return each range of missing ids between consecutive trades of a symbol."""
    with_previous = series.scan(
        trades.select("symbol", "trade_id", "trade_timestamp"),
        ["symbol"],
        ["trade_id"],
        before_id=series.previous_value("trade_id"),
        before_timestamp=series.previous_value("trade_timestamp"),
    )
    return with_previous.filter("before_id + 1 < trade_id").selectExpr(
        "symbol",
        "before_id + 1 AS first_missing_id",
        "trade_id - 1 AS last_missing_id",
        "try_subtract(trade_id - 1, before_id) AS missing_count",
        "before_timestamp",
        "trade_timestamp AS after_timestamp",
    )


def audit_offsets(bronze: DataFrame) -> DataFrame:
    """Count duplicate and missing offsets per ``source_table`` and Kafka partition.

    Offsets are dense, so they are packed into 64-bit bitmaps before any shuffle. A gap is then
    a run of zeros inside one bitmap, or the distance between two bitmaps.
    """
    keys = ["source_table", "kafka_partition"]
    bitmaps = bronze.groupBy(*keys, expr("kafka_offset & -64 AS base")).agg(
        expr("bit_or(shiftleft(1L, int(kafka_offset & 63))) AS bits"),
        expr("count(*) AS row_count"),
    )
    offset_ranges = bitmaps.selectExpr(
        *keys,
        "row_count",
        "bit_count(bits) AS offset_count",
        "base + (length(bin(bits)) - length(trim(TRAILING '0' FROM bin(bits)))) AS first_offset",
        "base + (length(bin(bits)) - 1) AS last_offset",
        "transform(regexp_extract_all(bin(bits), '(0+)1'), run -> length(run)) AS inner_gaps",
    )
    with_gaps = series.scan(
        checkpoint(offset_ranges),
        keys,
        ["first_offset"],
        before=series.previous_value("last_offset"),
    ).withColumn("outer_gap", expr("coalesce(first_offset - before - 1, 0)"))
    return with_gaps.groupBy(*keys).agg(
        expr("min(first_offset) AS first_offset"),
        expr("max(last_offset) AS last_offset"),
        expr("sum(row_count) AS row_count"),
        expr("sum(row_count - offset_count) AS repeated_rows"),
        expr(
            "max(last_offset) - min(first_offset) - sum(offset_count) + 1 AS missing_offsets"
        ),
        expr("sum(size(inner_gaps)) + count_if(outer_gap > 0) AS gap_count"),
        expr("max(greatest(outer_gap, array_max(inner_gaps))) AS longest_gap"),
    )


def plan_backfill(trades: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Plan history requests covering every minute without trades in a symbol's time range.

    The time range is split into pages of ``page_size`` minutes. Gaps are handled as ranges, so
    missing minutes are counted without generating a row for each.
    """
    minute = epoch.period_index("trade_timestamp", epoch.MINUTE).alias("minute")
    traded_minutes = checkpoint(trades.select("symbol", minute).distinct())
    with_previous = series.scan_periods(
        traded_minutes.withColumn("start", col("minute") * epoch.MINUTE),
        ["symbol"],
        "start",
        origin=series.running_min("minute"),
        before=series.previous_value("minute"),
    )
    gaps = with_previous.filter("before + 1 < minute").selectExpr(
        "symbol",
        "origin",
        "before + 1 - origin AS first",
        "minute - 1 - origin AS last",
    )
    page_gaps = explode_range(
        gaps,
        "page",
        epoch.period_index("first", page_size),
        epoch.period_index("last", page_size),
    ).selectExpr(
        "symbol",
        "page + 1 AS page_number",
        f"origin + greatest(first, page * {page_size}) AS first",
        f"origin + least(last, (page + 1) * {page_size} - 1) AS last",
    )
    return page_gaps.groupBy("symbol", "page_number").agg(
        (F.min("first") * epoch.MINUTE).alias("start_time"),
        (F.max("last") * epoch.MINUTE).alias("end_time"),
        expr("sum(last - first + 1) AS missing_minutes"),
    )


def find_activity_spans(
    ticks: DataFrame, keys: Sequence[str], time_column: str, max_gap_ms: int
) -> DataFrame:
    """Aggregate timestamps into spans that contain no gap longer than ``max_gap_ms``.

    A period of that length cannot contain such a gap, so only its min and max timestamps matter.
    """
    period = epoch.period_index(time_column, max(max_gap_ms, 1)).alias("_period")
    spans = ticks.groupBy(*keys, period).agg(
        F.min(time_column).alias("first_timestamp"),
        F.max(time_column).alias("last_timestamp"),
    )
    return spans.drop("_period")


def silences(spans: DataFrame, keys: Sequence[str], max_gap_ms: int) -> DataFrame:
    """Find gaps longer than ``max_gap_ms`` between possibly overlapping activity spans.

    A gap runs from ``silent_since`` to ``resumed_at``. Each key also gets a row for the end of
    its activity, with ``resumed_at`` null. ``first_seen`` is the start of the key's first span.
    """
    deduplicated = spans.groupBy(*keys, "first_timestamp").agg(
        F.max("last_timestamp").alias("last")
    )
    candidate_gaps = series.scan_periods(
        checkpoint(deduplicated),
        keys,
        "first_timestamp",
        first_seen=series.running_min("first_timestamp"),
        silent_since=series.running_max("last"),
        resumed_at=series.next_value("first_timestamp"),
    )
    gaps = candidate_gaps.filter(
        f"resumed_at IS NULL OR resumed_at - silent_since > {max_gap_ms}"
    )
    return gaps.select(*keys, "first_seen", "silent_since", "resumed_at")


def find_feed_outages(
    trades: DataFrame, quotes: DataFrame, timeout_ms: int = epoch.MINUTE
) -> DataFrame:
    """Find periods longer than ``timeout_ms`` without a trade or quote for any symbol."""
    timestamps = trades.selectExpr("trade_timestamp AS time").union(
        quotes.select("quote_timestamp")
    )
    spans = find_activity_spans(timestamps, [], "time", timeout_ms).withColumn(
        "scope", lit("feed")
    )
    outages = silences(spans, ["scope"], timeout_ms).filter(isnotnull("resumed_at"))
    return outages.selectExpr(
        "silent_since AS start_timestamp",
        "resumed_at AS end_timestamp",
        "resumed_at - silent_since AS silent_ms",
    )

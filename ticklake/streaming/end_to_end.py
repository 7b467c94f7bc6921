"""Run the full pipeline, from raw frames to published fact tables."""

from ticklake.jobs.refresh import Reports, refresh_lake
from ticklake.sources.lake import Lake
from ticklake.streaming.bronze import ingest_bronze
from ticklake.streaming.feed import publish_feed


def feed_to_gold(lake: Lake, symbols: str | None = None, retries: int = 1) -> Reports:
    """Publish the available frames, ingest the log, and refresh silver and gold."""
    publish_feed(lake, symbols=symbols)
    ingest_bronze(lake)
    return refresh_lake(lake, retries=retries)

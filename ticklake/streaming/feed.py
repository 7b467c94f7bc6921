"""Publish the raw feed to the message log."""

from pyspark.sql import DataFrame

from ticklake.operators import feed
from ticklake.sources import kafka
from ticklake.sources.lake import Lake
from ticklake.streaming import runner


def publish_feed(
    lake: Lake,
    frames: DataFrame | None = None,
    symbols: str | None = None,
    kafka_servers: str | None = None,
    every: str | None = None,
) -> None:
    """Convert frames to keyed trade and quote records, with one output per topic.

    ``symbols`` is a comma-separated subscription list; by default every symbol is published.
    Records are written exactly once to the lake's own log, unless ``kafka_servers`` is given.
    """
    parsed = feed.parse_envelopes(
        lake.feed_frames.read_stream() if frames is None else frames
    )
    records = feed.to_records(
        parsed if symbols is None else feed.filter_subscribed(parsed, symbols)
    )
    if kafka_servers is None:
        writer = lake.log_records.stream_writer(records)
    else:
        writer = kafka.stream_writer(records, kafka_servers)
    runner.run(lake, {"feed": writer}, every)

"""Start streaming queries and await their termination."""

from collections.abc import Mapping

from pyspark.sql.streaming import DataStreamWriter

from ticklake.session import (
    SHUFFLE_PARTITIONS,
    batch_file_listing,
    parallelism,
    session_setting,
)
from ticklake.sources.lake import Lake


def run(
    lake: Lake, writers: Mapping[str, DataStreamWriter], every: str | None = None
) -> None:
    """Run named queries from their checkpoints in the lake. If one fails, stop all and raise.

    Without ``every``, the queries process the available data and terminate. With a trigger
    interval such as ``"2 seconds"``, they run until stopped.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    queries = []
    with batch_file_listing(lake.spark):
        try:
            with session_setting(
                lake.spark, SHUFFLE_PARTITIONS, parallelism(lake.spark)
            ):
                for name, writer in writers.items():
                    queries.append(
                        writer.trigger(**trigger).start(
                            checkpointLocation=lake.checkpoint(name)
                        )
                    )
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            for query in queries:
                query.stop()

"""Message log backed by a Kafka-compatible broker, as an alternative to the lake's log table.

Reading and writing require the ``spark-sql-kafka`` package on the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ticklake.operators.feed import STREAM_TOPICS

TOPICS = tuple(STREAM_TOPICS.values())
DEAD_LETTER_TOPIC = "market.dlq"

_BOOTSTRAP_SERVERS_OPTION = "kafka.bootstrap.servers"


def from_messages(messages_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to log records."""
    return messages_df.selectExpr(
        "topic",
        "bigint(partition) AS kafka_partition",
        "offset AS kafka_offset",
        "unix_millis(timestamp) AS log_timestamp",
        "key AS record_key",
        "value AS record_value",
    )


def to_messages(records_df: DataFrame) -> DataFrame:
    """Convert log records to rows for Spark's Kafka sink."""
    return records_df.selectExpr("topic", "record_key AS key", "record_value AS value")


def dead_letter_records(dead_letters_df: DataFrame) -> DataFrame:
    """Serialize dead letters as unkeyed JSON records for consumers of the dead-letter topic."""
    payload_expr = (
        "struct(original_message, error, original_topic, failed_timestamp AS timestamp)"
    )
    return dead_letters_df.selectExpr(
        f"'{DEAD_LETTER_TOPIC}' AS topic",
        "binary(NULL) AS record_key",
        f"binary(to_json({payload_expr}, map('ignoreNullFields', 'false'))) AS record_value",
    )


def read_stream(
    spark: SparkSession, servers: str, topics: Sequence[str] = TOPICS, **options: object
) -> DataFrame:
    """Read the topics as a stream of log records, by default from the earliest offsets."""
    reader = spark.readStream.format("kafka").option(_BOOTSTRAP_SERVERS_OPTION, servers)
    reader_options = {
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    } | options
    return from_messages(reader.options(**reader_options).load())


def stream_writer(records_df: DataFrame, servers: str) -> DataStreamWriter:
    """Return a stream writer for log records. Delivery is at-least-once; silver deduplicates."""
    return (
        to_messages(records_df)
        .writeStream.format("kafka")
        .option(_BOOTSTRAP_SERVERS_OPTION, servers)
    )


def publish(records_df: DataFrame, servers: str) -> None:
    """Publish a batch of log records."""
    to_messages(records_df).write.format("kafka").option(
        _BOOTSTRAP_SERVERS_OPTION, servers
    ).save()

"""Prepare text for transfer from the JVM to Python UDFs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from ticklake.llm.text import null_to_empty

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_text_for_udf(docs: DataFrame) -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD.

    Also sets a small Arrow batch size unless the session already configures one. Both the JVM and
    Python keep several off-heap copies of each batch, and larger batches do not benefit text.
    """
    conf = docs.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, "6m")
    return make_valid_utf8(null_to_empty())

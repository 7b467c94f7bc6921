"""Size-limited samples of labelled texts, the only data the classifiers are trained on."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from ticklake.llm.frames import nested_literal
from ticklake.llm.text import null_to_empty
from ticklake.operators.rows import broadcast_if_small
from ticklake.session import checkpoint


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on a sample's row count and total text size in bytes."""

    max_rows: int
    max_bytes: int


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if a row is in ``fold``, using the CRC-32 of ``doc_id`` as text. Null for a null ID."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def draw_sample(
    docs: DataFrame,
    label: Column,
    limits: SampleLimits,
    labels: DataFrame | None = None,
    balanced: bool = False,
) -> DataFrame:
    """Sample full texts with their ``label``, read from ``labels`` by ID or else from ``docs``.

    Texts are selected by content hash, so the sample is deduplicated and independent of IDs and
    storage layout. Rows with a null label are dropped. With ``balanced``, each label gets an equal
    share if it has enough texts. Selection shuffles only hashes; after that, only the selected
    texts are shuffled.
    """
    text = null_to_empty()
    index_cols = xxhash64(text).alias("fingerprint"), octet_length(text).alias(
        "n_bytes"
    )
    if labels is None:
        index = docs.select(*index_cols, label.alias("label"))
    else:
        doc_labels = labels.select("doc_id", label.alias("label")).distinct()
        index = (
            docs.select("doc_id", *index_cols)
            .distinct()
            .join(doc_labels, "doc_id")
            .drop("doc_id")
        )
    index = checkpoint(index.dropna().distinct())

    selected, remaining_bytes = [], limits.max_bytes
    for row in _select_top_by_hash(index, limits.max_rows, balanced).collect():
        if row.n_bytes <= remaining_bytes:
            selected.append({"fingerprint": row.fingerprint, "label": row.label})
            remaining_bytes -= row.n_bytes
    schema = f"array<{index.select('fingerprint', 'label').schema.simpleString()}>"
    sample_keys = docs.sparkSession.range(1, numPartitions=1).select(
        inline(nested_literal(selected, schema))
    )
    texts = docs.select(index_cols[0], make_valid_utf8(text).alias("text"))
    return (
        texts.join(broadcast(sample_keys), "fingerprint")
        .select("text", "label")
        .distinct()
    )


def _select_top_by_hash(index: DataFrame, max_rows: int, balanced: bool) -> DataFrame:
    """Return up to ``max_rows`` rows by approximate hash rank, ranked per label if ``balanced``."""
    if balanced:
        with_counts = index.join(
            broadcast_if_small(checkpoint(index.groupBy("label").count())), "label"
        )
    else:
        with_counts = index.withColumn("count", lit(index.count()))
    rank = (col("fingerprint") / 2.0**64 + 0.5) * col("count")
    return (
        with_counts.filter(rank <= max_rows)
        .orderBy(rank, "fingerprint", "label")
        .limit(max_rows)
    )

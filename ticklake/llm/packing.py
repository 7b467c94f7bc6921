"""Group sequences into padded batches, using length buckets that minimize padding.

Bucket boundaries are computed by dynamic programming over the length histogram, which has at most
``max_length`` entries regardless of corpus size.
"""

from collections import deque
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, greatest, least, lit, size, xxhash64

from ticklake.llm.frames import with_shuffled_positions
from ticklake.llm.text import null_to_empty, split_words
from ticklake.operators.rows import evaluate_once, explode_range
from ticklake.session import checkpoint


def optimal_boundaries(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return at most ``buckets`` ascending bucket upper bounds that minimize total padding."""
    lengths = sorted(histogram)
    if len(lengths) <= buckets:
        return lengths
    cum_counts = [0, *accumulate(histogram[length] for length in lengths)]
    costs = [
        length * count for length, count in zip([0, *lengths], cum_counts, strict=True)
    ]
    backpointers = [[0] * len(cum_counts)]
    for _ in range(buckets - 1):
        costs, splits = _add_bucket(lengths, cum_counts, costs)
        backpointers.append(splits)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    lengths: Sequence[int], cum_counts: Sequence[int], costs: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum padded size and last split per prefix of ``lengths`` with one more bucket.

    Uses the convex hull trick: the cost of a split is linear in the last bucket's length, so only
    splits on the lower envelope of those lines can be optimal. The optimal split is monotonic, so
    this step runs in linear time.
    """

    def compute_cost(split: int, end: int) -> int:
        return costs[split] + (cum_counts[end] - cum_counts[split]) * lengths[end - 1]

    def is_dominated(left: int, split: int, right: int) -> bool:
        rise = costs[split] - costs[left]
        run = cum_counts[split] - cum_counts[left]
        return (costs[right] - costs[left]) * run <= rise * (
            cum_counts[right] - cum_counts[left]
        )

    min_costs, splits, envelope = [0], [0], deque([0])
    for end in range(1, len(cum_counts)):
        while len(envelope) > 1 and compute_cost(envelope[1], end) < compute_cost(
            envelope[0], end
        ):
            envelope.popleft()
        min_costs.append(compute_cost(envelope[0], end))
        splits.append(envelope[0])
        while len(envelope) > 1 and is_dominated(envelope[-2], envelope[-1], end):
            envelope.pop()
        envelope.append(end)
    return min_costs, splits


def pack_sequences(
    docs: DataFrame,
    n_tokens: Column | None = None,
    max_length: int = 4_096,
    buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Return one row per sequence, assigned to a batch of at most ``batch_tokens`` tokens.

    ``n_tokens`` is the token count per document and defaults to the word count. One end-of-sequence
    token is added, so a null or empty document has length 1. Documents longer than ``max_length``
    are split into multiple sequences without truncation. Duplicate rows are packed separately.

    Each sequence is described by ``doc_id``, ``token_start`` and ``n_tokens``. It is padded to its
    ``bucket``'s ``padded_length`` and placed at row ``batch_row`` of a ``batch`` in that bucket.
    All indices are zero-based. Every batch is full except possibly the last in each bucket. The
    order within a bucket is pseudo-random, even among equal lengths, and does not depend on the
    physical layout of ``docs``.
    """
    if buckets < 1 or not 1 <= max_length <= batch_tokens:
        raise ValueError(
            "There must be a bucket, and a batch must hold the longest sequence."
        )
    n_tokens = size(split_words(null_to_empty())) if n_tokens is None else n_tokens
    sequences = checkpoint(_split_into_sequences(docs, n_tokens, max_length))
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = lit(optimal_boundaries(histogram, buckets) or [max_length]).cast(
        "array<long>"
    )

    bucket = size(F.filter(boundaries, lambda boundary: boundary < col("n_tokens")))
    sort_hash = xxhash64(*sequences.columns)
    numbered = with_shuffled_positions(
        sequences.withColumn("bucket", bucket), "bucket", sort_hash, "position"
    )
    batch_size_sql = f"({batch_tokens} div padded_length)"
    return (
        numbered.withColumn("padded_length", get(boundaries, "bucket"))
        .withColumn("batch", expr(f"position div {batch_size_sql}"))
        .withColumn("batch_row", expr(f"position % {batch_size_sql}"))
        .drop("position")
    )


def _split_into_sequences(
    docs: DataFrame, n_tokens: Column, max_length: int
) -> DataFrame:
    token_counts = docs.select("doc_id", n_tokens.cast("long").alias("n_tokens"))
    doc_lengths = evaluate_once(
        token_counts, "length", greatest("n_tokens", lit(0)) + 1
    )
    chunks = explode_range(
        doc_lengths, "piece", lit(0), expr(f"(length - 1) div {max_length}")
    )
    start = col("piece") * max_length
    return chunks.select(
        "doc_id",
        start.alias("token_start"),
        least(col("length") - start, lit(max_length)).alias("n_tokens"),
    )

import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns
from tests.support import values
from ticklake.llm.packing import optimal_boundaries, pack_sequences
from ticklake.session import SHUFFLE_PARTITIONS, session_setting


def padded_size(histogram, boundaries):
    return sum(
        n * min(bound for bound in boundaries if bound >= length)
        for length, n in histogram.items()
    )


def test_bucket_boundaries_minimize_padding():
    rng = random.Random(1)
    for _ in range(300):
        lengths = sorted(rng.sample(range(1, 30), rng.randint(1, 10)))
        histogram = {length: rng.choice([1, 1, 2, 50]) for length in lengths}
        n_buckets = rng.randint(1, 5)
        candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
        min_size = min(
            padded_size(histogram, [*bounds, lengths[-1]]) for bounds in candidates
        )
        boundaries = optimal_boundaries(histogram, n_buckets)
        assert (
            len(boundaries) <= n_buckets
            and padded_size(histogram, boundaries) == min_size
        )


def test_splits_long_document_without_losing_tokens(spark):
    docs = documents(spark, [(1, "w " * 20), (2, None), (3, "w " * 7)])
    packed_df = pack_sequences(docs, max_length=8, buckets=2, batch_tokens=16)
    assert values(packed_df, "doc_id", "token_start", "n_tokens", "padded_length") == [
        (1, 0, 8, 8),
        (1, 8, 8, 8),
        (1, 16, 5, 8),
        (2, 0, 1, 1),
        (3, 0, 8, 8),
    ]


def test_batches_fill_up_to_token_budget_and_preserve_all_tokens(spark):
    rows = (
        make_edge_case_rows()
        + [(i, "w " * (i % 70)) for i in range(500)]
        + [(7, "hot row")] * 300
    )
    packed_rows = pack_sequences(
        with_conflicting_columns(documents(spark, rows)), None, 64, 4, 500
    ).collect()
    n_words = sum(len((row[1] or "").encode().split()) for row in rows)
    assert sum(row.n_tokens for row in packed_rows) == n_words + len(rows)
    positions_by_length = defaultdict(list)
    for row in packed_rows:
        assert row.n_tokens <= row.padded_length
        positions_by_length[row.padded_length].append((row.batch, row.batch_row))
    assert len(positions_by_length) == 4
    for length, positions in positions_by_length.items():
        assert sorted(positions) == [
            divmod(i, 500 // length) for i in range(len(positions))
        ]


def test_batches_do_not_depend_on_partitioning(spark):
    docs = documents(spark, [(i, "x" * (i % 9)) for i in range(300)])
    expected = values(pack_sequences(docs, F.length("text"), 8, 3, 32))
    with session_setting(spark, SHUFFLE_PARTITIONS, 3):
        assert (
            values(pack_sequences(docs.repartition(5), F.length("text"), 8, 3, 32))
            == expected
        )


def test_empty_table_and_invalid_token_budget(spark):
    assert pack_sequences(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="longest sequence"):
        pack_sequences(documents(spark, []), max_length=10, batch_tokens=9)

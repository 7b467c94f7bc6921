import pytest
from pyspark.sql.functions import length

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from ticklake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from ticklake.llm.queries import sql

DUPLICATE_ROWS = [
    *[
        (1, "a b"),
        (2, "ab"),
        (4, "a\t\vb"),
        (3, " a\nb"),
        (5, "Ab"),
        (6, "a\xa0b"),
        (7, "ba"),
    ],
    *[(None, "z"), (2**63 - 1, "z"), (-(2**63), "y"), (0, "y"), (None, "w "), (8, "w")],
    *((1_000 + i, "hot" + " " * (i % 7)) for i in range(600)),
]


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    result_df = find_exact_duplicates(documents(spark, DUPLICATE_ROWS[:6]))
    assert values(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (4, 3, 4, False),
        (5, 5, 1, True),
        (6, 6, 1, True),
    ]


@pytest.mark.parametrize("salted_digests", [0, 2, 1_000])
def test_groups_match_reference_sql_regardless_of_salting(spark, salted_digests):
    docs = documents(spark, DUPLICATE_ROWS + make_edge_case_rows())
    result_df = find_exact_duplicates(
        with_conflicting_columns(docs), salts=3, salted_digests=salted_digests
    )
    result_df = result_df.drop("n_chars").withColumnRenamed("digest", "text_sha256")
    assert_same_rows(result_df, run_sql(sql("exact_copies"), documents=docs))


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = documents(spark, DUPLICATE_ROWS + make_edge_case_rows())
    result_df = find_exact_duplicates(docs, salted_digests=1, digest=length).drop(
        "digest", "n_chars"
    )
    assert_same_rows(
        result_df, run_sql(sql("exact_copies"), documents=docs).drop(["text_sha256"])
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, DUPLICATE_ROWS[:4] + make_edge_case_rows())
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [None, 3, *range(802, 807), 850, 900, 900]


def test_empty_table(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []

import zlib
from collections import Counter

from pyspark.sql.functions import col

from tests.llm.corpus import documents, table
from tests.support import values
from ticklake.llm.training_sample import SampleLimits, draw_sample, in_fold

ROWS = [(i, f"text {i:05}", "rare" if i < 20 else "common") for i in range(2_000)]


def test_balanced_sample_respects_row_limit_and_keeps_minority_class(spark):
    sample_df = draw_sample(
        documents(spark, ROWS), col("lang"), SampleLimits(100, 10**6), balanced=True
    )
    assert Counter(values(sample_df, "label")) == {"rare": 20, "common": 80}


def test_sample_respects_byte_limit_and_ignores_ids_order_and_duplicates(spark):
    limits = SampleLimits(max_rows=500, max_bytes=305)
    sampled_rows = values(draw_sample(documents(spark, ROWS), col("lang"), limits))
    rekeyed_rows = [(-doc_id, text, lang) for doc_id, text, lang in reversed(ROWS * 2)]
    assert len(sampled_rows) == 30
    assert (
        values(draw_sample(documents(spark, rekeyed_rows), col("lang"), limits))
        == sampled_rows
    )


def test_sample_includes_only_labelled_documents(spark):
    labels_df = table(
        spark, "doc_id int64, good bool", [(1, True), (2, None), (9_999, False)]
    )
    sample_df = draw_sample(
        documents(spark, ROWS), col("good"), SampleLimits(100, 10**6), labels_df
    )
    assert values(sample_df) == [("text 00001", True)]


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    expected = [
        doc_id for doc_id in range(2_000) if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert values(documents(spark, ROWS).filter(in_fold(4, 2)), "doc_id") == expected

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, concat, lit, unhex

from tests.llm.corpus import documents
from tests.support import values
from ticklake.llm import language, near_dedup
from ticklake.llm.handover import prepare_text_for_udf


def test_udf_receives_long_texts_in_small_batches(spark):
    @arrow_udf("long")
    def get_batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    docs = spark.range(40, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 1000000) AS text"
    )
    assert (
        max(
            values(
                docs.select(get_batch_size(prepare_text_for_udf(docs)).alias("size")),
                "size",
            )
        )
        < 10
    )


def test_invalid_utf8_does_not_fail_tasks(spark):
    # Synthetic text, deliberately corrupted with an invalid UTF-8 byte.
    corrupted_text = concat("text", unhex(lit("FF")).cast("string"))
    docs = documents(spark, [(1, "word", "aa"), (2, "WORD", "aa")]).withColumn(
        "text", corrupted_text
    )
    assert values(
        language.identify_languages(docs, language.fit(docs)), "lang_pred"
    ) == ["aa", "aa"]
    assert values(near_dedup.find_near_duplicates(docs), "component_id") == [1, 1]

"""Test the queries with production settings against the provided datasets."""

from hashlib import sha256

import pytest
import tokenizers

from tests.llm.corpus import run_sql
from tests.llm.test_bpe import get_tokenizer_path
from tests.support import assert_same_rows, data_dir, values
from ticklake.llm import queries
from ticklake.llm.__main__ import main


def read_input_table(spark, name, scale="sf0.01"):
    return queries.read_table(spark, data_dir(scale), name)


def matching_fraction(df, condition):
    return df.selectExpr(f"avg(int({condition}))").first()[0]


@pytest.mark.parametrize("name", ["quality_verdicts", "near_copies", "exact_copies"])
def test_query_matches_reference_sql(spark, name):
    expected = run_sql(
        queries.sql(name), documents=read_input_table(spark, "documents")
    )
    result_df = getattr(queries, name)(spark, data_dir("sf0.01"))
    assert_same_rows(result_df.select(*expected.column_names), expected)


def test_chat_digests_match_reference_sql(spark):
    turns_df = read_input_table(spark, "conversations")
    expected = run_sql(queries.sql("chat_digests"), conversations=turns_df)
    assert_same_rows(queries.chat_digests(turns_df), expected)


@pytest.mark.parametrize(
    ("query", "truth", "is_right"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic"),
        (queries.quality_scores, "labels", "predicted = quality"),
        (queries.languages, "documents", "lang_pred = lang"),
    ],
)
def test_held_out_accuracy(spark, query, truth, is_right):
    predictions_df = query(spark, data_dir("sf0.01"))
    assert predictions_df.count() == read_input_table(spark, "documents").count()
    assert (
        matching_fraction(
            predictions_df.filter("held_out").join(
                read_input_table(spark, truth), "doc_id"
            ),
            is_right,
        )
        > 0.93
    )


def test_token_digests_match_reference_tokenizer(spark):
    ref_tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path())

    def compute_digests(doc_id, text):
        ids = ref_tokenizer.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), ref_tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    rows = values(read_input_table(spark, "documents", "sf0.001"), "doc_id", "text")
    result_df = queries.token_digests(spark, data_dir("sf0.001"))
    assert values(result_df) == [compute_digests(*row) for row in rows]


def test_cli_writes_shards_and_reassigns_only_to_new_shard(spark, tmp_path):
    output_path = str(tmp_path / "shards")
    main(["document_shards", "--data", data_dir("sf0.001"), "--output", output_path])
    assert (
        matching_fraction(
            spark.read.parquet(output_path), "shard < 8 AND grown_shard IN (shard, 8)"
        )
        == 1
    )

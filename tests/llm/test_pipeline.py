import corpus_pipeline
from tests.llm.corpus import (
    documents,
    generate_multilingual_rows,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import values


def test_each_stage_drops_expected_rows(spark, tmp_path):
    original = generate_prose(120, 0)
    injected_rows = [
        (201, " ".join(f"{word}$$$" for word in generate_prose(90, 201).split()), "aa"),
        (202, original.replace(" ", "  "), "aa"),
        (203, original + " one more", "aa"),
        (204, generate_prose(120, 1, "bb") + " one more", "bb"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            generate_multilingual_rows(90) + make_edge_case_rows() + injected_rows,
        )
    )
    clean_ids = [None, *range(90)]
    edge_case_ids = [850, 900, 900]
    expected = {
        "quality_rules": [*clean_ids, 202, 203, 204, *edge_case_ids, 900],
        "language_id": [*clean_ids, 202, 203, 204, *edge_case_ids, 900],
        "exact_dedup": [None, *range(1, 90), 202, 203, 204, *edge_case_ids],
        "near_dedup": [None, *range(1, 90), 202, *edge_case_ids],
        "packing": [None, *range(1, 90), 202, *[850] * 9, *edge_case_ids],
    }
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, str(tmp_path))
        assert name == "packing" or result_df.columns == docs.columns
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert values(docs, "doc_id") == expected[name], name


def test_empty_input_produces_no_batches(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    batches_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "batch" in batches_df.columns and batches_df.isEmpty()

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values
from ticklake.llm import quality_model
from ticklake.llm.additive_model import BoostingConfig, fit_additive_model

LABELS_SCHEMA = "doc_id int64, quality int32"


def graded(doc_id):
    """Return a row with clean prose for even IDs and synthetically corrupted text for odd IDs."""
    words = generate_prose(30 + doc_id % 90, doc_id).split(" ")
    corrupted_variants = {
        1: [word + "###" for word in words],
        3: [word.upper() for word in words],
        5: [word for word in words[:6] for _ in range(9)],
    }
    return doc_id, " ".join(corrupted_variants.get(doc_id % 6, words))


@pytest.fixture(scope="module")
def model(spark):
    labels = [(i, 1 - i % 2) for i in range(300)] + [
        (None, 1),
        (800, 0),
        (900, None),
        (0, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(graded, range(300)), *make_edge_case_rows()])
    )
    return quality_model.fit(
        docs, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels))
    )


def test_text_features_match_hand_computed_values(spark):
    features_df = spark.range(1).select(
        quality_model.text_features(lit("go go Home.\nok\nok"))
    )
    actual = dict(zip(quality_model.FEATURES, features_df.first()[0], strict=True))
    assert actual["log_words"] == pytest.approx(math.log(6))
    assert actual["word_length"] == 13 / 5
    assert (actual["distinct_word_share"], actual["doubled_word_share"]) == (
        3 / 5,
        2 / 5,
    )
    assert (actual["repeated_line_share"], actual["finished_line_share"]) == (
        1 / 3,
        1 / 3,
    )
    assert actual["upper_share"] == 1 / 17


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).random((3_000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[2_000:]) > 0.5) == labels[2_000:])

    pairwise_model = fit_additive_model(
        features[:2_000], labels[:2_000], BoostingConfig(pairs=1)
    )
    assert [term for term in pairwise_model.tables if len(term) == 2] == [(1, 3)]
    assert compute_accuracy(pairwise_model) > 0.97
    assert (
        compute_accuracy(
            fit_additive_model(
                features[:2_000], labels[:2_000], BoostingConfig(pairs=0)
            )
        )
        < 0.6
    )


def test_classifies_held_out_texts(spark, model):
    scored_df = quality_model.score_quality(
        documents(spark, map(graded, range(1_000, 1_120))), model
    )
    assert values(scored_df, "(score >= 0.7) = (doc_id % 2 = 0)") == [True] * 120


def test_scores_all_edge_case_rows(spark, model):
    scored_df = quality_model.score_quality(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    assert values(scored_df, "score BETWEEN 0 AND 1") == [True] * len(
        make_edge_case_rows()
    )
    assert len(set(values(scored_df.filter("doc_id IN (800, 801)"), "score"))) == 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_model_fit_on_empty_table_returns_neutral_score(spark):
    empty_model = quality_model.fit(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert values(
        quality_model.score_quality(documents(spark, [(1, "word")]), empty_model),
        "score",
    ) == [0.5]
    assert (
        quality_model.score_quality(documents(spark, []), empty_model).collect() == []
    )

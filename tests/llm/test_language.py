import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    generate_multilingual_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import values
from ticklake.llm import language
from ticklake.llm.arrays import nystrom_projection


@pytest.fixture(scope="module")
def model(spark):
    return language.fit(
        with_conflicting_columns(
            documents(spark, generate_multilingual_rows(150) + make_edge_case_rows())
        )
    )


def test_spectra_dot_products_match_presence_kernel():
    texts = ["Banana", "bandana", "ñu", ""]
    ngram_sets = [
        {
            f" {text.lower()} "[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(text) + 3 - n)
        }
        for text in texts
    ]
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for b in ngram_sets] for a in ngram_sets
    ]
    spectra = language.compute_ngram_spectra(pa.array(texts), 3)
    assert spectra @ spectra.T == pytest.approx(np.array(expected))


def test_nystrom_features_reproduce_kernel_with_duplicate_landmarks():
    spectra = language.compute_ngram_spectra(
        pa.array(["one", "two", "one", "three"]), 3
    )
    features = (gram_matrix := spectra @ spectra.T) @ nystrom_projection(gram_matrix)
    assert features @ features.T == pytest.approx(gram_matrix, abs=1e-5)


@pytest.mark.parametrize("n_words", [3, 2_000])
def test_identifies_language_of_held_out_texts(spark, model, n_words):
    predictions_df = language.identify_languages(
        documents(spark, generate_multilingual_rows(45, n_words, first_id=1_000)), model
    )
    assert (
        values(predictions_df, "lang_pred = lang AND score BETWEEN 0.25 AND 1")
        == [True] * 45
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_prose(8, 1, 'aa')}{' ' * 100_000}{generate_prose(500, 1, 'cc')}"
    assert (
        language.identify_languages(documents(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "cc"
    )


def test_edge_case_rows(spark, model):
    predictions_df = language.identify_languages(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    assert predictions_df.count() == len(make_edge_case_rows())
    undetermined_df = predictions_df.filter("lang_pred = 'und' AND score = 0")
    assert values(undetermined_df, "doc_id") == [None, 800, 801, 802, 804]
    assert values(predictions_df.filter("doc_id >= 850"), "lang_pred") == [
        "aa",
        "aa",
        "aa",
        "bb",
    ]
    assert "Exchange" not in get_physical_plan(predictions_df)


def test_drops_only_texts_in_unknown_languages(spark, model):
    mixed_text = f"{generate_prose(80, 1, 'aa')} {generate_prose(80, 1, 'bb')}"
    rows = [
        (1, generate_prose(50, 1), "bb"),
        (2, mixed_text),
        (3, "这 是 另一种 文字 " * 20),
        (4, "1 2 3"),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    filtered_df = language.drop_unknown_languages(docs, model)
    assert filtered_df.schema == docs.schema
    assert values(filtered_df, "doc_id") == [1, 2]


def test_model_fit_on_empty_table_predicts_undetermined(spark):
    empty_model = language.fit(documents(spark, []))
    docs = documents(spark, [(1, "word"), (2, "1")])
    assert (
        values(language.identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert values(language.drop_unknown_languages(docs, empty_model), "doc_id") == [1]
    assert (
        language.identify_languages(documents(spark, []), empty_model).collect() == []
    )

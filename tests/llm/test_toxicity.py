import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    table,
    with_conflicting_columns,
)
from tests.support import values
from ticklake.llm import toxicity
from ticklake.llm.sentences import Sentences
from ticklake.llm.subsequence_kernel import DECAY, MAX_SKIPPED, SubsequenceKernel

# Made up for these tests.
INSULTS = ["blorgwit", "snarfle", "dunkwad", "quibbet"]

LABELS_SCHEMA = "doc_id int64, toxic int32"


def generate_toxic_text(seed, insult, n_words=60):
    words = generate_prose(n_words, seed).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    toxic_rows = [(i, generate_toxic_text(i, INSULTS[i % 4])) for i in range(80)]
    clean_rows = [(i, generate_prose(60, i)) for i in range(80, 400)]
    noisy_labels = [(i, 1) for i in range(80, 85)]
    labels = (
        [(i, int(i < 80)) for i in range(400)]
        + noisy_labels
        + [(None, 1), (800, 1), (900, None)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, toxic_rows + clean_rows + make_edge_case_rows())
    )
    return toxicity.fit(
        docs_df, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels * 2))
    )


def scores(spark, model, texts):
    scored_df = toxicity.score_toxicity(documents(spark, enumerate(texts)), model)
    return [score for _, score in values(scored_df, "doc_id", "score")]


def test_kernel_matches_reference_implementation():
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[2] - indices[0] - 2) <= MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += DECAY**skipped
        return weights

    def dot(left, right):
        return sum(left[key] * right[key] for key in left)

    def cosine(left, right):
        return dot(left, right) / np.sqrt(dot(left, left) * dot(right, right) or 1)

    words = ["snarfle", "snaxrfle", "aaaaaa", "a", "", "ñandú"]
    landmarks = ["snarfle", "aaa", "ñu"]
    expected = [
        [cosine(extract_features(a), extract_features(b)) ** 3 for b in landmarks]
        for a in words
    ]
    actual = SubsequenceKernel(landmarks).matrix(words * 400)
    assert actual[-6:] == pytest.approx(np.array(expected))


def test_sentences_split_on_periods_and_newlines_and_merge_spaced_letters():
    sentences = Sentences.of(pa.array(["One t-w-o. Three\nyou f o o l now", "Next"]))
    assert [
        sentences.words[word_id] for word_id in sentences.word_ids
    ] == "one two three you fool now next".split()
    assert sentences.sentence_ids.tolist() == [0, 0, 1, 2, 2, 2, 3]
    assert sentences.text_ids.tolist() == [0, 0, 0, 1]


def test_svm_maximizes_margin():
    points = np.array([[0.0], [1.0], [3.0], [9.0]])
    weights, bias = toxicity.fit_svm(points, np.array([0, 0, 1, 1]), np.full(4, 1e6))
    assert (weights[0], bias) == pytest.approx((1.0, -2.0), abs=1e-3)


def test_classifies_held_out_texts(spark, model):
    toxic_texts = [
        generate_toxic_text(seed, INSULTS[seed % 4]) for seed in range(500, 560)
    ]
    assert min(scores(spark, model, toxic_texts)) > 0.9
    assert (
        max(
            scores(
                spark, model, [generate_prose(200, seed) for seed in range(600, 700)]
            )
        )
        < 0.3
    )


def test_detects_insults_when_obfuscated_or_in_long_documents(spark, model):
    obfuscated_insults = [
        "BLORGWIT!!",
        "blor.g-wit",
        "snarrfle",
        "dunkxwad",
        "q u i b b e t",
        "sn4arfle",
    ]
    texts = [generate_toxic_text(1, insult) for insult in obfuscated_insults] + [
        generate_toxic_text(2, "dunkwad", 40_000)
    ]
    assert min(scores(spark, model, texts)) >= 0.3


def test_scores_edge_case_rows_as_non_toxic(spark, model):
    scored_df = toxicity.score_toxicity(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), model
    )
    assert values(scored_df, "score BETWEEN 0 AND 0.3") == [True] * len(
        make_edge_case_rows()
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    assert scores(spark, model, []) == []


def test_learns_from_small_training_set(spark):
    texts = [
        "you snarfle",
        "what a snarfle",
        "go away snarfle",
        "you there",
        "what a day",
        "go on",
    ]
    labels_df = table(spark, LABELS_SCHEMA, [(i, int(i < 3)) for i in range(6)])
    small_model = toxicity.fit(documents(spark, enumerate(texts)), labels_df)
    assert [
        score >= 0.3 for score in scores(spark, small_model, ["big snarfle", "big day"])
    ] == [True, False]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(2, 1), (1, 0)]])
def test_fit_handles_insufficient_labels(spark, labels):
    docs_df = documents(spark, [(1, "some words"), (2, None)])
    degenerate_model = toxicity.fit(docs_df, table(spark, LABELS_SCHEMA, labels))
    assert max(scores(spark, degenerate_model, [None, "other text"])) < 0.3

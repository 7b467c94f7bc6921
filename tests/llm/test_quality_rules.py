import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    documents,
    generate_multilingual_rows,
    make_edge_case_rows,
    get_physical_plan,
    generate_prose,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from ticklake.llm import quality_rules
from ticklake.llm.queries import sql
from ticklake.llm.text import character_counts


@pytest.fixture(scope="module")
def references(spark):
    docs = documents(spark, generate_multilingual_rows(90) + make_edge_case_rows())
    return quality_rules.fit_references(with_conflicting_columns(docs))


def reference_js_distance(left, right):
    def kl_divergence(probs):
        triples = zip(probs, left, right, strict=True)
        return sum(p * math.log2(2 * p / (a + b)) for p, a, b in triples if p > 0)

    return math.sqrt((kl_divergence(left) + kl_divergence(right)) / 2)


def test_counts_match_reference_sql(spark, references):
    rng = random.Random(1)
    repetitive_rows = [
        (
            1_000 + i,
            "".join(rng.choices(["a ", "b ", "a\n", "|\t"], [9, 4, 2, 1], k=i * 3)),
        )
        for i in range(40)
    ]
    docs = documents(
        spark, make_edge_case_rows() + repetitive_rows + [(1, "w " * 8), (2, "w " * 9)]
    )
    expected = run_sql(sql("quality_verdicts"), documents=docs)
    evaluated_df = quality_rules.evaluate_rules(
        with_conflicting_columns(docs), references
    )
    assert_same_rows(evaluated_df.select(*expected.column_names), expected)


def test_each_character_is_in_one_class(spark):
    counts = (
        spark.range(1)
        .select(character_counts(lit("Ab é\t語7#,€+")))
        .first()[0]
        .asDict()
    )
    expected = {
        "blank": 2,
        "lower": 3,
        "upper": 1,
        "digit": 1,
        "symbol": 1,
        "punctuation": 1,
    }
    assert counts == expected | {"other": 2}


def test_word_distance_matches_jensen_shannon_distance(spark, references):
    text = generate_prose(300, 7, "bb")
    row = quality_rules.evaluate_rules(
        documents(spark, [(1, text)]), references
    ).first()
    reference = references[1]
    counts = Counter(text.split())
    probs = [counts[word] / 300 for word in reference.words]
    assert row.nearest_lang == reference.lang == "bb"
    assert row.word_distance == pytest.approx(
        reference_js_distance(
            [*probs, 1 - sum(probs)],
            [*reference.word_shares, 1 - sum(reference.word_shares)],
        )
    )


def test_keeps_mislabeled_prose_and_drops_corrupted_text(spark, references):
    words = generate_prose(200, 5).split()
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [
        " ".join(word + "$$$" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(word for word in words if len(word) > 3),
        " ".join(str(i * 7919) for i in range(200)),
    ]
    clean_rows = [(i, generate_prose(20 + 3 * i, i, "cc"), "aa") for i in range(100)]
    docs = documents(spark, clean_rows + [(-1, text) for text in corrupted_texts])
    evaluated_df = quality_rules.evaluate_rules(docs, references)
    assert (
        values(evaluated_df.filter("NOT kept"), "doc_id", "base_failed")
        == [(-1, False)] * 4
    )
    filtered_df = quality_rules.drop_rejected(
        with_conflicting_columns(docs), references
    )
    assert filtered_df.schema == with_conflicting_columns(docs).schema
    assert values(filtered_df, "doc_id") == list(range(100))


def test_distances_are_null_for_short_texts(spark, references):
    docs = documents(
        spark,
        [
            (1, None),
            (2, generate_prose(19, 1)),
            (3, generate_prose(20, 1)),
            (4, generate_prose(40, 1)),
        ],
    )
    columns = "doc_id", "char_distance IS NULL", "word_distance IS NULL", "kept"
    assert values(quality_rules.evaluate_rules(docs, references), *columns) == [
        (1, True, True, False),
        (2, True, True, False),
        (3, False, True, True),
        (4, False, False, True),
    ]


def test_duplicate_spam_does_not_dominate_language_references(spark):
    spam_rows = [
        (i, "BUY NOW cheap deals $$$ " * 10, "aa") for i in range(1_000, 1_400)
    ]
    docs = documents(spark, generate_multilingual_rows(90) + spam_rows)
    assert (
        quality_rules.drop_rejected(docs, quality_rules.fit_references(docs)).count()
        == 90
    )


def test_references_are_unchanged_when_large_corpus_is_duplicated(spark):
    rows = [(i, generate_prose(25, i), "aa") for i in range(2_500)]
    (original_ref,), (duplicated_ref,) = (
        quality_rules.fit_references(documents(spark, rows * n)) for n in (1, 2)
    )
    assert duplicated_ref.words == original_ref.words
    assert duplicated_ref.word_shares == pytest.approx(original_ref.word_shares)
    assert duplicated_ref.class_shares == pytest.approx(original_ref.class_shares)


def test_falls_back_to_base_rules_without_references(spark):
    assert quality_rules.fit_references(documents(spark, [])) == []
    assert quality_rules.evaluate_rules(documents(spark, []), []).collect() == []
    docs = documents(spark, [(1, generate_prose(50, 1)), (2, "short")])
    assert values(quality_rules.drop_rejected(docs, []), "doc_id") == [1]


def test_rule_evaluation_uses_no_python_udf_or_shuffle(spark, references):
    plan = get_physical_plan(
        quality_rules.evaluate_rules(
            documents(spark, make_edge_case_rows()), references
        )
    )
    assert "Exchange" not in plan and "Python" not in plan

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    run_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, values
from ticklake.llm import near_dedup
from ticklake.llm.components import connected_components
from ticklake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from ticklake.llm.queries import sql
from ticklake.llm.sketching import shingle_hashes, shingle_set, similarity_sketch
from ticklake.session import session_setting
from ticklake.sources.scratch import ScratchSpace


def make_numbered_words(prefix, count, start=0):
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def make_near_threshold_texts():
    """Return edited variants, chains and templated texts on both sides of the similarity threshold."""
    rng = random.Random(3)
    original = generate_prose(100, 1).split()
    variants = [
        " ".join(
            f"new{rng.random()}" if rng.random() < 0.025 else word for word in original
        )
        for _ in range(80)
    ]
    chain = [make_numbered_words("c", 44, 5 * step) for step in range(30)]
    templates = [
        f"{make_numbered_words('t', 60)} {make_numbered_words(f'own{i}x', i % 25)}"
        for i in range(120)
    ]
    blocks = [make_numbered_words(f"b{i}x", 14) for i in range(9)]
    block_combinations = [" ".join(subset) for subset in combinations(blocks, 6)]
    boundary_texts = [
        make_numbered_words("e", 7),
        make_numbered_words("e", 8),
        make_numbered_words("f", 6),
        make_numbered_words("f", 7),
    ]
    short_texts = ["One two", "one\n TWO ", "one two three", "É", "é", None, "", " "]
    texts = [
        " ".join(original),
        *variants,
        *chain,
        *templates,
        *block_combinations,
        *boundary_texts,
        *short_texts,
    ]
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


def test_components_match_all_pairs_reference(spark):
    docs = documents(spark, make_near_threshold_texts())
    assert_same_rows(
        find_near_duplicates(docs), run_sql(sql("near_copies"), documents=docs)
    )


def test_components_match_reference_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "broadcast_if_small", lambda df: df)
    docs = documents(spark, make_near_threshold_texts())
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert_same_rows(
            find_near_duplicates(docs), run_sql(sql("near_copies"), documents=docs)
        )


def test_edge_case_rows(spark):
    long_text = generate_prose(40_000, 850)
    rows = [
        *make_edge_case_rows(),
        (5, long_text + " and more"),
        (None, long_text.upper()),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result_df = find_near_duplicates(docs).filter(
        "doc_id IS NULL OR doc_id NOT BETWEEN 803 AND 849"
    )
    assert values(result_df, "doc_id", "n_shingles > 0", "component_id", "kept") == [
        (None, False, None, True),
        (None, True, None, True),
        (None, True, 5, False),
        (5, True, 5, True),
        (800, False, 800, True),
        (801, False, 801, True),
        (802, False, 802, True),
        (850, True, 5, False),
        *[(900, True, 900, True)] * 3,
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id") == [None, None, 5, *range(800, 807), 900, 900]


def test_empty_table(spark):
    result_df = find_near_duplicates(documents(spark, []))
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert result_df.isEmpty()


@pytest.mark.parametrize(
    "text", ["", "a", "a b c d", "a b c d e", "a a a a a a a", generate_prose(500, 1)]
)
def test_each_shingle_has_one_hash(text):
    assert len(shingle_hashes(text, 5)) == len(shingle_set(text, 5))


@pytest.mark.parametrize("union", [4, 40, 4_000])
def test_sketches_are_fully_populated_and_estimate_jaccard_index(union):
    rng, estimates = np.random.default_rng(1), []
    for _ in range(200):
        items = rng.integers(2**64, size=union, dtype=np.uint64)
        full_sketch = similarity_sketch(items, 160)
        subset_sketch = similarity_sketch(items[union // 4 :], 160)
        assert len(set(subset_sketch)) == 160
        estimates.append(np.mean(full_sketch == subset_sketch))
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.01)
    assert np.std(estimates) < 1.15 * np.sqrt(0.75 * 0.25 / 160)


def test_single_item_populates_entire_sketch():
    assert similarity_sketch(np.array([7], np.uint64), 160).max() < 320 << 48


def test_default_lsh_bands_have_low_false_negative_rate():
    assert SimilarityConfig().miss_probability < 1e-6


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9_000, node) for node in range(500, 900)),
        (7, 7),
    ]
    with ScratchSpace(spark) as scratch:
        component_by_node = dict(
            values(
                connected_components(table(spark, "a int64, b int64", edges), scratch)
            )
        )
    assert component_by_node == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(501, 900), 9_000], 500
    )

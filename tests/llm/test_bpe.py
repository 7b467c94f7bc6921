import os
import random
from itertools import product
from pathlib import Path

import pytest
import tokenizers

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_physical_plan,
    with_conflicting_columns,
)
from ticklake.llm import bpe
from ticklake.llm.token_automaton import TokenAutomaton


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(get_tokenizer_path())


def apply_merges_in_order(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for left, right in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [left + right]
    return tokens


def generate_random_merges(rng):
    vocab, merges = [b"a", b"b"], []
    while len(merges) < 9:
        left, right = rng.choices(vocab, k=2)
        if left + right not in vocab and len(left + right) <= 6:
            merges.append((left, right))
            vocab.append(left + right)
    return merges


@pytest.mark.parametrize("seed", range(12))
def test_automaton_accepts_and_encode_match_reference_bpe(seed):
    merges = generate_random_merges(random.Random(seed))
    automaton = TokenAutomaton(merges)
    for tokens in product([97, 98, *range(256, 265)], repeat=3):
        labels = [automaton.labels[token] for token in tokens]
        expected = apply_merges_in_order(b"".join(labels), merges)
        assert automaton.accepts(tokens) == (labels == expected)
        assert [
            automaton.labels[token] for token in automaton.encode(b"".join(labels))
        ] == expected


def test_encode_matches_reference_tokenizer_and_round_trips(spark, tokenizer, library):
    rng = random.Random(1)
    parts = [
        *"   \n\t\r\x1c\x85\xa0 .,'aAé語7²=",
        "'s",
        "'ll",
        " the",
        "<|endoftext|>",
        "<|",
    ]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(1_500)]
    texts += ["a" * 30_001, " " * 5_000 + "x", "=" * 9_999]
    texts += ["".join(rng.choices("abc", k=50_000))]
    texts += [
        "'s ".join(map(chr, [*range(0x80, 0xD800, 7), *range(0xE000, 0x34000, 29)]))
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *make_edge_case_rows()])
    )
    decoded_df = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    rows = decoded_df.select("text", "token_ids", "decoded").collect()
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    for text, ids, decoded in rows:
        assert ids == library.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
    round_trip_df = bpe.round_trip(docs, tokenizer)
    assert round_trip_df.select("text", "token_ids", "decoded").collect() == rows
    assert "Exchange" not in get_physical_plan(decoded_df) + get_physical_plan(
        round_trip_df
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, tokenizer, library
):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(90, 260), 50_256, 60_000], k=6) for _ in range(500)
    ]
    rows = [(ids,) for ids in [*sequences, None, [None, -1]]]
    df = spark.createDataFrame(rows, "token_ids array<int>")
    expected = [library.decode(ids, skip_special_tokens=False) for ids in sequences] + [
        "",
        "",
    ]
    assert [row.decoded for row in bpe.decode(df, tokenizer).collect()] == expected


def test_empty_table(spark, tokenizer):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="exist before"):
        TokenAutomaton([(b"ab", b"c"), (b"a", b"b")])

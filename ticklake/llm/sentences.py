"""Split texts into sentences of normalised words, stored in flat arrays."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklake.llm.arrays import distinct, run_starts

# Split after this many words to bound sentence length in unpunctuated text.
_MAX_WORDS = 24

# At least this many consecutive single characters are treated as one spaced-out word.
_MIN_SPACED_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """Tokenized sentences: ``words[word_ids[n]]`` occurs at least once in ``sentence_ids[n]``.

    Words are lowercased and stripped of non-letters. Sentence ids are sequential, and ``text_ids``
    maps each sentence to its source text.
    """

    words: list[str]
    word_ids: np.ndarray
    sentence_ids: np.ndarray
    text_ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts in word order. Sentences end at a newline, ``.``, ``!`` or ``?``."""
        token_lists = pc.ascii_split_whitespace(
            pc.replace_substring(texts.cast(pa.string()), "\n", ". ")
        )
        tokens, text_ids = _join_spaced_letters(
            token_lists.flatten(), pc.list_parent_indices(token_lists).to_numpy()
        )
        encoded_tokens = tokens.dictionary_encode()
        token_ids = encoded_tokens.indices.to_numpy()
        lowercased = pc.utf8_lower(encoded_tokens.dictionary)
        words = pc.replace_substring_regex(
            lowercased, r"[^\pL\pM]+", ""
        ).dictionary_encode()

        ends_sentence = pc.match_substring_regex(lowercased, "[.!?]$").to_numpy(
            zero_copy_only=False
        )
        starts_sentence = run_starts(text_ids)
        starts_sentence[1:] |= ends_sentence[token_ids[:-1]]
        positions = np.arange(len(starts_sentence))
        starts_sentence = (
            positions - np.maximum.accumulate(positions * starts_sentence)
        ) % _MAX_WORDS == 0
        word_ids = words.indices.to_numpy()[token_ids]
        sentence_ids = np.cumsum(starts_sentence) - 1
        return cls(
            words.dictionary.to_pylist(),
            word_ids,
            sentence_ids,
            text_ids[starts_sentence],
        )

    def as_sets(self) -> Self:
        """Return a copy with words deduplicated within each sentence."""
        pairs = distinct(self.sentence_ids << 32 | self.word_ids)
        return type(self)(
            self.words, pairs.astype(np.int32), pairs >> 32, self.text_ids
        )

    def only(self, sentence_ids: np.ndarray) -> Self:
        """Select and reindex the given sentences, dropping unused words. Ids must be ascending."""
        is_selected = np.isin(self.sentence_ids, sentence_ids)
        used_word_ids, word_ids = np.unique(
            self.word_ids[is_selected], return_inverse=True
        )
        new_sentence_ids = np.searchsorted(sentence_ids, self.sentence_ids[is_selected])
        words = [self.words[word_id] for word_id in used_word_ids]
        return type(self)(
            words, word_ids, new_sentence_ids, self.text_ids[sentence_ids]
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the words of each sentence."""
        return np.bincount(
            self.sentence_ids, word_values[self.word_ids], len(self.text_ids)
        )


def _join_spaced_letters(
    tokens: pa.Array, text_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    is_single_char = pc.utf8_length(pc.ascii_rtrim(tokens, ".,!?")).to_numpy() == 1
    starts_run = run_starts(text_ids) | ~is_single_char | run_starts(is_single_char)
    run_ids = np.cumsum(starts_run) - 1
    starts = np.flatnonzero(
        starts_run | (np.bincount(run_ids)[run_ids] < _MIN_SPACED_LETTERS)
    )
    grouped = pa.ListArray.from_arrays(np.append(starts, len(tokens)), tokens)
    return pc.binary_join(grouped, ""), text_ids[starts]

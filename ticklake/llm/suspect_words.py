"""Attribute document-level toxicity labels to individual words, and hence to sentences."""

import numpy as np

from ticklake.llm.arrays import distinct
from ticklake.llm.sentences import Sentences
from ticklake.llm.subsequence_kernel import SLOTS, iter_subsequence_features

# Assumed fraction of a toxic word's occurrences that are in texts labelled toxic.
_LABEL_ACCURACY = 0.97

# Prefix lengths used as approximate stems, since inflected forms tend to share a prefix.
_STEM_LENGTHS = (4, 6)


def find_suspect_words(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return the ids of the words that explain the toxic labels, strongest evidence first.

    A word is suspect if it, its stem or one of its subsequences is associated with toxic texts
    beyond chance, after correcting for multiple comparisons. If that leaves most toxic texts
    unexplained, the threshold is lowered until at least half are covered. The remaining toxic
    texts are assumed to be mislabelled.
    """
    text_ids = sentences.text_ids[sentences.sentence_ids]
    in_toxic_text = is_toxic[text_ids]
    if not in_toxic_text.any():
        return np.zeros(0, np.int64)
    log_odds = _log_odds(sentences, in_toxic_text)
    word_scores = np.where(
        log_odds > 0, _adjusted_group_log_odds(sentences.words, log_odds), -np.inf
    )

    text_scores = np.full(len(is_toxic), -np.inf)
    np.maximum.at(
        text_scores,
        text_ids[in_toxic_text],
        word_scores[sentences.word_ids[in_toxic_text]],
    )
    suspect_ids = np.flatnonzero(
        (log_odds > 0) & (word_scores >= min(np.median(text_scores[is_toxic]), 1))
    )
    return suspect_ids[np.lexsort((-word_scores[suspect_ids], -log_odds[suspect_ids]))]


def _log_odds(sentences: Sentences, in_toxic_text: np.ndarray) -> np.ndarray:
    """Compute each word's log-likelihood ratio of being toxic versus ordinary.

    Only distinct bigrams are counted, so near duplicates and repeated lines add no evidence.
    """
    bigrams = np.roll(sentences.word_ids, 1).astype(np.int64) << 32 | sentences.word_ids
    toxic_counts, clean_counts = (
        np.bincount(
            distinct(bigrams[mask]).astype(np.int32), minlength=len(sentences.words)
        )
        for mask in (in_toxic_text, ~in_toxic_text)
    )
    base_rate = min(toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum()), 0.9)
    toxic_weight, clean_weight = np.log(
        [_LABEL_ACCURACY / base_rate, (1 - _LABEL_ACCURACY) / (1 - base_rate)]
    )
    has_letters = [bool(word) for word in sentences.words]
    return (toxic_counts * toxic_weight + clean_counts * clean_weight) * has_letters


def _adjusted_group_log_odds(words: list[str], log_odds: np.ndarray) -> np.ndarray:
    """Return each word's maximum adjusted log odds across itself, its stems and its subsequences.

    Each grouping is penalised by the log of its group count to correct for multiple comparisons.
    """
    word_scores = log_odds - np.log(len(words))
    for length in _STEM_LENGTHS:
        stems, stem_ids = np.unique(
            [word[:length] for word in words], return_inverse=True
        )
        word_scores = np.maximum(
            word_scores, np.bincount(stem_ids, log_odds)[stem_ids] - np.log(len(stems))
        )

    slot_scores = np.zeros(SLOTS)
    for block, rows, slots, _ in iter_subsequence_features(words):
        np.add.at(slot_scores, slots, log_odds[rows + block.start])
    slot_scores -= np.log1p(np.count_nonzero(slot_scores))
    for block, rows, slots, _ in iter_subsequence_features(words):
        np.maximum.at(word_scores, rows + block.start, slot_scores[slots])
    return word_scores

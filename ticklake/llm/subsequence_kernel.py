"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002).

Similarity is based on shared three-letter subsequences. The letters need not be adjacent, but each
skipped letter decays the weight of the match, so ``idxiot`` remains similar to ``idiot``.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from ticklake.llm.arrays import code_points, splitmix64_mix, run_starts

_SLOT_BITS = 20
SLOTS = 2**_SLOT_BITS

MAX_SKIPPED = 2
DECAY = 0.7

# Sized so that a word's index in its block, a hash slot and a skip count pack into 32 bits.
_BLOCK_WORDS = 2 ** (32 - _SLOT_BITS - 2)


def iter_subsequence_features(
    words: Sequence[str],
) -> Iterator[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield blocks of sparse, L2-normalised feature vectors as ``(block, rows, slots, values)``.

    Each feature is a subsequence of the space-padded word, hashed to a slot.
    """
    for start in range(0, len(words), _BLOCK_WORDS):
        block = range(start, min(start + _BLOCK_WORDS, len(words)))
        occurrences = np.sort(_find_occurrences(words[block.start : block.stop]))
        is_new_feature = run_starts(occurrences >> 2)
        weights = (DECAY ** np.arange(MAX_SKIPPED + 1))[occurrences & 3]
        values = np.bincount(np.cumsum(is_new_feature) - 1, weights)
        features = occurrences[is_new_feature].astype(np.int64) >> 2
        rows = features >> _SLOT_BITS
        norms = np.sqrt(np.bincount(rows, values**2))
        yield block, rows, features & (SLOTS - 1), values / norms[rows]


def _find_occurrences(words: Sequence[str]) -> np.ndarray:
    codes, word_ids = code_points(words)
    char_hashes = splitmix64_mix(codes.astype(np.uint64))
    first, second, third = (
        (char_hashes >> np.uint64(position * _SLOT_BITS)).astype(np.uint32)
        & (SLOTS - 1)
        for position in range(3)
    )
    occurrences = []
    for middle, last in combinations(range(1, 3 + MAX_SKIPPED), 2):
        count = max(len(codes) - last, 0)
        slots = first[:count] ^ second[middle : middle + count] ^ third[last:]
        packed = (word_ids[:count] << _SLOT_BITS | slots) << 2 | (last - 2)
        occurrences.append(packed[word_ids[:count] == word_ids[last:]])
    return np.concatenate(occurrences)


class SubsequenceKernel:
    """Cubed cosine similarity between the features of any word and a fixed list of landmarks.

    Cubing keeps the kernel valid and suppresses chance similarity between unrelated words.
    """

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        feature_blocks = [
            (rows + block.start, *rest)
            for block, rows, *rest in iter_subsequence_features(self.landmarks)
        ]
        landmark_ids, slots, values = map(
            np.concatenate, zip(*feature_blocks, strict=True)
        )
        slot_order = np.argsort(slots, kind="stable")
        self._owners = landmark_ids[slot_order]
        self._values = values[slot_order]
        self._starts = np.searchsorted(slots[slot_order], np.arange(SLOTS + 1)).astype(
            np.int32
        )

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield row blocks of the word-by-landmark matrix, multiplying only shared features."""
        n_landmarks = len(self.landmarks)
        yield np.zeros((0, n_landmarks))
        for block, rows, slots, values in iter_subsequence_features(words):
            starts = self._starts[slots]
            counts = self._starts[slots + 1] - starts
            feature_idx = np.repeat(np.arange(len(counts)), counts)
            entry_idx = (starts - np.cumsum(counts) + counts)[feature_idx] + np.arange(
                len(feature_idx)
            )
            cosines = np.bincount(
                rows[feature_idx] * n_landmarks + self._owners[entry_idx],
                values[feature_idx] * self._values[entry_idx],
                len(block) * n_landmarks,
            )
            yield (cosines * cosines * cosines).reshape(len(block), n_landmarks)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        return np.concatenate(list(self.blocks(words)))

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Compute ``matrix(words) @ weights`` in bounded memory."""
        return np.concatenate([block @ weights for block in self.blocks(words)])

"""Toxicity scoring with a sentence-level SVM and a subsequence string kernel.

The kernel between two sentences is the subsequence kernel summed over all pairs of their words.
It is approximated by the Nystrom method, with single-word sentences as landmarks. A text is scored
by its most toxic sentence, so a clear insult is not averaged away in a long text.

Labels may apply to single sentences or whole texts. Every sentence in a clean text is treated as
clean. A sentence in a toxic text is treated as toxic if it has a word associated with that label.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ticklake.llm import training_sample
from ticklake.llm.arrays import blocks, nystrom_projection
from ticklake.llm.handover import prepare_text_for_udf
from ticklake.llm.sentences import Sentences
from ticklake.llm.subsequence_kernel import SubsequenceKernel
from ticklake.llm.suspect_words import find_suspect_words
from ticklake.llm.training_sample import SampleLimits

# Slope of the sigmoid that maps SVM margins to scores. Margins of -1 and 1 score 0.02 and 0.98.
_SIGMOID_SLOPE = 4.0

_SENTENCES_PER_STEP = 2_000
_MISSPELLINGS = 3
_MINING_STEPS = 3
_LENGTH_PENALTIES = np.linspace(0, 0.2, 11)

_BLOCK_ROWS, _BLOCK_BYTES = 10_000, 2**23


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM whose sentence margin is ``bias`` plus a weighted sum of landmark kernel values.

    The maximum over many sentences is higher by chance alone, so a text's margin is its maximum
    sentence margin minus ``length_penalty`` times the log of its sentence count.
    """

    kernel: SubsequenceKernel | None
    weights: np.ndarray
    bias: float
    length_penalty: float = 0.0

    def margins(self, sentences: Sentences) -> np.ndarray:
        return (
            sentences.sums(self.kernel.weighted_sums(sentences.words, self.weights))
            + self.bias
        )

    def worst_margins(
        self, sentences: Sentences, n_texts: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum sentence margin and the log of its sentence count."""
        max_margins = np.full(n_texts, self.bias)
        np.maximum.at(max_margins, sentences.text_ids, self.margins(sentences))
        return max_margins, np.log(
            np.bincount(sentences.text_ids, minlength=n_texts).clip(1)
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins, start = np.full(len(texts), self.bias), 0
        for block in blocks(texts, _BLOCK_ROWS, _BLOCK_BYTES) if self.kernel else ():
            max_margins, log_counts = self.worst_margins(
                Sentences.of(block).as_sets(), len(block)
            )
            margins[start : start + len(block)] = (
                max_margins - self.length_penalty * log_counts
            )
            start += len(block)
        return (0.5 + 0.5 * np.tanh(_SIGMOID_SLOPE * margins / 2)).round(9)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(max_rows=4_000, max_bytes=14_000_000),
    n_landmarks: int = 256,
    cost: float = 10.0,
) -> ToxicityModel:
    """Fit a model to ``labels.toxic`` on a class-balanced sample of ``docs`` within ``limits``.

    ``cost`` is the SVM's C parameter, which trades training errors against margin width. If no
    toxic words are found, the model classifies every text as clean.
    """
    is_toxic = col("toxic").cast("boolean")
    sample = training_sample.draw_sample(
        docs, is_toxic, limits, labels, balanced=True
    ).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    return _train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), n_landmarks, cost
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1 that depends only on the row's full text.

    Case and non-letter characters within a word are ignored, and spaced-out letters are joined.
    Null or empty texts are clean and scored from the bias alone. Rows are scored independently
    without a shuffle, so duplicate rows are kept and get the same score.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return docs.withColumn("score", score_texts(prepare_text_for_udf(docs)))


def _train(
    texts: pa.Array, is_toxic: np.ndarray, n_landmarks: int, cost: float
) -> ToxicityModel:
    tokenized = Sentences.of(texts)
    suspect_ids = find_suspect_words(tokenized, is_toxic)[
        : max(n_landmarks * 3 // 4, 1)
    ]
    if not len(suspect_ids):
        return ToxicityModel(None, np.zeros(0), -1.0)

    sentences = tokenized.as_sets()
    rng = np.random.default_rng(0)
    in_toxic_text = is_toxic[sentences.text_ids]
    has_suspect = (
        sentences.sums(np.isin(np.arange(len(sentences.words)), suspect_ids)) > 0
    )
    toxic = sentences.only(
        _sample_sentence_ids(np.flatnonzero(in_toxic_text & has_suspect), rng)
    )
    clean = sentences.only(np.flatnonzero(~in_toxic_text))

    toxic_words = [sentences.words[i] for i in suspect_ids]
    kernel = SubsequenceKernel(
        toxic_words + _find_hard_negatives(toxic_words, clean.words, n_landmarks)
    )
    projection = nystrom_projection(kernel.matrix(kernel.landmarks))
    variants = [
        toxic,
        *(
            _augment_with_misspellings(toxic, set(toxic_words), rng)
            for _ in range(_MISSPELLINGS)
        ),
    ]
    examples = [
        _compute_sentence_kernels(variant, kernel) @ projection for variant in variants
    ]
    # One sentence is enough to flag a toxic text, so its sentences share the cost of one error.
    toxic_costs = np.tile(
        1 / np.bincount(toxic.text_ids)[toxic.text_ids], len(variants)
    )
    toxic_costs *= cost / len(variants)

    # Few clean sentences lie near the margin, so add them incrementally by hard negative mining.
    # The empty sentence is always included as a negative example.
    examples.append(np.zeros((1, projection.shape[1])))
    unseen_ids = np.arange(len(clean.text_ids))
    batch_ids = _sample_sentence_ids(unseen_ids, rng)
    for _ in range(_MINING_STEPS):
        examples.append(
            _compute_sentence_kernels(clean.only(batch_ids), kernel) @ projection
        )
        features = np.concatenate(examples)
        costs = np.pad(
            toxic_costs, (0, len(features) - len(toxic_costs)), constant_values=cost
        )
        weights, bias = fit_svm(
            features, np.arange(len(features)) < len(toxic_costs), costs
        )
        model = ToxicityModel(kernel, projection @ weights, bias)
        unseen_ids = np.setdiff1d(unseen_ids, batch_ids)
        margins = model.margins(clean)[unseen_ids]
        hardest = np.argsort(-margins, kind="stable")[:_SENTENCES_PER_STEP]
        batch_ids = np.sort(unseen_ids[hardest[margins[hardest] > -1]])
    return _with_length_penalty(model, sentences, is_toxic)


def _with_length_penalty(
    model: ToxicityModel, sentences: Sentences, is_toxic: np.ndarray
) -> ToxicityModel:
    """Return the model with the length penalty that minimises clipped hinge loss on the sample."""
    max_margins, log_counts = model.worst_margins(sentences, len(is_toxic))
    margins = max_margins - _LENGTH_PENALTIES[:, None] * log_counts
    losses = np.clip(1 - np.where(is_toxic, margins, -margins), 0, 2).sum(axis=1)
    return replace(model, length_penalty=float(_LENGTH_PENALTIES[losses.argmin()]))


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM with squared hinge loss by Newton's method; return its weights and bias."""
    signs = np.where(is_positive, 1.0, -1.0)
    signed_features = np.column_stack([features * signs[:, None], signs])

    def loss(coefs: np.ndarray) -> float:
        return coefs @ coefs + costs @ np.square(
            np.maximum(1 - signed_features @ coefs, 0)
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        support_mask = signed_features @ weights < 1
        weighted = signed_features[support_mask].T * costs[support_mask]
        hessian = np.eye(len(weights)) + weighted @ signed_features[support_mask]
        step = np.linalg.solve(hessian, weighted.sum(axis=1)) - weights
        prev_loss = loss(weights)
        while (new_loss := loss(weights + step)) > prev_loss:
            step /= 2
        weights += step
        if new_loss >= prev_loss * (1 - 1e-6):
            return weights[:-1], float(weights[-1])


def _find_hard_negatives(
    toxic_words: list[str], clean_words: list[str], n_landmarks: int
) -> list[str]:
    """Return the clean words most similar to toxic ones, as landmarks to help separate the two."""
    similarity_blocks = SubsequenceKernel(toxic_words).blocks(clean_words)
    max_similarity = np.concatenate([block.max(axis=1) for block in similarity_blocks])
    nearest = np.argsort(-max_similarity, kind="stable")[
        : n_landmarks - len(toxic_words)
    ]
    return [clean_words[i] for i in nearest if 0 < max_similarity[i] < 0.999]


def _augment_with_misspellings(
    sentences: Sentences, toxic_words: set[str], rng: np.random.Generator
) -> Sentences:
    """Return the sentences with a random letter from their alphabet inserted in each toxic word."""
    letters = sorted(set("".join(sentences.words)))

    def misspell(word: str) -> str:
        position = rng.integers(1, max(len(word), 2))
        return word[:position] + rng.choice(letters) + word[position:]

    words = [
        misspell(word) if word in toxic_words else word for word in sentences.words
    ]
    return replace(sentences, words=words)


def _compute_sentence_kernels(
    sentences: Sentences, kernel: SubsequenceKernel
) -> np.ndarray:
    return np.column_stack(
        [sentences.sums(column) for column in kernel.matrix(sentences.words).T]
    )


def _sample_sentence_ids(
    sentence_ids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    return np.sort(rng.permutation(sentence_ids)[:_SENTENCES_PER_STEP])

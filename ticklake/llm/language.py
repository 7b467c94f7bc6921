"""Language identification using kernel ridge regression with a blended-spectrum string kernel.

The kernel is the number of character n-grams (up to length ``max_n``) that two texts share, divided
by the geometric mean of their distinct n-gram counts. It is approximated with Nystroem landmarks,
and a one-vs-rest regression is fitted for each language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from ticklake.llm import training_sample
from ticklake.llm.arrays import blocks, code_points, nystrom_projection
from ticklake.llm.frames import with_struct_fields
from ticklake.llm.handover import prepare_text_for_udf
from ticklake.llm.text import null_to_empty
from ticklake.llm.training_sample import SampleLimits

UNDETERMINED = "und"

# N-grams are hashed to this many bits with Fibonacci hashing (multiplier 2^32 / golden ratio).
_SLOT_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BLOCK_ROWS, _BLOCK_BYTES = 64, 2**18

# Each training text is augmented with an excerpt of one of these lengths to cover short inputs.
_EXCERPT_WORD_COUNTS = (2, 4, 8, 16, 32, 64)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` holds a weighted sum of landmark spectra per language."""

    languages: list[str]
    weights: np.ndarray
    max_n: int

    def outputs(self, texts: pa.Array) -> np.ndarray:
        """Return per-language scores for each text: near 1 for its language, near 0 otherwise."""
        return _compute_kernel_products(texts, self.weights, self.max_n)


def compute_ngram_spectra(texts: pa.Array, max_n: int) -> np.ndarray:
    """Return an L2-normalized n-gram indicator vector per text. Dot products give the kernel."""
    codes, text_indices = code_points(pc.utf8_lower(texts).to_pylist())
    indicators = np.zeros((len(texts), 2**_SLOT_BITS), bool)
    row_offsets = text_indices.astype(np.int64) << _SLOT_BITS
    ngram_hashes = np.zeros_like(codes)
    for offset in range(max_n):
        count = max(len(codes) - offset, 0)
        ngram_hashes = (ngram_hashes[:count] + codes[offset:]) * _HASH_MULTIPLIER
        flat_indices = row_offsets[:count] | (
            ngram_hashes >> np.uint32(32 - _SLOT_BITS)
        )
        indicators.reshape(-1)[
            flat_indices[text_indices[:count] == text_indices[offset:]]
        ] = True
    return indicators / np.sqrt(
        [[np.count_nonzero(row)] for row in indicators], dtype=np.float32
    )


def _compute_kernel_products(
    texts: pa.Array, matrix: np.ndarray, max_n: int
) -> np.ndarray:
    products = [
        compute_ngram_spectra(block, max_n) @ matrix
        for block in blocks(texts, _BLOCK_ROWS, _BLOCK_BYTES)
    ]
    return np.concatenate([matrix[:0], *products])


def fit(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(max_rows=2_000, max_bytes=16_000_000),
    n_landmarks: int = 384,
    max_n: int = 4,
    ridge_penalty: float = 0.05,
) -> LanguageModel:
    """Train a model to predict ``lang`` from a class-balanced sample of ``docs``."""
    sample = training_sample.draw_sample(
        docs, col("lang").cast("string"), sample_limits, balanced=True
    )
    examples = sorted((lang, text) for text, lang in sample.collect() if text.strip())
    if not examples:
        return LanguageModel(
            [UNDETERMINED], np.zeros((2**_SLOT_BITS, 1), np.float32), max_n
        )

    rng = np.random.default_rng(0)
    examples += [(lang, _sample_excerpt(text, rng)) for lang, text in examples]
    languages, labels = np.unique([lang for lang, _ in examples], return_inverse=True)
    texts = pa.array([text for _, text in examples])

    balanced_indices = np.argsort(rng.random(len(labels)) * np.bincount(labels)[labels])
    landmarks = compute_ngram_spectra(texts.take(balanced_indices[:n_landmarks]), max_n)
    projection = nystrom_projection(landmarks @ landmarks.T)
    features = _compute_kernel_products(texts, landmarks.T, max_n) @ projection
    coefficients = np.linalg.solve(
        features.T @ features + ridge_penalty * np.eye(features.shape[1]),
        features.T @ np.eye(len(languages))[labels],
    )
    weights = landmarks.T @ (projection @ coefficients).astype(np.float32)
    return LanguageModel(languages.tolist(), weights, max_n)


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    words = text.split()
    length = rng.choice(_EXCERPT_WORD_COUNTS)
    start = rng.integers(max(len(words) - length, 0) + 1)
    return " ".join(words[start : start + length])


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        scores = model.outputs(texts).astype(np.float64).round(4)
        predictions = pa.array(model.languages).take(scores.argmax(axis=1))
        fields = (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            pc.if_else(has_letter, scores.max(axis=1).clip(0, 1), 0.0),
        )
        return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

    return predict(prepare_text_for_udf(docs), _has_letter())


def _has_letter() -> Column:
    return null_to_empty().rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data. Texts that match no known language score near 0. Ties are broken
    alphabetically. Rows are scored independently without a shuffle, so duplicates are preserved.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def drop_unknown_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Filter to rows whose text is in one of the model's languages, leaving them unchanged.

    The default threshold accepts a mix of up to three known languages. If the model knows no
    languages, every text containing a letter is kept.
    """
    if model.languages == [UNDETERMINED]:
        return docs.filter(_has_letter())
    return docs.filter(
        _has_letter() & (_predict_language(docs, model)["score"] >= min_score)
    )

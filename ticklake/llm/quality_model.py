"""Quality scoring with an interpretable additive model based on lookup tables.

Spark computes a few features per text, and the model looks up the contribution of each. Only the
numeric features are transferred to Python, during both training and scoring.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    get,
    greatest,
    length,
    lit,
    log1p,
    right,
    size,
    struct,
)

from ticklake.llm import text as texts
from ticklake.llm import training_sample
from ticklake.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from ticklake.llm.frames import with_udf_result
from ticklake.llm.text import CHARACTER_CLASSES, let
from ticklake.llm.training_sample import SampleLimits

# The order matches the feature indices in the model's lookup tables.
FEATURES = (
    "log_words",
    "word_length",
    "log_words_per_line",
    "short_word_share",
    "distinct_word_share",
    "doubled_word_share",
    "repeated_phrase_share",
    "repeated_line_share",
    "finished_line_share",
    *(f"{name}_share" for name in CHARACTER_CLASSES),
)

_PHRASE_WORDS = 8


def text_features(text: Column) -> Column:
    """Compute ``FEATURES`` over the full text as an array. Empty text yields all zeros."""

    def ratio(numerator: Column, denominator: Column) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_if(items: Column, predicate) -> Column:
        return size(F.filter(items, predicate))

    def build_features(words: Column, lines: Column, class_counts: Column) -> Column:
        n_words, n_lines = size(words), size(lines)
        n_chars = sum(class_counts[name] for name in CHARACTER_CLASSES)
        return array(
            log1p(n_words),
            ratio(n_chars - class_counts["blank"], n_words),
            log1p(ratio(n_words, n_lines)),
            ratio(count_if(words, lambda word: length(word) <= 3), n_words),
            ratio(size(array_distinct(words)), n_words),
            ratio(count_if(words, lambda word, i: word == get(words, i - 1)), n_words),
            ratio(texts.count_repeated_words(words, _PHRASE_WORDS), n_words),
            ratio(texts.count_duplicates(lines), n_lines),
            ratio(
                count_if(lines, lambda line: right(line, lit(1)).isin(*".!?")), n_lines
            ),
            *(ratio(class_counts[name], n_chars) for name in CHARACTER_CLASSES),
        )

    parts = struct(
        texts.split_nonblank_lines(text).alias("lines"),
        texts.character_counts(text).alias("classes"),
    )
    return let(
        texts.split_words(text),
        lambda words: let(
            parts, lambda x: build_features(words, x["lines"], x["classes"])
        ),
    )


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    sample_limits: SampleLimits = SampleLimits(max_rows=20_000, max_bytes=100_000_000),
    boosting_config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` on a sample of ``docs``. With no data, scores are 0.5."""
    sample_df = training_sample.draw_sample(
        docs, col("quality").cast("boolean"), sample_limits, labels
    )
    feature_table = sample_df.select(
        text_features(col("text")).alias("features"), "label"
    ).toArrow()
    rows = np.column_stack(
        [
            _to_feature_matrix(feature_table["features"].combine_chunks()),
            feature_table["label"],
        ]
    )
    rows = rows[np.lexsort(rows.T)]
    return fit_additive_model(rows[:, :-1], rows[:, -1], boosting_config)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a document is high quality, based only on its full text.

    Null text is scored as empty text, which falls into each feature's lowest bin. A value equal to
    a bin edge falls into the lower bin. Rows are scored independently, without a shuffle, so
    duplicate rows are preserved.
    """

    @arrow_udf("double")
    def predict_proba(features: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    return with_udf_result(
        docs, "score", predict_proba, text_features(texts.null_to_empty())
    )

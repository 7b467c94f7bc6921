"""Rule-based filtering of texts that are too short, repetitive, or unlike any known language.

Each text is profiled with two histograms: character class frequencies and frequencies of a
language's most common words. Both are compared with every language's reference by Jensen-Shannon
distance. Fitting the references shuffles only partial counts, and evaluation needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    log2,
    map_from_arrays,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from ticklake.llm import text as texts
from ticklake.llm.frames import nested_literal, with_struct_fields
from ticklake.llm.text import CHARACTER_CLASSES, let
from ticklake.operators.rows import broadcast_if_small, evaluate_once
from ticklake.session import checkpoint

MAX_LANGUAGES = 10_000

# A text that accounts for more than this fraction of its language's rows is a mass duplicate.
MASS_DUPLICATE_FRACTION = 0.001

_REFERENCES_SCHEMA = """array<struct<
    lang: string, class_shares: array<double>, words: array<string>, word_shares: array<double>>>"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated n-grams of ``repeat_window`` words. The word histogram is checked only for texts
    with at least ``min_histogram_words`` words. Small samples give noisy histograms, so
    ``noise_allowance * bins / items`` is added to the square of each distance threshold.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    min_histogram_words: int = 40
    max_char_distance: float = 0.33
    max_word_distance: float = 0.2
    noise_allowance: float = 0.4


@dataclass(frozen=True)
class LanguageReference:
    """Mean relative frequencies of a language's character classes and most common words."""

    lang: str
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


def fit_references(
    docs: DataFrame, n_common_words: int = 8, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit a reference for each ``lang`` from all its texts with at least ``rules.min_words`` words.

    Rows are weighted equally regardless of text length, except that all rows of a mass duplicate
    share a total weight of 1, so no single text can dominate a language's reference. Rows with a
    null ``lang`` are ignored.
    """
    labelled_df = docs.select(
        col("lang").cast("string"), texts.null_to_empty().alias("text")
    ).dropna()
    eligible_df = labelled_df.filter(
        texts.has_min_words(col("text"), max(rules.min_words, 1))
    ).withColumn("fingerprint", xxhash64("lang", "text"))
    distinct_df = checkpoint(
        with_struct_fields(eligible_df, texts.character_counts(col("text")))
        .groupBy("lang", "fingerprint", *CHARACTER_CLASSES)
        .agg(count("*").alias("copies"))
    )
    weighted_df = _with_weights(distinct_df)
    class_freqs = _mean_class_frequencies(weighted_df)
    common_words = _get_most_common_words(eligible_df, weighted_df, n_common_words)
    return [
        LanguageReference(
            lang,
            freqs,
            [word for word, _ in common_words.get(lang, [])],
            [weight / total_weight for _, weight in common_words.get(lang, [])],
        )
        for lang, total_weight, freqs in class_freqs
    ]


def _with_weights(distinct_df: DataFrame) -> DataFrame:
    """Add ``weight``, the combined weight of all ``copies`` of a text."""
    totals_df = checkpoint(
        distinct_df.groupBy("lang").agg(F.sum("copies").alias("n_rows"))
    )
    is_mass_duplicate = col("copies") > MASS_DUPLICATE_FRACTION * col("n_rows")
    weight = when(is_mass_duplicate, 1).otherwise(col("copies"))
    return distinct_df.join(broadcast_if_small(totals_df), "lang").withColumn(
        "weight", weight
    )


def _mean_class_frequencies(
    weighted_df: DataFrame,
) -> list[tuple[str, int, list[float]]]:
    """Return each language with its total weight and weighted mean character class frequencies."""
    weight_per_char = col("weight") / sum(col(name) for name in CHARACTER_CLASSES)
    freqs = [
        F.sum(col(name) * weight_per_char) / F.sum("weight")
        for name in CHARACTER_CLASSES
    ]
    languages_df = (
        weighted_df.groupBy("lang").agg(F.sum("weight"), array(*freqs)).orderBy("lang")
    )
    rows = languages_df.take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot hold languages."
        )
    return [tuple(row) for row in rows]


def _get_most_common_words(
    eligible_df: DataFrame, weighted_df: DataFrame, limit: int
) -> dict[str, list[tuple[str, float]]]:
    """Return each language's top alphabetic words, with relative frequencies summed over texts."""
    mass_duplicates_df = checkpoint(
        weighted_df.filter("weight < copies").select("fingerprint", "copies")
    )
    weight = 1 / (size("words") * coalesce("copies", lit(1)))
    rank_window = Window.partitionBy("lang").orderBy(desc("weight"), "word")
    top_words_df = (
        evaluate_once(eligible_df, "words", texts.split_words(col("text")))
        .join(broadcast_if_small(mass_duplicates_df), "fingerprint", "left")
        .select("lang", "words", weight.alias("weight"))
        .select("lang", "weight", explode("words").alias("word"))
        .groupBy("lang", "word")
        .agg(F.round(F.sum("weight"), 6).alias("weight"))
        # Referencing the sum blocks predicate pushdown, so the regex runs only on distinct words.
        .filter(when(col("weight") > 0, col("word").rlike(r"\A[\p{L}\p{M}]+\z")))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= limit)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "weight"))))
    )
    return {
        lang: [(row.word, row.weight) for row in top_words]
        for lang, top_words in top_words_df.collect()
    }


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Compute the distance between two probability arrays: 0 if equal, 1 if disjoint."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(left, right, lambda a, b: kl_term(a, b) + kl_term(b, a))
    return sqrt(greatest(texts.array_sum(terms, "double") / 2, lit(0.0)))


def _with_remainder(freqs: Column) -> Column:
    return let(
        freqs,
        lambda x: array_append(x, greatest(1 - texts.array_sum(x, "double"), lit(0.0))),
    )


def _word_counts(words: Column, vocabulary: Sequence[str]) -> Column:
    """Map each ``vocabulary`` word found in ``words`` to its number of occurrences."""

    def count_occurrences(matches: Column) -> Column:
        distinct_words = array_distinct(matches)
        counts = transform(
            distinct_words,
            lambda word: size(matches) - size(array_remove(matches, word)),
        )
        return map_from_arrays(distinct_words, counts)

    return let(
        F.filter(words, lambda word: word.isin(list(vocabulary))), count_occurrences
    )


def _build_text_profile(
    text: Column, vocabulary: Sequence[str], rules: QualityRules
) -> Column:
    return let(
        texts.split_words(text),
        lambda words: struct(
            length(text).cast("long").alias("n_chars"),
            size(words).cast("long").alias("n_words"),
            texts.count_duplicates(texts.split_nonblank_lines(text)).alias(
                "n_dup_lines"
            ),
            texts.count_repeated_words(words, rules.repeat_window).alias(
                "n_repeat_words"
            ),
            texts.character_counts(text).alias("classes"),
            _word_counts(words, vocabulary).alias("word_counts"),
        ),
    )


def _compare_to_reference(
    profile: Column, reference: Column, rules: QualityRules
) -> Column:
    """Return ``excess`` (the larger distance/threshold ratio), the language and both distances."""
    n_chars = profile["n_chars"]
    n_words = profile["n_words"]
    class_freqs = array(
        *(profile["classes"][name] / n_chars for name in CHARACTER_CLASSES)
    )
    word_freqs = transform(
        reference["words"],
        lambda word: coalesce(try_element_at(profile["word_counts"], word), lit(0))
        / n_words,
    )
    char_distance = jensen_shannon_distance(class_freqs, reference["class_shares"])
    word_distance = jensen_shannon_distance(
        _with_remainder(word_freqs), _with_remainder(reference["word_shares"])
    )

    def adjusted_threshold(
        max_distance: float, bins: Column, n_items: Column
    ) -> Column:
        return sqrt(max_distance**2 + rules.noise_allowance * size(bins) / n_items)

    return let(
        array(char_distance, when(n_words >= rules.min_histogram_words, word_distance)),
        lambda distances: struct(
            greatest(
                distances[0]
                / adjusted_threshold(
                    rules.max_char_distance, reference["class_shares"], n_chars
                ),
                distances[1]
                / adjusted_threshold(
                    rules.max_word_distance, reference["words"], n_words
                ),
            ).alias("excess"),
            reference["lang"].alias("nearest_lang"),
            distances[0].alias("char_distance"),
            distances[1].alias("word_distance"),
        ),
    )


def _build_verdict(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    references_col = nested_literal(
        [asdict(ref) for ref in references], _REFERENCES_SCHEMA
    )
    vocabulary = sorted({word for ref in references for word in ref.words})

    def evaluate_profile(profile: Column) -> Column:
        n_words = profile["n_words"]
        n_repeat_words = profile["n_repeat_words"]
        too_short = n_words < max(rules.min_words, 1)
        base_failed = too_short | (
            100 * n_repeat_words > rules.max_repeat_percent * n_words
        )
        comparisons = transform(
            references_col, lambda ref: _compare_to_reference(profile, ref, rules)
        )
        return let(
            when(~too_short, array_min(comparisons)),
            lambda nearest: struct(
                n_words.alias("n_words"),
                (profile["n_chars"] - profile["classes"]["blank"]).alias("word_chars"),
                profile["classes"]["symbol"].cast("long").alias("n_symbols"),
                profile["n_dup_lines"].alias("n_dup_lines"),
                n_repeat_words.alias("n_repeat_words"),
                base_failed.alias("base_failed"),
                (~base_failed & coalesce(nearest["excess"] <= 1, lit(True))).alias(
                    "kept"
                ),
                nearest["nearest_lang"].alias("nearest_lang"),
                nearest["char_distance"].alias("char_distance"),
                nearest["word_distance"].alias("word_distance"),
            ),
        )

    return let(
        _build_text_profile(texts.null_to_empty(), vocabulary, rules), evaluate_profile
    )


def evaluate_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add each text's counts, its distances to the nearest language, and the ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` indicates whether the text fails a base rule. The row's own
    ``lang`` is ignored, and ties for ``nearest_lang`` go to the first language by name.

    Null and empty texts have counts of 0 and fail the base rules. ``char_distance`` and
    ``word_distance`` are null if the text is too short for them or there are no references, in
    which case only the remaining rules apply. Texts are never truncated, and duplicate rows each
    get the same result.
    """
    return with_struct_fields(docs, _build_verdict(references, rules))


def drop_rejected(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``, unchanged."""
    return docs.filter(_build_verdict(references, rules)["kept"])

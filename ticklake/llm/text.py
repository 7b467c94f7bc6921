r"""Per-document text statistics as native column expressions, with no shuffles or Python UDFs.

A word is a run of characters other than ASCII whitespace, which ``\s`` matches in Spark regexes.
"""

import operator
from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Each character is assigned to the first class that matches.
CHARACTER_CLASSES = (
    "blank",
    "lower",
    "upper",
    "digit",
    "symbol",
    "punctuation",
    "other",
)

# Caseless scripts and combining marks count as lowercase.
_WHITESPACE_OR_LOWER_PATTERN = r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_SYMBOLS = "#*$%&|<>"
_RARE_CLASS_PATTERNS = {
    "upper": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "symbol": f"[{_SYMBOLS}]+",
    "punctuation": rf"[\p{{P}}&&[^{_SYMBOLS}]]+",
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` reads it in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array."""
    return aggregate(values, lit(0).cast(data_type), operator.add)


def null_to_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def _remove_spaces(text: Column) -> Column:
    """Remove spaces, the most common whitespace. A literal replace is much faster than a regex."""
    return replace(text, lit(" "))


def remove_whitespace(text: Column) -> Column:
    return regexp_replace(_remove_spaces(text), r"\s+", "")


def split_words(text: Column) -> Column:
    return array_remove(split(text, r"\s"), "")


def has_min_words(text: Column, min_words: int) -> Column:
    """Check for at least ``min_words`` words, stopping as soon as that many are found."""
    return text.rlike(rf"\A(?:\s*+\S++){{{min_words}}}")


def split_nonblank_lines(text: Column) -> Column:
    """Split text into lines, dropping blank ones."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda arr: size(arr) - size(array_distinct(arr))).cast("long")


def character_counts(text: Column) -> Column:
    """Return a struct with the number of code points in each of the ``CHARACTER_CLASSES``.

    Whitespace and lowercase letters are removed first, so the other patterns scan less text.
    """

    def count_by_class(parts: Column) -> Column:
        rest = parts["rest"]
        rest_length = length(parts["rest"])
        rare = {
            name: rest_length - length(regexp_replace(rest, pattern, ""))
            for name, pattern in _RARE_CLASS_PATTERNS.items()
        }
        common = {
            "blank": parts["blank"],
            "lower": length(text) - parts["blank"] - rest_length,
        }
        return let(
            struct(*(value.alias(name) for name, value in (common | rare).items())),
            lambda counts: counts.withField(
                "other", rest_length - sum(counts[name] for name in rare)
            ),
        )

    def strip_common_classes(prefiltered: Column) -> Column:
        n_spaces = octet_length(text) - octet_length(_remove_spaces(text))
        n_whitespace = (
            n_spaces
            + octet_length(prefiltered)
            - octet_length(remove_whitespace(prefiltered))
        )
        rest = regexp_replace(prefiltered, _WHITESPACE_OR_LOWER_PATTERN, "")
        return struct(n_whitespace.alias("blank"), rest.alias("rest"))

    # An enumerated character class is a table lookup, much faster than a range or Unicode property.
    return let(
        let(regexp_replace(text, f"[ {ascii_lowercase}]+", ""), strip_common_classes),
        count_by_class,
    )


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""
    return let(
        sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        ),
    )


def count_repeated_words(words: Column, width: int) -> Column:
    """Count the words covered by any n-gram of ``width`` words that occurs more than once.

    Each n-gram is first hashed on every other word. Only n-grams that share a hash (most texts
    have none) are then materialised and compared, so the count is exact. ``words`` is read in a
    loop, so it must be bound with ``let``.
    """

    def hash_ngram(word: Column, i: Column) -> Column:
        return F.hash(word, *(get(words, i + offset) for offset in range(2, width, 2)))

    def build_ngram(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(2**32 - 1).cast("int")
        ngram = concat_ws(" ", F.slice(words, start + 1, width))
        return struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts, lambda start, i: least(get(starts, i + 1) - start, lit(width))
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        packed = transform(hashes, lambda x, i: shiftleft(x.cast("long"), 32) + i)
        candidates = _items_with_duplicate_keys(packed, lambda x: shiftright(x, 32))
        repeated = _items_with_duplicate_keys(
            transform(candidates, build_ngram), lambda x: x["window"]
        )
        exact_count = let(sort_array(repeated["start"]), count_covered_words)
        return when(count_duplicates(hashes) > 0, exact_count).otherwise(
            lit(0).cast("long")
        )

    first_words = F.slice(words, 1, greatest(size(words) - (width - 1), lit(0)))
    return let(transform(first_words, hash_ngram), count_from_hashes)

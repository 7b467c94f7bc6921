"""Word shingling and sketching, based on "Fast Similarity Sketching" (Dahlgaard et al., 2017).

Shingles are n-grams of ``width`` words with ASCII letters lowercased. A text with fewer words has
one shingle containing all of them.
"""

import math
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ticklake.llm.arrays import distinct, splitmix64_mix

_ROUND_SHIFT = np.uint64(48)
_EMPTY_BIN = np.iinfo(np.uint64).max


def _tokenize(text: str) -> list[bytes]:
    """Tokenize as bytes, so lowercasing and whitespace splitting apply only to ASCII."""
    return text.encode().lower().split()


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = _tokenize(text)
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Return a 64-bit hash of each distinct shingle."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, _tokenize(text)), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        hashes = splitmix64_mix(hashes[:-1]) + word_hashes[offset:]
    return distinct(hashes)


def similarity_sketch(items: np.ndarray, size: int) -> np.ndarray:
    """Build a sketch of ``size`` coordinates whose collision probability is the Jaccard index.

    Each round hashes every item to a bin, and each bin keeps the minimum hash from the first round
    that hits it. After ``size`` rounds, each further round targets a single bin, so any non-empty
    set fills all bins. The fraction of matching coordinates satisfies the same Chernoff bounds as
    independent MinHashes, at an expected cost of ``len(items) + size * log(size)``.
    """
    sketch = np.full(size, _EMPTY_BIN)
    rounds_per_batch = math.ceil(size * (math.log(size) + 2) / len(items))
    for start in range(0, 2 * size, rounds_per_batch):
        rounds = np.arange(
            start, min(start + rounds_per_batch, 2 * size), dtype=np.uint64
        )[:, None]
        hashes = splitmix64_mix(items ^ splitmix64_mix(rounds + np.uint64(1)))
        hashed_bins = (hashes.astype(np.uint32).astype(np.int64) * size) >> 32
        bins = np.where(rounds < size, hashed_bins, rounds.astype(np.int64) - size)
        values = (rounds << _ROUND_SHIFT) | (hashes >> (np.uint64(64) - _ROUND_SHIFT))
        np.minimum.at(sketch, bins.ravel(), values.ravel())
        if sketch.max() < _EMPTY_BIN:
            break
    return sketch


def banded_sketch(text: Column, width: int, n_bands: int, band_size: int) -> Column:
    """Return a struct of ``n_shingles`` and per-band LSH ``buckets`` (empty if no shingles)."""

    @arrow_udf("n_shingles long, buckets array<long>")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        n_shingles = np.zeros(len(texts), np.int64)
        sketches = np.zeros((len(texts), n_bands * band_size), np.uint64)
        for row, value in enumerate(texts):
            hashes = shingle_hashes(value.as_py(), width)
            if len(hashes):
                n_shingles[row] = len(hashes)
                sketches[row] = similarity_sketch(hashes, n_bands * band_size)
        bucket_keys = np.arange(n_bands, dtype=np.uint64)
        for coordinates in np.split(sketches, band_size, axis=1):
            bucket_keys = splitmix64_mix(bucket_keys) + coordinates
        offsets = np.append(0, np.cumsum((n_shingles > 0) * n_bands))
        buckets = pa.ListArray.from_arrays(
            offsets, bucket_keys[n_shingles > 0].ravel().view(np.int64)
        )
        return pa.StructArray.from_arrays(
            [n_shingles, buckets], ["n_shingles", "buckets"]
        )

    return sketch_texts(text)


def hashed_shingles(text: Column, width: int) -> Column:
    """Compute ``shingle_hashes`` as an array column."""

    @arrow_udf("array<long>")
    def hash_texts(texts: pa.Array) -> pa.Array:
        hashes = [
            shingle_hashes(value.as_py(), width).view(np.int64) for value in texts
        ]
        return pa.array(hashes, pa.list_(pa.int64()))

    return hash_texts(text)


def are_similar(member: Column, pivot: Column, width: int, min_percent: int) -> Column:
    """Check for a Jaccard index of at least ``min_percent``, using exact shingles, not hashes."""

    @arrow_udf("boolean")
    def compare_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_pivot_shingles = lru_cache(maxsize=2)(partial(shingle_set, width=width))

        def is_similar(member_text: pa.Scalar, pivot_text: pa.Scalar) -> bool:
            left = shingle_set(member_text.as_py(), width)
            right = get_pivot_shingles(pivot_text.as_py())
            n_shared = len(left & right)
            return n_shared > 0 and 100 * n_shared >= min_percent * (
                len(left) + len(right) - n_shared
            )

        for members, pivots in batches:
            yield pa.array(list(map(is_similar, members, pivots)), pa.bool_())

    return compare_texts(member, pivot)

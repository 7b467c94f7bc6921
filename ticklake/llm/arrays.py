"""Vectorised text processing helpers that run on executors."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def code_points(strings: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pad each string with a space on both sides; return all code points and their string indices."""
    joined = f" {'  '.join(strings)} " if strings else ""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 2
    string_indices = np.repeat(np.arange(len(strings), dtype=np.uint32), lengths)
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), string_indices


def blocks(texts: pa.Array, max_rows: int, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices within both limits. A text over ``max_bytes`` gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_offset = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = int(
            np.clip(
                np.searchsorted(end_offsets, max_offset, "right"),
                start + 1,
                start + max_rows,
            )
        )
        yield texts[start:stop]
        start = stop


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Sorting is faster than the hash table in ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def nystrom_projection(gram: np.ndarray) -> np.ndarray:
    """Return the Nystrom projection from landmark kernel values to approximate kernel features.

    ``gram`` is the landmarks' kernel matrix. Components with near-zero eigenvalues are dropped.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    above_tolerance = eigenvalues > 1e-6 * eigenvalues.max()
    return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

"""Cache file listings so that the driver does not list an unchanged table again."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame


class ListingCache:
    """Cache of a table's file listings by format, enabled only while the table is locked."""

    def __init__(self) -> None:
        self._lock = Lock()
        self._kept: dict[str, DataFrame] | None = None

    def get(self, file_format: str, load: Callable[[], DataFrame]) -> DataFrame:
        # If a write invalidates the cache mid-load, the stale listing goes into the discarded dict.
        if (cache := self._kept) is None:
            return load()
        if file_format not in cache:
            cache[file_format] = load()
        return cache[file_format]

    @contextmanager
    def kept(self) -> Iterator[None]:
        """Enable caching within the block. The caller must hold the table's lock."""
        self._kept = {}
        try:
            yield
        finally:
            with self._lock:
                self._kept = None

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Invalidate the cache after a block that writes to the table, even if it fails midway."""
        try:
            yield
        finally:
            with self._lock:
                if self._kept is not None:
                    self._kept = {}

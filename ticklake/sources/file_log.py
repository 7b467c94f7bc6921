"""Detect files added to or removed from a table since a job last processed it."""

from pyspark.sql import DataFrame

from ticklake.session import checkpoint
from ticklake.sources.partitions import PartitionFilter
from ticklake.sources.table import Table, file_id


def filter_by_files(source_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return rows from the files in ``files_df``, adding ``file_id``. Other files are pruned."""
    return PartitionFilter(files_df, ["file_id"]).inside(
        source_df.select("*", file_id())
    )


class FileLog:
    """Diff the files of ``source`` against a job's ``state_table``, keyed by ``file_id``.

    No coordination with the writer of ``source`` is required. A rewrite appears as removed and
    added files, so jobs must tolerate duplicate rows. The read fails if a new file is deleted
    before it is read.
    """

    def __init__(self, source: Table, state_table: Table):
        self._source, self._notes = source, state_table
        state_table.recover()
        processed_df = (
            state_table.read().selectExpr("file_id", "true AS is_noted").distinct()
        )
        listed_df = source.files().selectExpr("file_id", "true AS is_listed")
        self._changes = checkpoint(
            listed_df.join(processed_df, "file_id", "full").filter(
                "is_listed IS NULL OR is_noted IS NULL"
            )
        )
        counts_df = self._changes.selectExpr("count(*)", "count(is_listed)")
        self._n_changes, self.n_new_files = counts_df.first()

    def new_rows(self, source_df: DataFrame | None = None) -> DataFrame:
        """Return the rows of the new files. Pass ``source_df`` to reuse its file listing."""
        if not self.n_new_files:
            return self._source.no_rows().selectExpr("*", "0L AS file_id")
        return filter_by_files(
            self._source.read() if source_df is None else source_df, self._changes
        )

    def commit(self, new_state_df: DataFrame | None = None) -> None:
        """Drop the state of removed files and record the new files (by default, only their IDs)."""
        if self._n_changes:
            if new_state_df is None:
                new_state_df = self._changes.filter("is_noted IS NULL").select(
                    "file_id"
                )
            if self._n_changes == self.n_new_files:
                self._notes.append(new_state_df.hint("rebalance"))
            else:
                retained_df = self._notes.read().join(
                    self._changes, "file_id", "left_anti"
                )
                self._notes.replace(
                    retained_df.unionByName(new_state_df).hint("rebalance")
                )

"""Read-only input for the named queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ticklake.operators.rates import get_latest_series
from ticklake.session import checkpoint, run_concurrently
from ticklake.sources import storage
from ticklake.sources.lake import Lake
from ticklake.sources.scratch import new_temp_dir
from ticklake.sources.table import Table


class Snapshot:
    """A flat directory of ``NAME.parquet`` tables, or the root of a lake.

    A snapshot is read-only. Jobs run on a new lake initialized from it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        if not storage.exists(spark, self.folder):
            raise FileNotFoundError(f"There is no folder {self.folder}.")

    def table(self, name: str) -> Table:
        lake_table = Lake(self.spark, self.folder).table(name)
        flat_path = f"{self.folder}/{name}.parquet"
        return lake_table.as_input(
            flat_path if storage.exists(self.spark, flat_path) else lake_table.path
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def silver(self) -> tuple[DataFrame, DataFrame]:
        """Return the silver trades and quotes."""
        return self.read("silver_trades"), self.read("silver_book_ticker")

    def rates(self) -> DataFrame:
        """Return the latest FX rate series, checkpointed so that it is decoded only once."""
        return checkpoint(get_latest_series(self.read("fx_responses")))

    def lake(self, reading: Sequence[str] = (), copying: Sequence[str] = ()) -> Lake:
        """Create a lake in the shared directory.

        Tables in ``reading`` are read in place; tables in ``copying`` are copied into the lake.
        """
        inputs = {name: self.table(name).path for name in reading}
        lake = Lake(self.spark, new_temp_dir(self.spark, "lake").path, inputs)
        existing_tables = [name for name in copying if self.table(name).exists()]
        copy_jobs = [
            partial(lake.table(name).append, self.read(name))
            for name in existing_tables
        ]
        run_concurrently(self.spark, copy_jobs)
        return lake

    def working_lake(self) -> Lake:
        """Create a lake ready to refresh, with read-only bronze and rates and a copy of silver."""
        return self.lake(
            reading=["bronze_trades", "bronze_book_ticker", "fx_responses"],
            copying=["silver_trades", "silver_book_ticker"],
        )

"""Intermediate tables for a job, stored in the cluster's shared directory until the job ends."""

from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from ticklake.session import shared_folder
from ticklake.sources.storage import OwnedPath, write_options


def new_temp_dir(spark: SparkSession, prefix: str) -> OwnedPath:
    """Return a unique temporary directory path that every executor can access."""
    return OwnedPath(spark, f"{shared_folder(spark)}/ticklake", prefix)


class ScratchSpace:
    """Context manager for temporary storage. Results of ``hold`` are readable until it exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_temp_dir(spark, "scratch")
        self._numbers = count()

    def hold(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet. The result survives executor loss and source changes."""
        path = f"{self._folder.path}/{next(self._numbers)}"
        df.write.options(**write_options(self._spark)).parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self._folder.remove()

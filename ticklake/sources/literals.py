"""Small typed DataFrames built in the JVM, without starting Python workers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_single_row_df(
    spark: SparkSession, schema: StructType, **values: object
) -> DataFrame:
    """Create a single-row DataFrame of literals. Columns without a value are null."""
    column_exprs = (
        f"CAST({f':{field.name}' if field.name in values else 'NULL'} AS {field.dataType.simpleString()})"
        for field in schema
    )
    return spark.sql(
        f"VALUES ({', '.join(column_exprs)}) AS one({', '.join(schema.names)})",
        args=values,
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_single_row_df(spark, schema).limit(0)

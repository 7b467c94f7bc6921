"""Cluster symbol-hours into market regimes, ordered from low to high volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    lit,
    stddev_pop,
    struct,
)

from ticklake.functions.stats import has_variance
from ticklake.models.evaluation import aggregate_hourly_trades
from ticklake.session import checkpoint

FEATURES = ("log_range", "log_notional", "log_trades")


def find_regimes(trades: DataFrame, n_regimes: int = 4, seed: int = 0) -> DataFrame:
    """Cluster standardised hourly features with k-means. Regime 0 has the lowest mean range."""
    hourly = checkpoint(
        aggregate_hourly_trades(trades).selectExpr(
            "symbol", "timestamp_millis(start) AS hour_start", *FEATURES
        )
    )
    moments = hourly.agg(
        *(
            struct(avg(name), stddev_pop(name), has_variance(col(name)))
            for name in FEATURES
        )
    ).first()
    standardised = [
        (col(name) - mean) / stddev
        for name, (mean, stddev, is_informative) in zip(FEATURES, moments, strict=True)
        if is_informative
    ]
    if not standardised:
        return hourly.withColumn("regime", lit(0))

    features = hourly.withColumn("features", array_to_vector(array(*standardised)))
    model = KMeans(
        k=n_regimes, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster"
    ).fit(features)
    clustered = model.transform(features)
    mean_ranges = (
        clustered.groupBy("cluster").agg(avg("log_range").alias("mean")).collect()
    )
    sorted_clusters = [
        row.cluster
        for row in sorted(mean_ranges, key=lambda row: (row.mean, row.cluster))
    ]
    regime = array_position(lit(sorted_clusters), col("cluster")) - 1
    return clustered.select(*hourly.columns, regime.cast("int").alias("regime"))

"""Compare the skew-resistant operators with sequential reference implementations."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import create_df, values
from ticklake.functions.epoch import HOUR
from ticklake.operators import series
from ticklake.operators.quantiles import exact_quantiles
from ticklake.operators.rows import explode_range
from ticklake.schemas import LONG, STRING, struct

POINTS_SCHEMA = struct(key=STRING, time=LONG, id=LONG, value=LONG)


def make_measures():
    return {
        "total": series.running_sum("value"),
        "remaining": series.reverse_running_sum("value"),
        "highest": series.running_max("value"),
        "lowest": series.running_min("value"),
        "forward": series.forward_fill("value"),
        "backward": series.backward_fill("value"),
        "previous": series.previous_value("value"),
        "following": series.next_value("value"),
    }


def compute_expected_measures(points):
    def accumulate_non_null(items, combine):
        return list(
            accumulate(
                items,
                lambda acc, x: (
                    x if acc is None else acc if x is None else combine(acc, x)
                ),
            )
        )

    results = []
    for key in {point["key"] for point in points}:
        group = sorted(
            (point for point in points if point["key"] == key),
            key=lambda point: (point["time"], point["id"]),
        )
        group_values = [point["value"] for point in group]
        forward_filled = accumulate_non_null(group_values, lambda _, x: x)
        backward_filled = accumulate_non_null(group_values[::-1], lambda _, x: x)[::-1]
        results += zip(
            [point["id"] for point in group],
            accumulate_non_null(group_values, int.__add__),
            accumulate_non_null(group_values[::-1], int.__add__)[::-1],
            accumulate_non_null(group_values, max),
            accumulate_non_null(group_values, min),
            forward_filled,
            backward_filled,
            [None, *forward_filled[:-1]],
            [*backward_filled[1:], None],
            strict=True,
        )
    return sorted(results)


def generate_random_points(seed, times, null_share):
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot", "hot", "é", str(rng.randrange(500))]),
            "time": time,
            "id": point_id,
            "value": None if rng.random() < null_share else rng.randrange(-50, 50),
        }
        for point_id, time in enumerate(rng.sample(times, len(times)))
    ]


@pytest.mark.parametrize("null_share", [0.2, 0.995])
def test_scan_matches_sequential_reference(spark, null_share):
    points = generate_random_points(1, [7] * 1500 + list(range(-750, 750)), null_share)
    result_df = series.scan(
        create_df(spark, POINTS_SCHEMA, points),
        ["key"],
        ["time", "id"],
        **make_measures(),
    )
    assert values(result_df, "id", *make_measures()) == compute_expected_measures(
        points
    )


def test_scan_periods_matches_sequential_reference(spark):
    points = generate_random_points(2, [hour * HOUR for hour in range(-300, 300)], 0.9)
    result_df = series.scan_periods(
        create_df(spark, POINTS_SCHEMA, points), ["key"], "time", **make_measures()
    )
    assert values(result_df, "id", *make_measures()) == compute_expected_measures(
        points
    )


@pytest.mark.parametrize(
    "hot_id", ["id", "0L"], ids=["one millisecond", "exact copies"]
)
def test_scan_distributes_hot_key_across_partitions(spark, hot_id):
    row_count = 200_000
    df = spark.range(row_count).selectExpr(
        "if(id % 2 = 0, 0, id % 99) AS key",
        "if(id % 2 = 0, 5, id) AS time",
        f"if(id % 2 = 0, {hot_id}, id) AS id",
    )
    result_df = series.scan(
        df, ["key"], ["time", "id"], before=series.previous_value("id")
    )
    partition_sizes = values(result_df.groupBy(spark_partition_id()).count(), "count")
    assert max(partition_sizes) < row_count / 5
    assert sum(partition_sizes) == row_count


def test_duplicates_spanning_partitions_are_each_counted_once(spark):
    df = spark.range(5_000).selectExpr("0 AS key", "if(id < 4000, 4500, id) AS time")
    result_df = series.scan(df, ["key"], ["time"], number=series.running_sum(lit(1)))
    assert values(result_df, "number") == list(range(1, 5_001))


def test_exact_quantiles_match_numpy(spark):
    points = generate_random_points(4, list(range(3000)), 0)
    probabilities = {"least": 0, "median": 0.5, "tail": 0.95, "most": 1}
    quantiles = exact_quantiles(
        create_df(spark, POINTS_SCHEMA, points), ["key"], "value", probabilities
    )
    for key, count, *actual in quantiles.collect():
        group_values = [point["value"] for point in points if point["key"] == key]
        assert count == len(group_values)
        assert actual == pytest.approx(
            np.quantile(group_values, list(probabilities.values()))
        )


def test_explode_range_expands_long_ranges_and_drops_empty_ranges(spark):
    bounds = spark.sql("VALUES (-5, 25000), (3, 2), (1, NULL) AS bounds(low, high)")
    exploded_df = explode_range(bounds, "number", col("low"), col("high"), tasks=3)
    assert values(exploded_df, "number") == list(range(-5, 25_001))

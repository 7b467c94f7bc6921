"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from tests.support import NOON, data_dir, create_df, trade
from ticklake.operators.merging import compute_covering_ranges, match_stored
from ticklake.operators.rows import broadcast_if_small
from ticklake.operators.ticks import TRADES
from ticklake.plans.catalog import get_named_queries
from ticklake.session import session_setting
from ticklake.sources.snapshot import Snapshot


@pytest.fixture
def explain(spark, capsys):
    """Yield a physical plan formatter, with auto-broadcast disabled to simulate large tables."""

    def get_plan(query):
        query = (
            get_named_queries()[query](spark, data_dir("sf0.001"))
            if isinstance(query, str)
            else query
        )
        capsys.readouterr()
        query.explain("formatted")
        return capsys.readouterr().out

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield get_plan


def get_plan_nodes(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", ["trade_validate", "quote_validate", "ohlcv_1m"])
def test_payload_is_parsed_once_without_python_udfs(explain, name):
    plan = explain(name)
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "trade_quote_asof",
        "running_vwap",
        "time_weighted_spread",
        "trade_id_gaps",
        "consumer_lag_history",
    ],
)
def test_ordered_queries_avoid_joins_and_single_partition_shuffles(explain, name):
    plan = explain(name)
    assert not [
        node for node in get_plan_nodes(plan) if "Join" in node or "Cartesian" in node
    ]
    assert "SinglePartition" not in plan


def test_fx_asof_join_uses_broadcast_hash_join(explain):
    assert [
        node for node in get_plan_nodes(explain("fx_asof_join")) if "Join" in node
    ] == ["BroadcastHashJoin"]


def test_candle_aggregation_does_not_sort_trades(explain):
    nodes = get_plan_nodes(explain("candle_resample"))
    assert nodes[: nodes.index("Exchange")] == ["Scan", "Project", "HashAggregate"]


def test_largest_trades_applies_group_limit_before_shuffle(explain):
    nodes = get_plan_nodes(explain("largest_trades"))
    assert nodes.index("WindowGroupLimit") < nodes.index("Exchange")


def test_scans_use_column_pruning_and_predicate_pushdown(explain):
    assert (
        "ReadSchema: struct<trade_id:bigint,symbol:string,trade_timestamp:bigint>"
        in explain("trade_id_gaps")
    )
    assert "EqualTo(kline_interval,1m)" in explain("kline_range")


def test_merge_pushes_down_id_range_predicates(spark, explain):
    table = Snapshot(spark, data_dir("sf0.001")).table("silver_trades")
    incoming_df = create_df(
        spark, table.stored_schema, [trade(i, NOON) for i in (5, 6, 7, 900)]
    )
    plan = explain(match_stored(TRADES, table.read(extras=True), incoming_df, 4))
    assert "GreaterThanOrEqual(trade_id,5),LessThanOrEqual(trade_id,7)" in plan


def test_excess_ranges_are_merged_across_smallest_gaps():
    assert compute_covering_ranges([-9, 1, 2, 5, 100], 3) == [
        (-9, -9),
        (1, 5),
        (100, 100),
    ]
    assert compute_covering_ranges([4], 3) == [(4, 4)]


def test_broadcast_if_small_respects_row_limit(spark, explain):
    def get_join_plan_nodes(max_rows):
        return get_plan_nodes(
            explain(
                spark.range(50).join(
                    broadcast_if_small(spark.range(10), max_rows), "id"
                )
            )
        )

    assert "BroadcastHashJoin" in get_join_plan_nodes(10)
    assert "BroadcastHashJoin" not in get_join_plan_nodes(9)

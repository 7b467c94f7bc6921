import inspect

import pytest

from tests.support import (
    make_bronze_row,
    make_fx_response,
    trade_json,
    values,
    write_snapshot,
)
from ticklake import cli
from ticklake.plans.catalog import get_named_queries


def test_refresh_job_builds_queryable_lake(spark, lake, tmp_path):
    input_dir = write_snapshot(
        tmp_path,
        bronze_trades=[make_bronze_row(trade_json())],
        fx_responses=[make_fx_response(None)],
    )
    cli.main(
        ["refresh", "--lake", lake.root, "--default-rate", "4", "--retries", "0"]
        + ["--rates", f"{input_dir}/fx_responses.parquet"]
        + ["--input", "bronze_trades", f"{input_dir}/bronze_trades.parquet"]
    )
    assert values(lake.fact_ohlcv_1m.read(), "close_brl") == [40.0]
    assert values(lake.run_ledger.read(), "outcome") == ["success"] * 4

    output_dir = str(tmp_path / "result")
    cli.main(
        [
            "query",
            "candle_resample",
            "--data",
            lake.root,
            "--intervals",
            "4h",
            "--output",
            output_dir,
        ]
    )
    assert values(spark.read.parquet(output_dir), "candle_interval", "volume") == [
        ("4h", 2.0)
    ]


@pytest.mark.parametrize(
    "arguments", [[], ["query"], ["refresh"], ["query", "value_at_risk"]]
)
def test_help_prints_usage(arguments, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([*arguments, "--help"])
    assert "usage: ticklake" in capsys.readouterr().out


def test_every_setting_matches_a_job_or_query_parameter():
    functions = [*cli.JOBS.values(), *get_named_queries().values()]
    assert set(cli.SETTINGS) <= {
        name for func in functions for name in inspect.signature(func).parameters
    }

"""Run a job on a lake, or a named query on a lake or snapshot."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ticklake.jobs import (
    alerting,
    backfill,
    compaction,
    gates,
    refresh,
    reporting,
    silver,
)
from ticklake.jobs.ledger import Ledger
from ticklake.jobs.restatement import restate_rates
from ticklake.operators.monitoring import HOURLY_PRICE, committed_positions
from ticklake.plans.catalog import get_named_queries
from ticklake.session import session_builder
from ticklake.sources.lake import Lake
from ticklake.streaming.bronze import ingest_bronze, replay_dead_letters
from ticklake.streaming.closed_candles import emit_closed_candles
from ticklake.streaming.end_to_end import feed_to_gold
from ticklake.streaming.feed import publish_feed
from ticklake.streaming.price_board import maintain_price_board
from ticklake.streaming.silence import watch_for_silence
from ticklake.streaming.silver import follow_bronze
from ticklake.streaming.spread_windows import maintain_spread_windows
from ticklake.streaming.trade_matches import match_trades

JOBS: dict[str, Callable] = {
    "publish-feed": publish_feed,
    "ingest-bronze": ingest_bronze,
    "replay-dead-letters": replay_dead_letters,
    "refresh": refresh.refresh_lake,
    "refresh-silver": refresh.refresh_silver,
    "refresh-gold": refresh.refresh_gold,
    "follow-bronze": follow_bronze,
    "feed-to-gold": feed_to_gold,
    "check-bronze": gates.check_bronze,
    "check-silver": gates.check_silver,
    "collect-alerts": alerting.collect_alerts,
    "compact-bronze": compaction.compact_bronze,
    "restate-rates": restate_rates,
    "trade-versions": silver.publish_trade_versions,
    "load-klines": backfill.load_klines,
    "backfill-candles": backfill.backfill_candles,
    "dim-symbol": reporting.publish_symbols,
    "dim-date": reporting.publish_calendar,
    "export-candles": reporting.export_candles,
    "closed-candles": emit_closed_candles,
    "price-board": maintain_price_board,
    "silence-alerts": watch_for_silence,
    "spread-windows": maintain_spread_windows,
    "trade-matches": match_trades,
}

# Any job or query parameter listed here is exposed as a CLI flag.
SETTINGS: dict[str, dict] = {
    "count": {"type": int, "help": "how many to list"},
    "decay": {"type": float, "help": "weight of the previous variance"},
    "default_rate": {
        "type": float,
        "help": "BRL per USD while there is no official rate",
    },
    "delay_ms": {
        "type": int,
        "help": "how late a trade may be ingested and still count",
    },
    "end_time": {"type": int, "help": "last open time in epoch ms; 0 for no bound"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '2 seconds'"
    },
    "from_bronze": {
        "action": "store_true",
        "help": "read ticks as they land, not from silver",
    },
    "full": {
        "action": "store_true",
        "help": "process all history, not only what is new",
    },
    "gate": {
        "choices": ["off", "report", "strict"],
        "help": "quality checks between layers",
    },
    "hourly_price": {"type": float, "help": "what an hour of compute costs"},
    "interval": {"help": "candle interval, such as 1m or 4h"},
    "intervals": {"nargs": "+", "help": "candle intervals, such as 15m 1h"},
    "kafka_servers": {"help": "use this broker as the message log"},
    "keys": {"nargs": "+", "help": "the columns that identify a trade"},
    "limit": {"type": int, "help": "the most candles per symbol"},
    "limit_ms": {"type": int, "help": "the longest silence that raises no alert"},
    "look_back_ms": {"type": int, "help": "how long before a trade a quote may be"},
    "max_delay_ms": {"type": int, "help": "the longest delay that passes the check"},
    "max_files": {"type": int, "help": "the most files in a batch"},
    "minutes": {"type": int, "help": "the length of a window"},
    "retries": {"type": int, "help": "further attempts after a failure"},
    "retry_delay_seconds": {"type": float, "help": "the pause before another attempt"},
    "start_time": {"type": int, "help": "first open time in epoch ms; 0 for no bound"},
    "strict": {"action": "store_true", "help": "fail if a check fails"},
    "symbols": {"help": "comma-separated symbols"},
    "target_bytes": {"type": int, "help": "the file size to aim for"},
    "threshold": {"type": float, "help": "the relative deviation to flag"},
    "with_gold": {
        "action": "store_true",
        "help": "also correct the facts that are touched",
    },
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ticklake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job, _run_job)
        command.add_argument("--lake", required=True, help="path or URI of the lake")
        command.add_argument(
            "--rates", help="landed rate responses, if they are not in the lake"
        )
        command.add_argument(
            "--input",
            nargs=2,
            action="append",
            default=[],
            metavar=("TABLE", "PATH"),
            help="read a table from elsewhere",
        )
        command.add_argument(
            "--no-look-ahead",
            dest="look_ahead",
            action="store_false",
            help="convert days before the first official rate at the default rate",
        )
        command.add_argument(
            "--global-ids",
            action="store_true",
            help="merge ticks on their id alone, for feeds that number them across symbols",
        )
        parameters = inspect.signature(job).parameters
        if "runner" in parameters:
            if "hourly_price" not in parameters:
                command.add_argument("--hourly-price", **SETTINGS["hourly_price"])
            command.set_defaults(hourly_price=HOURLY_PRICE)
        if "start_positions" in parameters:
            command.add_argument(
                "--take-over", help="start at the offsets committed in this table"
            )

    query_parser = subparsers.add_parser("query", help="Run a named query.")
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in get_named_queries().items():
        command = _add_command(query_subparsers, name, function, _run_query)
        command.add_argument(
            "--data", required=True, help="a lake, or a folder of NAME.parquet"
        )
        command.add_argument(
            "--output", help="write Parquet to this new folder instead of printing"
        )
    return parser


def _add_command(
    subparsers, name: str, function: Callable, handler: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    parameters = inspect.signature(function).parameters
    settings = [setting for setting in parameters if setting in SETTINGS]
    for setting in settings:
        flag = "--" + setting.replace("_", "-")
        command.add_argument(
            flag, default=parameters[setting].default, **SETTINGS[setting]
        )
    command.set_defaults(run=handler, function=function, settings=settings)
    return command


def _run_job(spark: SparkSession, given: argparse.Namespace, settings: dict) -> None:
    inputs = dict(given.input) | ({"fx_responses": given.rates} if given.rates else {})
    lake = Lake(spark, given.lake, inputs, given.look_ahead, given.global_ids)
    if "runner" in inspect.signature(given.function).parameters:
        settings["runner"] = Ledger(lake, given.hourly_price).run
    if getattr(given, "take_over", None):
        commits_df = spark.read.schema(lake.offset_commits.schema).parquet(
            given.take_over
        )
        settings["start_positions"] = committed_positions(commits_df)
    result = given.function(lake, **settings)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)


def _run_query(spark: SparkSession, given: argparse.Namespace, settings: dict) -> None:
    result_df = given.function(spark, given.data, **settings)
    if given.output:
        result_df.write.parquet(given.output)
    else:
        result_df.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticklake").setLevel(logging.INFO)
    spark = session_builder(f"ticklake {args.function.__name__}").getOrCreate()
    args.run(spark, args, {name: getattr(args, name) for name in args.settings})

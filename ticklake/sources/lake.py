"""Storage paths, schemas and partitioning for the tables in the data lake."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from ticklake import schemas
from ticklake.schemas import LONG, STRING, struct
from ticklake.sources import lock
from ticklake.sources.table import Table

_DAILY_PARTITION_COLUMNS = ("symbol", "partition_date")
_HOURLY_PARTITION_COLUMNS = (*_DAILY_PARTITION_COLUMNS, "partition_hour")

# Tables with many files that are written only by the holder of the corresponding lock.
_LOCKED_TABLES_BY_KIND = {
    "trades": ("silver_trades", "fact_ohlcv_1m"),
    "book_ticker": ("silver_book_ticker", "fact_market_metrics"),
}


class Lake:
    """Catalog of the tables under ``root``, a path or URI on any file system Spark can write to.

    ``inputs`` maps table attribute names to external Parquet paths. Those tables are read-only.
    Dates before the first official FX rate are backfilled with that rate, or with the default
    rate if ``look_ahead`` is false. Tick IDs are scoped per symbol unless ``global_ids`` is true,
    in which case a tick replaces any existing tick with the same ID, regardless of symbol.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inputs: Mapping[str, str] | None = None,
        look_ahead: bool = True,
        global_ids: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.look_ahead = look_ahead
        self.global_ids = global_ids
        self.lease_ms = lock.LEASE_MS
        self._leases: list[lock.Lease] = []
        table = self._table

        self.feed_frames = table("landing/feed_frames", schemas.FEED_FRAMES)
        self.fx_responses = table("landing/fx_responses", schemas.FX_RESPONSES)
        self.kline_pages = table("landing/kline_pages", schemas.KLINE_PAGES)
        self.job_runs = table("landing/job_runs", schemas.JOB_RUNS)

        self.log_records = table("log/records", schemas.LOG_RECORDS, ["topic"])
        self.offset_commits = table("log/offset_commits", schemas.OFFSET_COMMITS)

        # Compaction stores each row's original landing time, which the new file does not reflect.
        lineage_schema = struct(topic=STRING, landed_timestamp=LONG)
        bronze = partial(
            table,
            schema=schemas.BRONZE,
            partition_by=_HOURLY_PARTITION_COLUMNS,
            extras=lineage_schema,
        )
        self.bronze_trades = bronze("bronze/trades")
        self.bronze_book_ticker = bronze("bronze/book_ticker")
        self.bronze_unknown = bronze("bronze/unknown")
        self.dead_letters = table(
            "bronze/dead_letters",
            schemas.DEAD_LETTERS,
            ["failed_date"],
            file_format="json",
        )

        silver = partial(
            table, partition_by=_DAILY_PARTITION_COLUMNS, extras=schemas.ARRIVAL
        )
        self.silver_trades = silver(
            "silver/trades", schemas.SILVER_TRADES, sort_by=["trade_id"]
        )
        self.silver_book_ticker = silver(
            "silver/book_ticker", schemas.SILVER_QUOTES, sort_by=["update_id"]
        )
        quarantine = partial(
            table,
            schema=schemas.QUARANTINE,
            partition_by=["ingestion_date"],
            extras=struct(ingestion_date=STRING),
        )
        self.quarantine_trades = quarantine("silver/quarantine_trades")
        self.quarantine_book_ticker = quarantine("silver/quarantine_book_ticker")
        self.deferred_trades = table("silver/deferred_trades", schemas.ARRIVED_TRADES)
        self.klines = table(
            "silver/klines",
            schemas.KLINES,
            ["open_week"],
            sort_by=["kline_interval", "symbol", "open_time"],
            extras=struct(open_week=LONG),
        )
        self.trade_versions = table("silver/trade_versions", schemas.TRADE_VERSIONS)

        self.fact_ohlcv_1m = table(
            "gold/fact_ohlcv_1m",
            schemas.CANDLES,
            ["symbol", "trade_month"],
            sort_by=["trade_dt"],
            extras=struct(origin=STRING, trade_month=STRING),
        )
        self.fact_market_metrics = table(
            "gold/fact_market_metrics", schemas.MARKET_METRICS, _DAILY_PARTITION_COLUMNS
        )
        self.dim_symbol = table("gold/dim_symbol", schemas.DIM_SYMBOL)
        self.dim_date = table("gold/dim_date", schemas.DIM_DATE)
        self.candle_series = table(
            "exports/candle_series", schemas.CANDLE_SERIES, sort_by=["series_position"]
        )

        by_batch = partial(
            table, partition_by=["batch_id"], extras=struct(batch_id=LONG)
        )
        self.closed_candles = by_batch("live/closed_candles", schemas.USD_CANDLES)
        self.late_trades = by_batch("live/late_trades", schemas.ARRIVED_TRADES)
        self.price_board = table("live/price_board", schemas.PRICE_BOARD)
        self.silences = table("live/silences", schemas.SILENCES)
        self.silence_alerts = table("live/silence_alerts", schemas.SILENCE_ALERTS)
        by_hour = partial(table, partition_by=["hour"], extras=struct(hour=LONG))
        self.spread_windows = by_hour("live/spread_windows", schemas.SPREAD_WINDOWS)
        self.trade_matches = by_hour("live/trade_matches", schemas.TRADE_MATCHES)

        self.alerts = table("ops/alerts", schemas.ALERTS, ["alert_type"])
        self.run_ledger = table("ops/run_ledger", schemas.RUN_LEDGER)
        self.run_attempts = table("ops/run_attempts", schemas.RUN_ATTEMPTS)
        self.candle_changes = table("ops/candle_changes", schemas.CANDLE_CHANGES)
        self.restatements = table("ops/restatements", schemas.RESTATEMENTS)
        self.model_scores = table("ops/model_scores", schemas.MODEL_SCORES)

        self.merged_trades = table("state/merged_trades", schemas.FILES)
        self.merged_book_ticker = table("state/merged_book_ticker", schemas.FILES)
        self.decoded_pages = table("state/decoded_pages", schemas.FILES)
        self.index_trades = table("state/index_trades", schemas.TICK_EXTENTS)
        self.index_book_ticker = table("state/index_book_ticker", schemas.TICK_EXTENTS)
        self.applied_rates = table("state/applied_rates", schemas.FX_RATES)
        self.stale_candles = table("state/stale_candles", schemas.STALE_CANDLES)
        self.stale_metrics = table("state/stale_metrics", schemas.STALE_METRICS)
        self.open_trades = table("state/open_trades", schemas.ARRIVED_TRADES)
        self.closings = table("state/closings", schemas.CLOSINGS)

        for name, path in (inputs or {}).items():
            setattr(self, name, self.table(name).as_input(path))

    def _table(
        self,
        relative_path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        **options,
    ) -> Table:
        path = f"{self.root}/{relative_path}"
        return Table(
            self.spark,
            path,
            schema,
            partition_by,
            guard=self._require_leases,
            **options,
        )

    def _require_leases(self) -> None:
        for lease in list(self._leases):
            lease.require()

    def seen_by(self, view: str, tick_kind: str) -> Table:
        """Return the snapshot of a silver table's index as of a live view's last update."""
        return self._table(f"state/seen_by_{view}/{tick_kind}", schemas.TICK_EXTENTS)

    def table(self, name: str) -> Table:
        """Look up a table by its attribute name."""
        table = getattr(self, name, None)
        if not isinstance(table, Table):
            raise KeyError(f"A lake has no table named {name!r}.")
        return table

    def checkpoint(self, stream: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/checkpoints/{stream}"

    @contextmanager
    def exclusive(self, *lock_names: str, wait: bool = False) -> Iterator[None]:
        """Acquire the named write locks. If another run holds one, block if ``wait``, else raise.

        By default, acquire the refresh locks, which cover all of silver and gold. This raises only
        if another refresh is running, and waits for streaming jobs, which lock those tables
        briefly. If a lease is not renewed in time, writes to every table in this lake fail until
        the context exits.
        """
        refresh_locks = {"refresh": wait, "trades": True, "book_ticker": True}
        requested_locks = dict.fromkeys(lock_names, wait) or refresh_locks
        with ExitStack() as stack:
            for lock_name, should_wait in requested_locks.items():
                lock_dir = f"{self.root}/locks/{lock_name}"
                write_lock = lock.exclusive(
                    self.spark, lock_dir, should_wait, self.lease_ms
                )
                lease = stack.enter_context(write_lock)
                self._leases.append(lease)
                stack.callback(self._leases.remove, lease)
                for table in map(self.table, _LOCKED_TABLES_BY_KIND.get(lock_name, ())):
                    if not table.read_only:
                        stack.enter_context(table.listings.kept())
            yield

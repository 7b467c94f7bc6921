"""Publish the symbol and date dimensions and the candle export used by dashboards."""

from ticklake.jobs.exchange_rates import load_rates
from ticklake.operators import candles, dimensions
from ticklake.sources.lake import Lake


def publish_symbols(lake: Lake) -> None:
    """Rebuild the symbol dimension."""
    with lake.exclusive():
        trades_df = lake.silver_trades.read()
        quotes_df = lake.silver_book_ticker.read()
        lake.dim_symbol.replace(dimensions.build_symbol_dimension(trades_df, quotes_df))


def publish_calendar(lake: Lake) -> None:
    """Rebuild the date dimension."""
    with lake.exclusive():
        trades_df = lake.silver_trades.read()
        quotes_df = lake.silver_book_ticker.read()
        lake.dim_date.replace(
            dimensions.build_date_dimension(trades_df, quotes_df, load_rates(lake))
        )


def export_candles(lake: Lake) -> None:
    """Overwrite the candle export, sorted by symbol and time when read in file name order."""
    with lake.exclusive():
        series_df = candles.with_series_position(
            candles.build_candles(lake.silver_trades.read())
        )
        lake.candle_series.replace(
            series_df, lambda df: df.repartitionByRange("series_position")
        )

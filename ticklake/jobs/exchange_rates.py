"""Load the official USD/BRL exchange rates."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from ticklake.functions import epoch
from ticklake.jobs.alerting import raise_alert
from ticklake.operators import alerts, rates
from ticklake.session import checkpoint
from ticklake.sources.lake import Lake
from ticklake.sources.literals import no_rows
from ticklake.sources.table import Table

logger = logging.getLogger(__name__)


def load_rates(lake: Lake, default_rate: float = rates.DEFAULT_RATE) -> DataFrame:
    """Return the latest rate series, checkpointed so it is decoded only once.

    If no valid series exists, record an alert and fall back to ``default_rate``.
    """
    rates_df = checkpoint(
        rates.get_latest_series(_read_if_available(lake.fx_responses), default_rate)
    )
    first_row = rates_df.first()
    if first_row is None or first_row.is_fallback:
        date = epoch.today() if first_row is None else first_row.exchange_date
        message = (
            f"No usable USD/BRL series on {date}; converting at {default_rate:.2f}."
        )
        raise_alert(lake, alerts.RATE_FALLBACK, alerts.RATE_SUBJECT, date, message)
    return rates_df


def _read_if_available(source: Table) -> DataFrame:
    """Read ``source``, or return an empty DataFrame if its files cannot be listed.

    A listing failure is treated as an outage. Unreadable files still fail the job.
    """
    try:
        return source.read()
    except Py4JJavaError as error:
        logger.warning("Cannot reach %s: %s", source.path, error.java_exception)
        return no_rows(source.spark, source.schema)

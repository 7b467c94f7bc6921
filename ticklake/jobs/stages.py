"""Refresh pipeline stages and their run metrics."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from ticklake.sources.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageReport:
    """Metrics for one stage run. For a merge, ``rows_read`` is the sum of the next four counts."""

    skipped: bool = False
    rows_read: int = 0
    rows_rejected: int = 0
    duplicates_removed: int = 0
    keys_matched: int = 0
    keys_inserted: int = 0
    facts_written: int = 0
    bytes_read: int = field(default=0, compare=False)


@dataclass(frozen=True)
class Stage:
    """A step whose ``work`` builds ``target`` from ``source`` and may write ``side_outputs``."""

    name: str
    source: Table
    target: Table
    work: Callable[[], StageReport]
    side_outputs: Sequence[Table] = ()

    def run(self) -> StageReport:
        report = self.work()
        if report.skipped:
            logger.warning(
                "Skipped %s: %s has no new rows.", self.name, self.source.path
            )
        else:
            logger.info("Finished %s: %s", self.name, report)
        return report


# Hook that wraps stage execution, for example to collect metrics.
StageRunner = Callable[[Stage], StageReport]

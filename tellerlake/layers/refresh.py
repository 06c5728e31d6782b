"""Find unprocessed source batches for derived tables, and run and log their refreshes."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from secrets import randbits
from typing import NamedTuple

import pyarrow as pa

from tellerlake.schema.tables import REFRESH_LOG
from tellerlake.session import run_concurrently
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse


class Backlog(NamedTuple):
    """Source batches to process, and whether the refresh is full or incremental."""

    batches: tuple[int, ...]
    full: bool


class Refresh(NamedTuple):
    """A refresh task for one table. `run` returns the number of rows written."""

    run: Callable[[], int]
    full: bool = False


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the log tables."""
    return datetime.now(UTC).replace(tzinfo=None)


def compute_backlog(
    source_batches: Sequence[int], target: Table, full: bool = False
) -> Backlog:
    """Determine which source batches the table's next refresh must process.

    Each batch of a derived table is numbered after the last source batch it includes. If the source
    starts above that high-water mark, it has since been replaced, and the table is rebuilt.
    """
    processed = target.batches()
    if full or not processed or all(batch > processed[-1] for batch in source_batches):
        return Backlog(tuple(source_batches), full=bool(source_batches))
    return Backlog(
        tuple(batch for batch in source_batches if batch > processed[-1]), full=False
    )


def run_refreshes(warehouse: Warehouse, *steps: Mapping[str, Refresh]) -> None:
    """Run steps in order, refreshing each step's tables concurrently. Log successes and failures."""
    entries = []

    def run_and_log(table_name: str, refresh: Refresh) -> None:
        started_at = utc_now()
        state = "FAILED"
        row_count = 0
        try:
            row_count = refresh.run()
            state = "SUCCEEDED"
        finally:
            is_noop = state == "SUCCEEDED" and not row_count
            action = "FULL" if refresh.full else "NO_DATA" if is_noop else "INCREMENTAL"
            entry = (
                randbits(63),
                table_name,
                state,
                action,
                started_at,
                utc_now(),
                row_count,
            )
            entries.append(dict(zip(REFRESH_LOG.names, entry, strict=True)))

    try:
        for step in steps:
            run_concurrently(
                warehouse.spark, [partial(run_and_log, *job) for job in step.items()]
            )
    finally:
        if entries:
            log_df = warehouse.spark.createDataFrame(
                pa.Table.from_pylist(entries), REFRESH_LOG.ddl
            )
            warehouse.table(REFRESH_LOG).append(log_df.coalesce(1))

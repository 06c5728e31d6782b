"""Streaming ingestion of extracts into bronze, with downstream silver and gold refreshes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerlake.layers.bronze import LOAD_FAILED, load_landing
from tellerlake.layers.gold import refresh_gold
from tellerlake.layers.silver import refresh_silver
from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.schema.declaration import TableSpec
from tellerlake.schema.star import GOLD_SOURCES
from tellerlake.schema.tables import BRONZE, FILE_KEY, LOAD_LOG, silver_spec
from tellerlake.sources.folders import Folder
from tellerlake.sources.json_files import STRICT_JSON, JsonFormat
from tellerlake.sources.landing import Landing, LandingFolder
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming import queries
from tellerlake.streaming.heartbeat import is_alive, start_heartbeat
from tellerlake.streaming.queries import (
    GOLD_LAG,
    INGEST_LAG,
    ON_DEMAND,
    SILVER_LAG,
    await_all,
)

_INGEST_QUERY_NAME = "ingest"


class IngestStatus(NamedTuple):
    """Whether ingestion is running in any session, and landing file counts by load status."""

    running: bool
    files: int
    ignored: int
    loaded: int
    failed: int
    waiting: int


def ingest(
    warehouse: Warehouse,
    landing: Landing,
    json_format: JsonFormat = STRICT_JSON,
    lag: str | None = INGEST_LAG,
) -> StreamingQuery:
    """Load each new file into bronze exactly once, even with duplicate or late notifications."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        with landing.announced(batch_df) as arrivals:
            load_landing(warehouse, landing, json_format, arrivals)

    query = queries.start(
        warehouse, _INGEST_QUERY_NAME, landing.arrivals(streaming=True), load_batch, lag
    )
    start_heartbeat(_heartbeat_marker(warehouse), query)
    return queries.TickingQuery(query) if isinstance(landing, LandingFolder) else query


def ingest_status(warehouse: Warehouse, landing: Landing) -> IngestStatus:
    """Return the status of the `ingest` query. A partially loaded file counts as loaded."""
    load_statuses = summarize(
        warehouse.table(LOAD_LOG).read(),
        FILE_KEY,
        is_loaded=f"bool_or(status != '{LOAD_FAILED}')",
    )
    files = landing.listing().withColumn("is_wanted", landing.wanted.matches())
    counts = summarize(
        files.join(load_statuses, list(FILE_KEY), "left"),
        files="count(*)",
        ignored="count_if(NOT is_wanted)",
        loaded="count_if(is_wanted AND is_loaded)",
        failed="count_if(is_wanted AND NOT is_loaded)",
        waiting="count_if(is_wanted AND is_loaded IS NULL)",
    )
    return IngestStatus(is_alive(_heartbeat_marker(warehouse)), *counts.first())


def _heartbeat_marker(warehouse: Warehouse) -> Folder:
    return Folder(
        warehouse.spark,
        f"{warehouse.path('checkpoints')}/{_INGEST_QUERY_NAME}-heartbeat",
    )


def start_silver_refresh(
    warehouse: Warehouse, lag: str | None = SILVER_LAG
) -> StreamingQuery:
    """Refresh silver whenever bronze has new data."""
    query_name, changes = _changes(warehouse, "silver", [BRONZE])
    return queries.start(
        warehouse, query_name, changes, lambda *_: refresh_silver(warehouse), lag
    )


def start_gold_refresh(
    warehouse: Warehouse, lag: str | None = GOLD_LAG
) -> StreamingQuery:
    """Refresh gold whenever an upstream silver table has new data."""
    query_name, changes = _changes(
        warehouse, "gold", [silver_spec(entity) for entity in GOLD_SOURCES]
    )
    return queries.start(
        warehouse, query_name, changes, lambda *_: refresh_gold(warehouse), lag
    )


def stream_warehouse(
    warehouse: Warehouse,
    landing: Landing,
    json_format: JsonFormat = STRICT_JSON,
    until_caught_up: bool = False,
    silver_lag: str = SILVER_LAG,
    gold_lag: str = GOLD_LAG,
) -> None:
    """Process each layer's backlog, then keep streaming unless `until_caught_up` is set."""
    await_all(ingest(warehouse, landing, json_format, ON_DEMAND))
    await_all(start_silver_refresh(warehouse, ON_DEMAND))
    await_all(start_gold_refresh(warehouse, ON_DEMAND))
    if not until_caught_up:
        await_all(
            ingest(warehouse, landing, json_format),
            start_silver_refresh(warehouse, silver_lag),
            start_gold_refresh(warehouse, gold_lag),
        )


def _changes(
    warehouse: Warehouse, layer: str, sources: Sequence[TableSpec]
) -> tuple[str, DataFrame]:
    """Return a query name and a stream that advances whenever a source table has new data.

    The stream only triggers the refresh. The backlog is derived from the stored tables' batch
    numbers, so streaming and batch runs can alternate on one warehouse. A replaced source has a
    new generation folder, which gives the query a new name and thus a new checkpoint.
    """
    tables = [warehouse.table(spec) for spec in sources]
    query_name = "-".join([layer, *(str(table.generation()) for table in tables)])
    return query_name, union_all(
        table.read_stream().select("batch") for table in tables
    )

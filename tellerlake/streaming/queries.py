"""Helpers to start and await a warehouse's streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerlake.sources.warehouse import Warehouse

# Trigger intervals for refreshing a table from its source. With ON_DEMAND as the lag, the query
# processes all available data and stops.
INGEST_LAG = "30 seconds"
SILVER_LAG = "10 minutes"
GOLD_LAG = "20 minutes"
ON_DEMAND = None


class TickingQuery(StreamingQuery):
    """A query whose source advances on every trigger, so Spark never considers it caught up."""

    def __init__(self, query: StreamingQuery) -> None:
        super().__init__(query._jsq)

    def processAllAvailable(self) -> None:
        """Wait for two batches to complete, since the first may have started before this call."""
        for _ in range(2):
            last_batch_id = self._last_batch()
            while self._last_batch() == last_batch_id:
                if self.awaitTermination(timeout=0.1):
                    return

    def _last_batch(self) -> int | None:
        progress = self._jsq.lastProgress()
        return None if progress is None else progress.batchId()


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    lag: str | None,
) -> StreamingQuery:
    """Start or resume the query `name`, storing its checkpoint alongside the warehouse's tables."""
    trigger = {"availableNow": True} if lag is ON_DEMAND else {"processingTime": lag}
    return (
        stream.writeStream.queryName(_checkpoint_path(warehouse, name))
        .option("checkpointLocation", _checkpoint_path(warehouse, name))
        .foreachBatch(apply_batch)
        .trigger(**trigger)
        .start()
    )


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active = list(queries)
        while active:
            active = [
                query for query in active if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def _checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.path('checkpoints')}/{name}"

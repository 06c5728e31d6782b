"""Heartbeats that let other sessions check whether a streaming query is running.

While the query runs, a thread keeps a marker folder's modification time slightly in the future. The
heartbeat is cleared when the query stops, or expires soon after its application dies.
"""

from __future__ import annotations

import time
from contextlib import suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tellerlake.sources.folders import Folder

_HEARTBEAT_INTERVAL_SECONDS = 15
_HEARTBEAT_TTL_SECONDS = 60

_OWN: dict[str, tuple[StreamingQuery, Thread]] = {}


def start_heartbeat(marker: Folder, query: StreamingQuery) -> None:
    """Start a thread that refreshes `marker` for as long as `query` runs."""

    def send_heartbeats() -> None:
        with suppress(StreamingQueryException):
            while not query.awaitTermination(_HEARTBEAT_INTERVAL_SECONDS):
                marker.set_time(time.time() + _HEARTBEAT_TTL_SECONDS)
        marker.set_time(0)

    _await_final_heartbeat(marker)
    marker.set_time(time.time() + _HEARTBEAT_TTL_SECONDS)
    thread = Thread(target=send_heartbeats, daemon=True)
    thread.start()
    _OWN[marker.path] = query, thread


def is_alive(marker: Folder) -> bool:
    """Return whether the marker's query is running in this or any other session."""
    _await_final_heartbeat(marker)
    return marker.time() > time.time()


def _await_final_heartbeat(marker: Folder) -> None:
    """If this process's query has stopped, wait for its heartbeat thread to clear the marker."""
    query, thread = _OWN.get(marker.path, (None, None))
    if query and not query.isActive:
        thread.join()

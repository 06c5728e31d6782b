"""Test that streams converge to the batch result regardless of arrival order or failure point."""

import time
from dataclasses import replace
from random import Random
from unittest.mock import Mock, patch

import pytest
from pyspark import TaskContext

from tellerlake.layers.bronze import read_load_outcomes
from tellerlake.layers.build import build_warehouse
from tellerlake.plans import streams
from tellerlake.schema.fields import TRANSACTION
from tellerlake.schema.tables import BRONZE, REFRESH_LOG, snapshot_spec
from tellerlake.sources import folder_source
from tellerlake.sources.landing import FileFilter, LandingFolder
from tellerlake.streaming import heartbeat, ingest
from tellerlake.streaming.queries import ON_DEMAND, await_all
from tellerlake.streaming.trends import read_trend, update_trend
from tests.support import (
    day,
    make_extract_json,
    create_dataframe,
    write_file_atomically,
    collect_sorted_rows,
)

# Map each job to the tables whose writes fail during the second and third deliveries, respectively.
FAILURE_CASES = {
    "warehouse_stream": ("silver_loans", "load_log"),
    "silver_stream_refresh": ("silver_wide_documents", "refresh_log"),
    "gold_stream_refresh": ("dim_branch", "refresh_log"),
    "monthly_txn_trends_stream": ("txn_trend_ledger", "txn_trend"),
    "risk_exposure_stream": ("risk_exposure_loans", "risk_exposure"),
}


def test_correction_retracts_extreme_amount_without_precision_loss(spark, warehouse):
    def apply_batch(batch_day, *changes):
        rows = [
            {
                "transaction_id": txn_id,
                "transaction_channel": channel,
                "transaction_amount": amount,
            }
            | {"index_record_ts": day(batch_day)}
            for txn_id, channel, amount in changes
        ]
        update_trend(
            warehouse, create_dataframe(spark, snapshot_spec(TRANSACTION), rows)
        )
        return collect_sorted_rows(
            read_trend(warehouse), "channel", "txn_count", "total_amount"
        )

    initial_trend = apply_batch(
        1, ("T1", "ATM", 0.1), ("T2", "ATM", 1e300), ("T3", "Web", 5.0)
    )
    corrected_trend = apply_batch(2, ("T2", "ATM", 0.2), ("T3", "POS", None))
    apply_batch(
        3,
        ("T1", "ATM", 1e32),
        ("T2", "ATM", 2e15),
        ("T3", "POS", -3e-300),
        ("T4", "POS", 0.0),
    )
    mixed_magnitude_trend = apply_batch(4, ("T1", "ATM", 5.0))

    assert initial_trend == [("ATM", 2, 1e300), ("Web", 1, 5.0)]
    assert corrected_trend == [("ATM", 2, 0.3), ("POS", 1, None)]
    assert mixed_magnitude_trend == [
        ("ATM", 2, 2_000_000_000_000_005),
        ("POS", 2, -3e-300),
    ]


def wait_until(condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "the streams did not catch up"
        time.sleep(0.5)


def test_running_streams_propagate_late_arriving_file_to_gold(
    spark, warehouse, tmp_path
):
    def get_customer_ids():
        return {
            id
            for (id,) in collect_sorted_rows(warehouse.star().customers, "customer_id")
        }

    landing_dir = tmp_path / "landing"
    landing = LandingFolder(spark, str(landing_dir), FileFilter(suffixes=(".json",)))
    write_file_atomically(
        landing_dir / "first.json", make_extract_json({"customer_id": "C1"}), day(300)
    )
    assert ingest.ingest_status(warehouse, landing) == (False, 1, 0, 0, 0, 1)

    queries = [
        ingest.ingest(warehouse, landing, lag="1 second"),
        ingest.start_silver_refresh(warehouse, "1 second"),
        ingest.start_gold_refresh(warehouse, "1 second"),
    ]
    try:
        wait_until(lambda: get_customer_ids() == {"C1"})
        write_file_atomically(
            landing_dir / "late.json", make_extract_json({"customer_id": "C2"}), day(1)
        )
        wait_until(lambda: get_customer_ids() == {"C1", "C2"})
        for query in queries:
            query.processAllAvailable()
        status = ingest.ingest_status(warehouse, landing)
    finally:
        for query in queries:
            query.stop()

    assert (status.running, status.loaded, status.waiting) == (True, 2, 0)
    assert warehouse.table(BRONZE).read().select("id").distinct().count() == 2
    refresh_log_df = (
        warehouse.table(REFRESH_LOG).read().filter("table_name = 'dim_customer'")
    )
    assert collect_sorted_rows(refresh_log_df, "refresh_action", "rows_changed") == [
        ("FULL", 1),
        ("INCREMENTAL", 1),
    ]


def test_stream_processes_hidden_empty_and_overwritten_files(
    spark, warehouse, tmp_path
):
    def ingest_available_files():
        await_all(ingest.ingest(warehouse, landing, lag=ON_DEMAND))
        return ingest.ingest_status(warehouse, landing)

    landing_dir = tmp_path / "landing"
    landing = LandingFolder(spark, str(landing_dir), FileFilter(suffixes=(".json",)))
    for name in ("ok.json", "_late.json", ".old/.copy.json", "notes.txt"):
        write_file_atomically(landing_dir / name, make_extract_json(), day(2))
    write_file_atomically(landing_dir / "empty.json", "", day(2))
    initial_status = ingest_available_files()
    write_file_atomically(landing_dir / "ok.json", make_extract_json({}), day(1))
    stopped_status = ingest.ingest_status(warehouse, landing)

    assert initial_status == ingest_available_files() == (False, 5, 1, 3, 1, 0)
    assert (stopped_status.loaded, stopped_status.waiting) == (2, 1)
    assert collect_sorted_rows(
        read_load_outcomes(warehouse), "_stg_file_name", "record_count", "reject_reason"
    ) == [
        (".old/.copy.json", 0, None),
        ("_late.json", 0, None),
        ("empty.json", None, "malformed"),
        ("ok.json", 0, None),
        ("ok.json", 1, None),
    ]


def test_nested_directory_listing_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    file_names = [
        f"raw-data/json/{month}/{n}.json" for month in range(8) for n in range(2)
    ]
    for name in file_names:
        write_file_atomically(tmp_path / name, make_extract_json(), day(1))
    original_list_folders = folder_source.list_folders

    def list_with_task_id_as_size(path, folders):
        for batch in original_list_folders(path, folders):
            task_ids = [TaskContext.get().taskAttemptId()] * len(batch)
            yield batch.from_pydict(
                batch.to_pydict() | {"size_bytes": task_ids}, batch.schema
            )

    monkeypatch.setattr(
        "tellerlake.sources.landing.list_folders", list_with_task_id_as_size
    )
    listed_files = collect_sorted_rows(
        LandingFolder(spark, str(tmp_path)).listing(), "file_name", "size_bytes"
    )

    assert [name for name, _ in listed_files] == file_names
    assert len({task_id for _, task_id in listed_files}) == min(
        8, spark.sparkContext.defaultParallelism
    )


def test_tick_source_advances_offset_without_landing_folder():
    reader = folder_source.TickDataSource({}).streamReader(None)

    assert reader.initialOffset() != reader.latestOffset() != reader.latestOffset()


def test_other_session_reports_ingestion_running_until_heartbeat_ends(
    spark, warehouse, tmp_path
):
    def is_reported_running(elapsed_seconds):
        mock_time = Mock(time=lambda: time.time() + elapsed_seconds)
        with patch.object(heartbeat, "_OWN", {}), patch.object(
            heartbeat, "time", mock_time
        ):
            return ingest.ingest_status(
                replace(warehouse, spark=spark.newSession()), landing
            )[0]

    landing = LandingFolder(spark, str(tmp_path / "not there yet"))
    query = ingest.ingest(warehouse, landing)
    try:
        assert is_reported_running(0) and not is_reported_running(600)
    finally:
        query.stop()

    assert not ingest.ingest_status(
        warehouse, landing
    ).running and not is_reported_running(0)


def test_streams_resume_after_batch_reload(spark, warehouse, tmp_path):
    stream_landing, batch_landing = (
        LandingFolder(spark, str(tmp_path / name), FileFilter()) for name in "ab"
    )
    write_file_atomically(
        tmp_path / "a" / "1.json", make_extract_json({"customer_id": "gone"}), day(1)
    )
    ingest.stream_warehouse(warehouse, stream_landing, until_caught_up=True)

    (tmp_path / "a" / "1.json").unlink()
    write_file_atomically(
        tmp_path / "b" / "2.json",
        make_extract_json({"customer_id": "reloaded"}),
        day(2),
    )
    build_warehouse(warehouse, batch_landing, reload=True)
    write_file_atomically(
        tmp_path / "a" / "3.json",
        make_extract_json({"customer_id": "streamed"}),
        day(3),
    )
    ingest.stream_warehouse(warehouse, stream_landing, until_caught_up=True)

    assert collect_sorted_rows(warehouse.star().customers, "customer_id") == [
        ("reloaded",),
        ("streamed",),
    ]

"""Test that tables larger than one bucket are written in parallel. All rows are synthetic."""

import re
from collections import Counter
from pathlib import Path
from unittest.mock import patch

import pytest

from tellerlake.legacy.wide import build_wide_rows
from tellerlake.plans.migration import silver_wide
from tellerlake.plans.streams import gold_stream_refresh, silver_stream_refresh
from tellerlake.plans.tables import fact_transactions
from tellerlake.plans.warehouse import gold_incremental_refresh, publish_views
from tellerlake.schema.fields import TRANSACTION
from tellerlake.schema.star import FACT_TRANSACTIONS, GOLD_SOURCES
from tellerlake.schema.tables import snapshot_spec
from tellerlake.session import with_settings
from tellerlake.sources import buckets
from tellerlake.sources.inputs import RAW_DOCUMENTS, Inputs
from tellerlake.sources.scratch import Workspace
from tellerlake.sources.table import Table
from tests.support import (
    append_part_file,
    day,
    make_document_row,
    make_extract_json,
    is_shuffled_before_reduction,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

NUM_TASKS = 8


@pytest.fixture(autouse=True)
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr("tellerlake.sources.table.SMALL_CHANGES_BYTES", 0)
    large_table_conf = {
        "spark.sql.shuffle.partitions": str(NUM_TASKS),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Provide a function that writes an input table just over one bucket in size and returns the data directory."""

    def write_input_table(spec, rows):
        append_part_file(tmp_path / "data", spec, rows)
        (part_file,) = Path(tmp_path, "data", f"{spec.name}.parquet").iterdir()
        monkeypatch.setattr(
            "tellerlake.sources.buckets.BYTES_PER_BUCKET", part_file.stat().st_size - 1
        )
        return str(tmp_path / "data")

    return write_input_table


def is_evenly_distributed(df):
    """Return whether every file holds less than twice the average row count per task."""
    rows_per_file = Counter(collect_sorted_rows(df, "input_file_name()")).values()
    return max(rows_per_file) < 2 * sum(rows_per_file) / NUM_TASKS


def make_large_customer_extract(customer_id, num_transactions):
    transactions = [{"transaction_id": f"t{n}"} for n in range(num_transactions)]
    loans = [{"loan_id": "l1"}, {"loan_id": "l2"}]
    return make_extract_json(
        {"customer_id": customer_id, "transactions": transactions, "loans": loans}
    )


def test_streamed_document_is_evenly_distributed_and_retracted_without_shuffle(
    spark, warehouse, deliver
):
    data_dir = deliver(
        RAW_DOCUMENTS,
        [make_document_row(1, day(1), make_large_customer_extract("old", 400))],
    )

    assert is_evenly_distributed(silver_stream_refresh(spark, data_dir, warehouse.root))

    append_part_file(
        data_dir,
        RAW_DOCUMENTS,
        [make_document_row(2, day(1), make_large_customer_extract("new", 1))],
    )
    silver_df = silver_stream_refresh(spark, data_dir, warehouse.root)

    assert not is_shuffled_before_reduction(silver_df, "batch=1")
    assert collect_sorted_rows(silver_df, "customer_id", "loan_id") == [
        ("new", "l1"),
        ("new", "l2"),
    ]


def test_wide_rows_from_single_document_are_written_in_parallel(
    spark, warehouse, deliver
):
    data_dir = deliver(
        RAW_DOCUMENTS,
        [make_document_row(1, day(1), make_large_customer_extract("c", 400))],
    )

    wide_df = silver_wide(spark, data_dir, warehouse.root)

    expected = [(f"t{n}", loan_id) for n in range(400) for loan_id in ("l1", "l2")]
    assert is_evenly_distributed(wide_df)
    assert collect_sorted_rows(wide_df, "transaction_id", "loan_id") == sorted(expected)


@pytest.fixture
def snapshots(deliver):
    """Write 400 transactions plus year-end updates to the first 100, and return the data directory."""
    rows = [
        {
            "record_id": n,
            "transaction_id": f"t{n % 400}",
            "transaction_amount": float(n),
            "index_record_ts": day(1),
            "_copy_data_ts": day(1 if n < 400 else 365),
        }
        for n in range(500)
    ]
    data_dir = deliver(snapshot_spec(TRANSACTION), rows)
    for entity in GOLD_SOURCES:
        if entity is not TRANSACTION:
            append_part_file(data_dir, snapshot_spec(entity), [])
    return data_dir


def test_large_fact_table_is_written_in_parallel(spark, warehouse, snapshots):
    fact_df = fact_transactions(spark, snapshots, warehouse.root)

    assert is_evenly_distributed(fact_df)
    assert collect_sorted_rows(fact_df, "amount") == [
        (float(n),) for n in range(100, 500)
    ]


def test_bucket_count_scales_beyond_shuffle_partitions(
    spark, warehouse, snapshots, monkeypatch
):
    monkeypatch.setattr(
        buckets, "INPUT_BYTES_PER_TASK", buckets.BYTES_PER_BUCKET // (2 * NUM_TASKS)
    )

    fact_df = fact_transactions(spark, snapshots, warehouse.root)

    assert len(fact_df.inputFiles()) > 2 * NUM_TASKS
    assert collect_sorted_rows(fact_df, "amount") == [
        (float(n),) for n in range(100, 500)
    ]


def test_stream_writes_large_fact_table_in_parallel(spark, warehouse, snapshots):
    latest_df = gold_stream_refresh(spark, snapshots, warehouse.root)

    assert is_evenly_distributed(warehouse.table(FACT_TRANSACTIONS.spec).read())
    assert sorted(collect_sorted_rows(latest_df, "record_id")) == [
        (n,) for n in range(100, 500)
    ]


def test_large_input_with_only_null_keys_produces_empty_view(spark, warehouse, deliver):
    data_dir = deliver(
        snapshot_spec(TRANSACTION), [{"record_id": 1, "index_record_ts": day(1)}]
    )

    fact_transactions(spark, data_dir, warehouse.root)
    Table(
        spark, f"{warehouse.root}/fact_transactions", FACT_TRANSACTIONS.spec, "idless"
    ).register()

    assert collect_sorted_rows(spark.table("idless"), "transaction_id") == []


def test_incremental_refresh_upserts_large_fact_table_in_parallel(
    spark, warehouse, snapshots
):
    actions_df = gold_incremental_refresh(spark, snapshots, warehouse.root)

    fact_df = warehouse.table(FACT_TRANSACTIONS.spec).read()
    assert sum("/batch=1/" in file for file in fact_df.inputFiles()) == NUM_TASKS
    assert not is_shuffled_before_reduction(fact_df, "batch=1")
    assert collect_sorted_rows(actions_df, "action", "record_id") == [
        ("update", n) for n in range(400, 500)
    ]
    assert collect_sorted_rows(fact_df, "amount") == [
        (float(n),) for n in range(100, 500)
    ]


def measure_shuffle_metric(df, metric_name):
    """Execute a DataFrame that has a single shuffle and return the named shuffle metric."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    return node.metrics().apply(metric_name).value()


def test_shuffle_does_not_duplicate_customer_data_per_transaction(spark, deliver):
    customer_id, num_transactions = "c" * 20_000, 61
    data_dir = deliver(
        RAW_DOCUMENTS,
        [
            make_document_row(
                1, day(1), make_large_customer_extract(customer_id, num_transactions)
            )
        ],
    )

    wide_df = build_wide_rows(Inputs(spark, data_dir).documents())

    assert (
        measure_shuffle_metric(wide_df, "dataSize")
        < num_transactions * len(customer_id) / 4
    )
    expected = [
        (customer_id, f"t{n}", loan_id)
        for n in range(num_transactions)
        for loan_id in ("l1", "l2")
    ]
    assert collect_sorted_rows(
        wide_df, "customer_id", "transaction_id", "loan_id"
    ) == sorted(expected)


def test_high_fanout_transactions_are_shuffled_individually(
    spark, deliver, monkeypatch
):
    monkeypatch.setattr("tellerlake.legacy.wide.ROWS_PER_SLICE", 3)
    data_dir = deliver(
        RAW_DOCUMENTS,
        [make_document_row(1, day(1), make_large_customer_extract("c", 5))],
    )

    wide_df = build_wide_rows(Inputs(spark, data_dir).documents())

    assert measure_shuffle_metric(wide_df, "shuffleRecordsWritten") == 5
    expected = [(f"t{n}", loan_id) for n in range(5) for loan_id in ("l1", "l2")]
    assert collect_sorted_rows(wide_df, "transaction_id", "loan_id") == expected


def test_with_settings_does_not_modify_original_session(spark):
    df = with_settings(spark.range(100), {"spark.sql.shuffle.partitions": "23"})

    assert df.repartition("id").rdd.getNumPartitions() == 23
    assert sorted(collect_sorted_rows(df)) == [(n,) for n in range(100)]
    assert spark.conf.get("spark.sql.shuffle.partitions") == str(NUM_TASKS)
    assert spark.sql("SHOW VIEWS IN global_temp LIKE 'tellerlake_*'").isEmpty()


def get_shuffle_partition_counts(plan):
    """Return the partition count of each hash-partitioned shuffle in the plan."""
    return [
        int(count)
        for count in re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    ]


def test_stream_deduplicates_large_fact_table_within_buckets(
    spark, warehouse, snapshots, monkeypatch
):
    monkeypatch.setattr(
        buckets, "INPUT_BYTES_PER_TASK", buckets.BYTES_PER_BUCKET // (2 * NUM_TASKS)
    )

    with patch.object(
        buckets, "write_counted", side_effect=buckets.write_counted
    ) as write_spy:
        latest_df = gold_stream_refresh(spark, snapshots, warehouse.root)

    written_dfs = [call.args[0] for call in write_spy.call_args_list]
    (plan,) = [
        get_physical_plan(df) for df in written_dfs if "transaction_id" in df.columns
    ]
    assert (
        len(get_shuffle_partition_counts(plan)) == 1
        and min(get_shuffle_partition_counts(plan)) > 2 * NUM_TASKS
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert sorted(collect_sorted_rows(latest_df, "record_id")) == [
        (n,) for n in range(100, 500)
    ]


def test_change_detection_uses_more_partitions_for_large_increment(
    spark, warehouse, snapshots, monkeypatch
):
    monkeypatch.setattr(
        buckets, "INPUT_BYTES_PER_TASK", buckets.BYTES_PER_BUCKET // (2 * NUM_TASKS)
    )
    monkeypatch.setattr("tellerlake.operators.joins.BROADCAST_BYTES", 0)

    with patch.object(
        Workspace, "keep", autospec=True, side_effect=Workspace.keep
    ) as keep_spy:
        actions_df = gold_incremental_refresh(spark, snapshots, warehouse.root)

    materialized_dfs = [call.args[1] for call in keep_spy.call_args_list]
    (plan,) = [
        get_physical_plan(df)
        for df in materialized_dfs
        if "transaction_id" in df.columns
    ]
    assert min(get_shuffle_partition_counts(plan)) > 2 * NUM_TASKS
    assert collect_sorted_rows(actions_df, "action", "record_id") == [
        ("update", n) for n in range(400, 500)
    ]
    df = warehouse.table(FACT_TRANSACTIONS.spec).read()
    assert collect_sorted_rows(df, "amount") == [(float(n),) for n in range(100, 500)]

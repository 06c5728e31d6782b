"""Check query plans for column pruning, early limits, a single JSON parse and no Python UDFs."""

import inspect
import re
from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from tellerlake.cli import all_jobs
from tellerlake.layers.silver import build_silver_rows, without_reloads
from tellerlake.plans import audits, compliance, migration, reports
from tellerlake.plans.inputs import get_landing_table
from tellerlake.quality import validation
from tellerlake.schema.fields import BENEFICIARY
from tellerlake.sources.inputs import Inputs
from tellerlake.sources.json_files import read_documents
from tellerlake.sources.scratch import Workspace
from tests.support import (
    is_shuffled_before_reduction,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

# These jobs materialize intermediate results or iterate, so their final plan omits the real work.
EAGER_JOBS = {"pep_link_distance", "post_load_validation"}
READ_ONLY_JOBS = [
    name
    for name, job in all_jobs().items()
    if name not in EAGER_JOBS and "output_dir" not in inspect.signature(job).parameters
]


def count_json_parses(plan):
    return plan.count("from_json(StructField(end_")


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_deduplication_limits_rows_before_shuffle_and_prunes_columns(spark, odd_dir):
    plan = get_physical_plan(reports.risk_rating_counts(spark, odd_dir))

    assert re.search(
        r"Exchange hashpartitioning\(customer_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan
    scanned_columns = re.findall(
        r"(\w+)#", re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    )
    assert scanned_columns == [
        "record_id",
        "index_record_ts",
        "customer_id",
        "risk_rating",
    ]


@pytest.mark.parametrize("split_bytes, shuffles", [("256", 0), ("128m", 1)])
def test_documents_are_parsed_once_and_shuffled_only_to_increase_parallelism(
    spark, odd_dir, split_bytes, shuffles
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        documents_df = without_reloads(Inputs(spark, odd_dir).documents())
        plan = get_physical_plan(build_silver_rows(documents_df, BENEFICIARY))

    assert count_json_parses(plan) == 1
    assert plan[: plan.index("FileScan")].count("Exchange") == shuffles


def test_reload_deduplication_gives_same_result_without_broadcast(
    spark, odd_dir, monkeypatch
):
    documents_df = Inputs(spark, odd_dir).documents()
    expected = collect_sorted_rows(without_reloads(documents_df))

    monkeypatch.setattr("tellerlake.operators.joins.BROADCAST_BYTES", 0)
    deduplicated_df = without_reloads(documents_df)

    assert "Broadcast" not in get_physical_plan(deduplicated_df)
    assert (
        collect_sorted_rows(deduplicated_df) == expected
        and len(expected) < documents_df.count()
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.document_header_check,
        audits.schema_drift_report,
        migration.fraud_by_reason_as_written,
        lambda spark, data_dir: read_documents(
            get_landing_table(spark, data_dir).arrivals()
        ),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))

    assert count_json_parses(plan) == 1 and "EvalPython" not in plan


def test_only_duplicate_file_notifications_are_shuffled(spark, odd_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        files_df = get_landing_table(spark, odd_dir).files()

    assert not is_shuffled_before_reduction(files_df, "landing_files")
    assert (
        files_df.count()
        == files_df.select("file_name", "modified_at").distinct().count()
    )


def test_velocity_flags_shuffle_once_without_hot_keys(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("tellerlake.reports.compliance.MAX_HOT_KEYS", 0, raising=False)
    flags_df = compliance.transaction_velocity_flags(spark, odd_dir)

    assert flags_df.collect()

    plan = get_physical_plan(flags_df).partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan
    assert plan.index("Generate") < plan.index("Exchange hashpartitioning")


def test_validation_aggregates_each_table_once(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(validation, "stash", Mock(side_effect=validation.stash))

    audits.post_load_validation(spark, odd_dir)

    plan = get_physical_plan(validation.stash.call_args.args[0])
    # The sixth scan reads customer IDs for the orphan record check.
    assert plan.count("FileScan") == 6 and plan.count("SortMergeJoin") == 1


def test_migration_gap_report_parses_once_with_pruned_schema(spark, odd_dir):
    with patch.object(
        Workspace, "keep", autospec=True, side_effect=Workspace.keep
    ) as keep_spy:
        migration.migration_gap_report(spark, odd_dir)

    ((_, parsed_df),) = [call.args for call in keep_spy.call_args_list]
    assert count_json_parses(get_physical_plan(parsed_df)) == 1
    assert (
        "amount" in parsed_df.schema.json()
        and "merchant" not in parsed_df.schema.json()
    )


@pytest.mark.parametrize(
    "job",
    [
        audits.cast_failure_report,
        compliance.pep_link_distance,
        migration.kpi_summary_as_written,
        migration.migration_gap_report,
    ],
)
def test_job_cleans_up_intermediate_scratch_files(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(
        "tellerlake.sources.scratch._scratch_root", lambda spark: str(tmp_path)
    )

    result_df = job(spark, odd_dir)

    remaining_dirs = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert remaining_dirs == {Path(file).parent.name for file in result_df.inputFiles()}

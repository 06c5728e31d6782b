"""End-to-end warehouse tests: reruns, partial failures, late-arriving files, reloads and views.

The three-customer extract and the malformed files are synthetic test data.
"""

import json
from contextlib import ExitStack
from itertools import count
from unittest.mock import patch

import pytest

from tellerlake import cli
from tellerlake.layers.bronze import load_files, load_landing, read_load_outcomes
from tellerlake.layers.build import build_warehouse, refresh_warehouse
from tellerlake.layers.refresh import utc_now
from tellerlake.layers.silver import build_silver_rows
from tellerlake.legacy import reports as legacy
from tellerlake.legacy.star import build_legacy_star, expand_weighted_rows
from tellerlake.legacy.wide import build_wide_rows
from tellerlake.quality.changes import compute_control_totals
from tellerlake.reports.stored import DASHBOARD_REPORTS, HISTORY_REPORTS
from tellerlake.schema.fields import CUSTOMER, LOAN
from tellerlake.schema.star import DIM_DATE, FACTS
from tellerlake.schema.tables import (
    BRONZE,
    LOAD_LOG,
    QUARANTINE,
    REFRESH_LOG,
    silver_spec,
)
from tellerlake.sources.folder_source import read_listed
from tellerlake.sources.inputs import LANDING_FILES
from tellerlake.sources.json_files import JsonFormat
from tellerlake.sources.landing import FileFilter, LandingFolder, LandingTable
from tellerlake.sources.scratch import write_counted
from tests.support import (
    append_part_file,
    day,
    make_document_row,
    make_extract_json,
    failing_writes,
    create_dataframe,
    make_upload_file_row,
    write_file_atomically,
    collect_sorted_rows,
)

THREE_CUSTOMER_EXTRACT = make_extract_json(
    {
        "customer_id": "C1",
        "risk_rating": "High",
        "credit_score": 649,
        "primary_branch": {"branch_id": "B1", "branch_name": "One"},
        "accounts": [
            {"account_id": "A1", "current_balance": 100, "beneficiaries": [{}, {}]},
            {"account_id": "A2", "current_balance": 300, "product_id": "P1"},
        ],
        "transactions": [
            {"transaction_id": "T1", "amount": 10, "fraud_flags": {"is_flagged": True}},
            {"transaction_id": "T2", "amount": 30},
        ],
        "loans": [
            {"loan_id": "L1", "outstanding_balance": 1000},
            {"loan_id": "L2", "outstanding_balance": 500},
        ],
        "credit_cards": [{"card_id": "K1"}],
    },
    {
        "customer_id": "C2",
        "credit_score": 700,
        "primary_branch": {"branch_id": "B1", "branch_name": "One"},
        "accounts": [{"account_id": "A3", "current_balance": 50}],
        "transactions": [{"transaction_id": "T3", "amount": 5}],
        "loans": [],
    },
    {
        "customer_id": "C3",
        "primary_branch": {"branch_id": "B2", "branch_name": "Two"},
        "accounts": None,
    },
)


def make_balance_extract(account_id, balance):
    account = {"account_id": account_id, "current_balance": balance}
    return make_extract_json({"customer_id": "C1", "accounts": [account]})


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends file notifications and returns the landing table."""

    def append_notifications(*notifications):
        append_part_file(tmp_path, LANDING_FILES, notifications)
        return LandingTable(spark, f"{tmp_path}/landing_files.parquet")

    return append_notifications


def test_build_rerun_recovers_from_failure_in_any_layer(warehouse, land):
    start_time = utc_now()
    build_warehouse(
        warehouse, land(make_upload_file_row("first", day(2), THREE_CUSTOMER_EXTRACT))
    )
    landing = land(
        make_upload_file_row("newer", day(3), make_balance_extract("A1", 1100)),
        make_upload_file_row("late", day(1), make_balance_extract("A2", 7)),
        make_upload_file_row("cut", day(3), "{"),
    )
    for table_name in (
        "bronze_quarantine",
        "load_log",
        "silver_accounts",
        "fact_account_balances",
    ):
        with failing_writes(table_name), pytest.raises(OSError, match=table_name):
            build_warehouse(warehouse, landing)
    build_warehouse(warehouse, landing)
    control_totals = collect_sorted_rows(compute_control_totals(warehouse))
    build_warehouse(warehouse, landing)

    assert collect_sorted_rows(compute_control_totals(warehouse)) == control_totals
    assert {("bronze", 3, 5.0), ("silver_accounts", 5, 1557.0)} <= set(control_totals)
    assert {
        ("silver_customers", 5, 1349.0),
        ("fact_account_balances", 3, 1450.0),
    } <= set(control_totals)
    assert warehouse.table(BRONZE).read().select("id").distinct().count() == 3
    assert collect_sorted_rows(warehouse.table(QUARANTINE).read(), "reject_reason") == [
        ("malformed",)
    ]
    assert collect_sorted_rows(
        warehouse.table(LOAD_LOG).read(), "status", "first_error_message"
    ) == [
        ("Load failed", "malformed"),
        *[("Loaded", None)] * 3,
    ]
    failed_df = warehouse.table(REFRESH_LOG).read().filter("refresh_state = 'FAILED'")
    assert all(
        start_time <= row.refresh_end_time <= utc_now() for row in failed_df.collect()
    )
    assert collect_sorted_rows(failed_df, "table_name") == [
        ("fact_account_balances",),
        ("silver_accounts",),
    ]


def test_retrying_failed_file_loads_all_json_lines_into_gold(spark, warehouse):
    json_lines = f"{make_extract_json({'customer_id': 'C1'})}\n{make_extract_json({'customer_id': 'C2'})}"
    files_df = create_dataframe(
        spark, LANDING_FILES, [make_upload_file_row("lines", day(1), json_lines)]
    )

    assert load_files(warehouse, files_df) == 0
    assert load_files(warehouse, files_df, JsonFormat(lines=True)) == 0
    assert (
        load_files(
            warehouse, files_df, JsonFormat(lines=True), day(9), retry_failed=True
        )
        == 2
    )
    refresh_warehouse(warehouse, [CUSTOMER])

    assert collect_sorted_rows(warehouse.star().customers, "customer_id") == [
        ("C1",),
        ("C2",),
    ]
    assert (
        collect_sorted_rows(warehouse.table(BRONZE).read(), "_copy_data_ts")
        == [(day(9),)] * 2
    )


def test_folder_load_tracks_files_by_name_and_modification_time(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "landing zone"
    file_name = "raw-data/json/2024/a +%20.json"
    for excluded_name in (
        "raw-data/json/b.JSON",
        "raw-data/json/c.txt",
        "archive/d.json",
    ):
        write_file_atomically(folder / excluded_name, THREE_CUSTOMER_EXTRACT, day(1))
    write_file_atomically(
        folder / file_name, THREE_CUSTOMER_EXTRACT, day(70, minutes=150)
    )
    landing = LandingFolder(spark, str(folder))
    load_files(warehouse, landing.files())
    write_file_atomically(folder / file_name, make_extract_json(), day(71))
    load_files(warehouse, landing.files())

    outcomes = collect_sorted_rows(
        read_load_outcomes(warehouse),
        "_stg_file_name",
        "index_record_ts",
        "record_count",
    )
    assert outcomes == [(file_name, day(70, minutes=150), 3), (file_name, day(71), 0)]
    assert landing.listing().count() == 4


def test_incremental_load_does_not_reopen_loaded_files(
    spark, warehouse, tmp_path, monkeypatch
):
    landing = LandingFolder(spark, str(tmp_path / "landing"), FileFilter())
    write_file_atomically(
        tmp_path / "landing" / "old.json", THREE_CUSTOMER_EXTRACT, day(2)
    )
    load_landing(warehouse, landing)
    for file_name, day_number in (("new.json", 1), ("other.json", 3)):
        write_file_atomically(
            tmp_path / "landing" / file_name, make_extract_json(), day(day_number)
        )

    def read_new_only(path, listing_batches):
        batches = list(listing_batches)
        if any("old.json" in batch["file_name"].to_pylist() for batch in batches):
            raise AssertionError("the old file was opened")
        return read_listed(path, batches)

    monkeypatch.setattr("tellerlake.sources.landing.read_listed", read_new_only)
    assert load_landing(warehouse, landing) == 2


def test_load_writes_each_payload_once_and_skips_empty_batches(warehouse, land):
    load_landing(
        warehouse, land(make_upload_file_row("first", day(1), THREE_CUSTOMER_EXTRACT))
    )
    columns_per_write = []

    def write_spy(df, *args, **kwargs):
        columns_per_write.append(df.columns)
        return write_counted(df, *args, **kwargs)

    with ExitStack() as patches:
        for module in ("layers.bronze", "sources.table", "sources.scratch"):
            patches.enter_context(
                patch(f"tellerlake.{module}.write_counted", write_spy)
            )
        assert (
            load_landing(
                warehouse,
                land(make_upload_file_row("second", day(2), THREE_CUSTOMER_EXTRACT)),
            )
            == 1
        )

    assert sum("json_data" in columns for columns in columns_per_write) == 1
    assert [warehouse.table(spec).batches() for spec in (BRONZE, QUARANTINE)] == [
        [1, 2],
        [1],
    ]


def test_document_exceeding_variant_size_limit_loads_into_gold(
    spark, warehouse, tmp_path
):
    customers = [{"customer_id": f"C{n}", "note": "x" * 47_000} for n in range(3000)]
    write_file_atomically(
        tmp_path / "landing" / "large.json", make_extract_json(*customers), day(1)
    )

    load_landing(
        warehouse, LandingFolder(spark, str(tmp_path / "landing"), FileFilter())
    )
    refresh_warehouse(warehouse, [CUSTOMER])

    assert (tmp_path / "landing" / "large.json").stat().st_size > 141_000_000
    assert warehouse.star().customers.count() == 3000
    assert len(warehouse.table(silver_spec(CUSTOMER)).read().inputFiles()) > 1


def test_date_dimension_reflects_corrected_transaction_dates(warehouse, land):
    def make_transaction_extract(*dates):
        transactions = [
            {"transaction_id": f"T{n}", "transaction_date": date}
            for n, date in enumerate(dates)
        ]
        return make_extract_json({"customer_id": "C1", "transactions": transactions})

    build_warehouse(
        warehouse,
        land(
            make_upload_file_row(
                "first", day(1), make_transaction_extract("2024-02-27", "2024-12-31")
            )
        ),
    )
    build_warehouse(
        warehouse,
        land(
            make_upload_file_row(
                "second", day(2), make_transaction_extract("2024-02-29", "2024-03-01")
            )
        ),
    )

    assert collect_sorted_rows(warehouse.table(DIM_DATE).read(), "month", "day") == [
        (2, 29),
        (3, 1),
    ]


def test_cli_builds_validates_and_queries_warehouse(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    landing_args = [
        "--landing",
        str(tmp_path / "landing"),
        "--json",
        "strip_outer_array",
    ]
    write_file_atomically(
        tmp_path / "landing" / "first.json", f"[{THREE_CUSTOMER_EXTRACT}]", day(1)
    )

    assert cli.main(["validate", *warehouse_args]) == 1
    assert cli.main(["build", *landing_args, *warehouse_args]) == 0
    assert cli.main(["refresh", "--full", *warehouse_args]) == 0
    assert cli.main(["status", *landing_args, *warehouse_args]) == 0
    assert cli.main(["validate", *warehouse_args]) == 0
    assert (
        cli.main(
            ["view", "kpi_summary", *warehouse_args, "--save", str(tmp_path / "kpis")]
        )
        == 0
    )
    assert cli.main(["jobs"]) == 0

    assert spark.read.parquet(str(tmp_path / "kpis")).collect() == [
        (3, 3, 450.0, 150.0, None, 3, 45.0, 2, None, 1500.0, 674.5, 1)
    ]
    stdout = capsys.readouterr().out
    assert "|first.json|Loaded|" in stdout and "top_risk_exposure " in stdout


def test_strict_mode_reports_value_that_fails_to_cast(spark):
    loan = {"term_months": "n/a", "collateral": {"value": 5, "kind": "é"}, "loan_id": 7}
    bronze_df = create_dataframe(
        spark,
        BRONZE,
        [make_document_row(1, day(1), make_extract_json({"loans": [loan]}))],
    )

    lenient_rows = collect_sorted_rows(
        build_silver_rows(bronze_df, LOAN),
        "loan_id",
        "loan_term_months",
        "loan_collateral",
    )

    assert lenient_rows == [("7", None, '{"kind":"é","value":5}')]
    with pytest.raises(
        Exception, match='loan_term_months: cannot convert "n/a" to bigint'
    ):
        build_silver_rows(bronze_df, LOAN, strict=True).collect()


def test_legacy_metrics_match_hand_calculated_values(spark):
    bronze_df = create_dataframe(
        spark, BRONZE, [make_document_row(1, day(1), THREE_CUSTOMER_EXTRACT)]
    )

    kpis = legacy.kpi_summary(bronze_df).first()
    branch = legacy.regional_perf(bronze_df).filter("branch_name = 'One'").first()

    assert (kpis.total_deposit_balance, kpis.total_transaction_volume) == (
        288_050,
        34_565,
    )
    assert (kpis.total_loan_outstanding, kpis.flagged_transactions) == (1_296_000, 864)
    assert kpis.avg_credit_score == pytest.approx(649.029497)
    assert (branch.total_deposits, branch.total_loan_outstanding) == (24_600, 117_000)


def test_legacy_report_counts_account_once_across_branches_with_same_name(spark):
    def make_customer(branch_id, branch_name, staff_count):
        branch = {
            "branch_id": branch_id,
            "branch_name": branch_name,
            "staff_count": staff_count,
        }
        accounts = [{"account_id": "A1", "current_balance": 10}]
        return {
            "customer_id": branch_id,
            "primary_branch": branch,
            "accounts": accounts,
        }

    customers = [
        make_customer("B1", "Main", 5),
        make_customer("B1", "MAIN", 5),
        make_customer("B2", "Main", 9),
    ]
    bronze_df = create_dataframe(
        spark, BRONZE, [make_document_row(1, day(1), make_extract_json(*customers))]
    )

    branches_df = legacy.regional_perf(bronze_df)

    actual_rows = collect_sorted_rows(
        branches_df, "branch_name", "customer_count", "account_count", "total_deposits"
    )
    assert actual_rows == [("MAIN", 1, 1, 20.0), ("Main", 2, 1, 30.0)]


def test_expanded_facts_match_wide_rows_with_non_null_keys(spark, monkeypatch):
    monkeypatch.setattr("tellerlake.legacy.star._REPEATS_PER_CHUNK", 4)
    bronze_df = create_dataframe(
        spark,
        BRONZE,
        [make_document_row(n, day(n), THREE_CUSTOMER_EXTRACT) for n in (1, 2)],
    )
    wide_table = build_wide_rows(bronze_df).toArrow()

    assert len(wide_table) == 2 * 14
    for fact in FACTS:
        star = build_legacy_star(bronze_df, fact.columns.values())
        expected_df = (
            spark.createDataFrame(wide_table)
            .selectExpr(*fact.projection)
            .dropna(subset=fact.key)
        )
        assert collect_sorted_rows(
            expand_weighted_rows(star.table(fact))
        ) == collect_sorted_rows(expected_df)

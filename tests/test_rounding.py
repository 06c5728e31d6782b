"""Check dashboard jobs for double rounding just below, at and just above ties of either sign."""

import pytest

from tellerlake.schema.fields import CUSTOMER, LOAN, TRANSACTION
from tellerlake.schema.tables import snapshot_spec
from tellerlake.sources.inputs import LANDING_FILES, RAW_DOCUMENTS
from tests.support import (
    append_part_file,
    day,
    make_document_row,
    make_extract_json,
    parametrize_jobs,
    make_upload_file_row,
    arrow_to_tuples,
)

# Map each total to its expected scaled and rounded value.
IN_MILLIONS = {124_999.60: 0.12, 124_999.999: 0.12, 125_000.0: 0.13, 125_000.01: 0.13}
IN_TENTHS_OF_MILLIONS = {149_999.70: 0.1, 150_000.0: 0.2, 150_000.01: 0.2}
IN_BILLIONS = {
    4_999_600.0: 0.0,
    4_999_999.96: 0.0,
    5_000_000.0: 0.01,
    5_000_000.01: 0.01,
}


def with_negated_cases(cases):
    return {
        sign * total: sign * rounded
        for total, rounded in cases.items()
        for sign in (1, -1)
    }


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write one customer per total, split across two loans and across two flagged transactions."""
    snapshots = {CUSTOMER: [], LOAN: [], TRANSACTION: []}
    customers = []
    for total in with_negated_cases(IN_MILLIONS | IN_TENTHS_OF_MILLIONS | IN_BILLIONS):
        case_id, loans, transactions = str(total), [], []
        profile = {
            "customer_id": case_id,
            "risk_rating": "High" if abs(total) in IN_MILLIONS else "",
        }
        for id, amount in (
            (f"{case_id}a", 0.1),
            (f"{case_id}b", round(total - 0.1, 3)),
        ):
            loans.append(
                {"loan_id": id, "loan_status": case_id, "outstanding_balance": amount}
            )
            flags = {"is_flagged": True, "flag_reason": case_id}
            transactions.append(
                {"transaction_id": id, "amount": amount, "fraud_flags": flags}
            )
            snapshots[LOAN].append(
                profile | loans[-1] | {"loan_outstanding_balance": amount}
            )
            snapshots[TRANSACTION].append(
                {"transaction_id": id, "transaction_amount": amount}
                | {"fraud_is_flagged": True, "fraud_flag_reason": case_id}
            )
        snapshots[CUSTOMER].append(profile)
        customers.append(profile | {"loans": loans, "transactions": transactions})

    input_dir = tmp_path_factory.mktemp("ties")
    for entity, rows in snapshots.items():
        append_part_file(input_dir, snapshot_spec(entity), rows)
    # Put loans and transactions in separate records to avoid row fan-out in the legacy jobs.
    split_customers = [
        {**customer, field: []}
        for customer in customers
        for field in ("loans", "transactions")
    ]
    append_part_file(
        input_dir,
        RAW_DOCUMENTS,
        [make_document_row(1, day(1), make_extract_json(*split_customers))],
    )
    append_part_file(
        input_dir,
        LANDING_FILES,
        [make_upload_file_row("ties", day(1), make_extract_json(*customers))],
    )
    return str(input_dir)


@parametrize_jobs(
    "top_risk_exposure", "top_risk_exposure_as_written", "top_risk_exposure_from_files"
)
def test_exposures_are_rounded_once_and_ranked_by_rounded_value(result):
    expected = [
        (str(total), rounded)
        for total, rounded in with_negated_cases(IN_MILLIONS).items()
    ]

    actual = arrow_to_tuples(result.select(["customer_id", "outstanding_m"]))

    assert actual == sorted(expected, key=lambda row: (-row[1], row[0]))


@parametrize_jobs("fraud_by_reason", "fraud_by_reason_as_written")
def test_fraud_amounts_are_rounded_once(result):
    amounts_by_reason = dict(arrow_to_tuples(result.select(["reason", "amount_m"])))

    for total, expected in with_negated_cases(IN_TENTHS_OF_MILLIONS).items():
        assert amounts_by_reason[str(total)] == expected


@parametrize_jobs("loans_by_status", "loans_by_status_as_written")
def test_outstanding_billions_are_rounded_once(result):
    rows_by_status = {row["status"]: row for row in result.to_pylist()}

    for total, expected in with_negated_cases(IN_BILLIONS).items():
        assert rows_by_status[str(total)]["outstanding_b"] == expected
        assert rows_by_status[str(total)].get("charted", expected > 0) == (expected > 0)

"""Test report parameters and edge cases not covered by the jobs' default settings."""

from datetime import date, timedelta
from random import Random

import pytest

from tellerlake.functions.bands import Tiers
from tellerlake.functions.rules import Criteria, CustomerPolicy, LabelRule
from tellerlake.layers.gold import derive_star
from tellerlake.operators.constraints import ConstraintViolation
from tellerlake.plans.audits import post_load_validation
from tellerlake.quality.loads import latest_loads, load_history
from tellerlake.quality.validation import validate
from tellerlake.reports import compliance, customers, dashboard, transactions
from tellerlake.reports.slices import CustomerSlice, slice_star
from tellerlake.reports.sql_functions import publish_functions
from tellerlake.schema.fields import CUSTOMER, LOAN
from tellerlake.schema.star import GOLD_SOURCES
from tellerlake.schema.tables import BRONZE, snapshot_spec
from tellerlake.sources.inputs import LOAD_ATTEMPTS, Inputs
from tellerlake.sources.warehouse import Warehouse
from tests.support import day, make_document_row, create_dataframe, collect_sorted_rows


def build_star_schema(spark, **rows):
    return derive_star(
        lambda entity: create_dataframe(
            spark, snapshot_spec(entity), rows.get(entity.plural, [])
        )
    )


@pytest.fixture(scope="module")
def star(spark):
    return build_star_schema(
        spark,
        customers=[
            {"customer_id": "C1", "customer_segment": "Retail", "risk_rating": "High"}
            | {"credit_score": 500, "annual_income": 10.0, "kyc_status": "Pending"},
            {"customer_id": "C2", "customer_segment": "Private", "aml_risk_score": 40.0}
            | {"credit_score": 800, "kyc_expiry_date": date(2030, 1, 1)},
        ],
        transactions=[
            {
                "transaction_id": "T1",
                "customer_id": "C1",
                "transaction_status": "Declined",
            },
            {
                "transaction_id": "T2",
                "customer_id": "C2",
                "transaction_status": "Failed",
            },
            {"transaction_id": "T3", "customer_id": "nobody"},
        ],
    )


@pytest.mark.parametrize(
    "chosen, count",
    [
        (CustomerSlice(), 3),
        (CustomerSlice(segments=["Retail", "Private"]), 2),
        (CustomerSlice(segments=["Retail", "Private"], ratings=["High"]), 1),
        (CustomerSlice(regions=[]), 0),
    ],
)
def test_customer_slice_filters_report_input(star, chosen, count):
    channels = transactions.channel_mix(slice_star(star, chosen)).collect()

    assert sum(row.txn_count for row in channels) == count


def test_failure_statuses_are_configurable(star):
    trend_df = transactions.failed_txn_trend(star, ["Failed", "Declined"])

    assert collect_sorted_rows(trend_df, "txn_count", "failed_count") == [(3, 2)]


def test_label_rules_are_configurable(star):
    rules = [LabelRule(0, 500, None, "it's low"), LabelRule(0, 999, "High", "x")]

    labels_df = customers.label_customers(star, rules, otherwise="none")

    assert collect_sorted_rows(labels_df, "customer_id", "label") == [
        ("C1", "it's low"),
        ("C2", "none"),
    ]


@pytest.mark.parametrize("allowed", [[], [Criteria("Rich", "Poor", "Pending")]])
def test_income_tiers_and_criteria_are_configurable(star, allowed):
    flags_df = customers.flag_criteria(
        star, allowed, income_tiers=Tiers({"Broke": 1}, top="Rich")
    )

    assert collect_sorted_rows(flags_df, "customer_id", "meets_criteria") == [
        ("C1", bool(allowed)),
        ("C2", False),
    ]


def test_rules_are_published_as_sql_functions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "demo_", "default")
    policy = CustomerPolicy(
        [LabelRule(1, 9, "Low", "Prime")], [Criteria("a", "b", "c")]
    )
    publish_functions(warehouse, CustomerPolicy([], []))
    publish_functions(warehouse, policy)

    result_df = spark.sql("""
        SELECT demo_prominent_index(5, 'Low'), demo_prominent_index(NULL, 'Low'),
               demo_three_sub_index_criteria('a', 'b', 'c'),
               demo_three_sub_index_criteria('a', 'b', NULL),
               demo_get_int(parse_json('"2.5"')), demo_get_int(parse_json('[1]'))""")

    assert result_df.collect() == [("Prime", "Unrated", True, False, 3, None)]


def test_aml_threshold_and_review_date_are_configurable(star):
    assert compliance.compliance_flags(star, date(2030, 1, 1)).isEmpty()

    flags_df = compliance.compliance_flags(star, date(2030, 1, 2), aml_threshold=40)

    assert collect_sorted_rows(flags_df, "high_aml", "kyc_flagged", "kyc_expired") == [
        (True, False, True)
    ]


def test_rounded_exposure_ties_are_broken_by_customer_id(spark):
    ids = [f"C{n:02}" for n in range(21)]
    tied_star = build_star_schema(
        spark,
        customers=[{"customer_id": id, "risk_rating": "High"} for id in ids],
        loans=[
            {"loan_id": id, "customer_id": id, "loan_outstanding_balance": 1e6 + n}
            for n, id in enumerate(ids)
        ],
    )

    assert [
        row.customer_id for row in dashboard.top_risk_exposure(tied_star).collect()
    ] == ids[:20]


def test_velocity_window_excludes_start_and_includes_tied_timestamps(spark):
    times = [
        day(1, hours=12),
        day(1, hours=12, microseconds=1),
        day(2, hours=12),
        day(2, hours=12),
    ]
    rows = [
        {"transaction_id": f"T{n}", "customer_id": "C1", "transaction_timestamp": time}
        | {"transaction_amount": -(10.0**n)}
        for n, time in enumerate(times)
    ]

    flags_df = compliance.velocity_flags(build_star_schema(spark, transactions=rows))

    actual = collect_sorted_rows(
        flags_df, "transaction_id", "window_count", "window_amount"
    )
    assert actual == [("T2", 3, 1110.0), ("T3", 3, 1110.0)]


def test_velocity_windows_aggregate_dense_events_across_minute_boundaries(spark):
    rng = Random(3)
    times = [day(rng.randint(2, 4), seconds=rng.randint(-150, 150)) for _ in range(400)]
    rows = [
        {
            "transaction_id": f"T{n:03}",
            "customer_id": "C1",
            "transaction_timestamp": time,
        }
        | {"transaction_amount": float(-n) if n % 7 else None}
        for n, time in enumerate(times)
    ]
    windows = [
        [n for n, time in enumerate(times) if end - timedelta(1) < time <= end]
        for end in times
    ]

    flags_df = compliance.velocity_flags(build_star_schema(spark, transactions=rows))

    assert collect_sorted_rows(
        flags_df, "transaction_id", "window_count", "window_amount"
    ) == [
        (
            f"T{n:03}",
            len(window),
            sum(txn_index for txn_index in window if txn_index % 7),
        )
        for n, window in enumerate(windows)
        if len(window) >= 3
    ]


@pytest.mark.parametrize("busy_customers", [0, 1, 1000])
def test_velocity_windows_are_independent_of_hot_key_limit(
    spark, monkeypatch, busy_customers
):
    monkeypatch.setattr(compliance, "MAX_HOT_KEYS", busy_customers)
    rng = Random(5)
    columns = ["customer_id", "transaction_timestamp", "transaction_amount"]
    times = [None, *(day(1, hours=hours) for hours in range(0, 240, 6))]
    latest_txns = [
        ("C1", day(1), float("-inf")),
        ("C2", day(1), 1e30),
        *[("C3", day(2), None)] * 3,
        *(
            (rng.choice(["C1", "C1", "C2", "c2", "", None]), rng.choice(times), amount)
            for amount in rng.choices([None, 0.0, -2.5, 40.0], k=300)
        ),
    ]
    rows = [
        dict(zip(columns, values), transaction_id=f"T{n:03}", index_record_ts=day(21))
        for n, values in enumerate(latest_txns)
    ]
    stale_rows = [
        row | {"customer_id": "C3", "index_record_ts": day(20)} for row in rows[::5]
    ]
    null_id_rows = [row | {"transaction_id": None} for row in rows[::7]]
    valid_txns = [
        (f"T{n:03}", *values)
        for n, values in enumerate(latest_txns)
        if None not in values[:2]
    ]
    windows = {
        (txn_id, customer_id, end): [
            abs(amount or 0)
            for _, other_customer_id, time, amount in valid_txns
            if other_customer_id == customer_id and end - timedelta(1) < time <= end
        ]
        for txn_id, customer_id, end, _ in valid_txns
    }

    star = build_star_schema(
        spark, transactions=[*rows, *rows[::3], *stale_rows, *null_id_rows]
    )

    assert collect_sorted_rows(compliance.velocity_flags(star)) == [
        (*key, len(window), sum(window))
        for key, window in windows.items()
        if len(window) >= 3
    ]


def test_load_history_reference_time_and_lookback_are_configurable(spark):
    load_attempts = [
        {"load_id": n, "file_name": "f", "last_load_time": day(n)} for n in (1, 2, 3)
    ]

    history_df = load_history(
        create_dataframe(spark, LOAD_ATTEMPTS, load_attempts),
        create_dataframe(spark, BRONZE, []),
        day(4),
        timedelta(days=2),
    )

    assert [(row.load_id, row.bronze_rows) for row in history_df.collect()] == [
        (3, 0),
        (2, 0),
    ]


def test_latest_loads_fails_on_null_audit_column(spark):
    bronze_df = create_dataframe(
        spark, BRONZE, [make_document_row(1, day(1), "{}", json_version=None)]
    )

    with pytest.raises(Exception, match="required column json_version is null"):
        latest_loads(bronze_df).collect()


def test_validation_reports_all_failures_even_when_a_check_cannot_run(spark, odd_dir):
    silver_dfs = {
        entity: Inputs(spark, odd_dir).snapshots(entity) for entity in GOLD_SOURCES
    }
    silver_dfs[LOAN] = silver_dfs[LOAN].drop("loan_id")
    silver_dfs[CUSTOMER] = silver_dfs[CUSTOMER].selectExpr(
        "* EXCEPT (age)", "string(age) AS age", "parse_json('1') AS extra"
    )
    bronze_df = create_dataframe(
        spark,
        BRONZE,
        [make_document_row(1, day(1), None), make_document_row(2, day(1), "{}")],
    )

    result = validate(bronze_df, silver_dfs)

    failures = {
        (check, table): actual
        for check, table, actual, _ in result.failures().collect()
    }
    assert not result.passed()
    assert failures["unfilled", "bronze"] == 1
    assert failures["mistyped", "silver_customers"] == 2
    assert failures["null_keys", "silver_loans"] is None
    assert failures["row_count", "fact_loans"] is None
    assert failures["orphans", "fact_transactions"] > 0


def test_validation_raises_on_failure_when_must_pass_is_set(spark, odd_dir):
    with pytest.raises(ConstraintViolation, match="orphans of fact_transactions"):
        post_load_validation(spark, odd_dir, must_pass=True)

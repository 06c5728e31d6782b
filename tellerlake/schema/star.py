"""The gold star schema: three dimension and three fact tables, with one row per business key."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame

from tellerlake.schema.declaration import TableSpec, make_column_specs, struct_type
from tellerlake.schema.fields import (
    ACCOUNT,
    COLUMN_TYPES,
    CUSTOMER,
    LOAN,
    TRANSACTION,
    Entity,
)

# For each business key, the row with the highest `version` is the latest. Fields are compared in
# this order. Load time is excluded, so arriving late never gives an extract precedence.
VERSION_FIELDS = {
    "index_record_ts": "timestamp_ntz",
    "file_name": "string",
    "record_id": "bigint",
    "customer_pos": "int",
    "element_pos": "int",
}
VERSION_TYPE = struct_type(VERSION_FIELDS)
VERSION_ORDER = tuple(f"version.{name}" for name in VERSION_FIELDS)


@dataclass(frozen=True, eq=False)
class GoldTable:
    """A gold table definition.

    Attributes:
        columns: maps each gold column to a silver column of `source`; the first is the key.
        measure: the column that audits sum as the table's control total.
    """

    name: str
    source: Entity
    columns: Mapping[str, str]
    measure: str | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def projection(self) -> list[str]:
        return [
            f"{silver_col} AS {gold_col}"
            for gold_col, silver_col in self.columns.items()
        ]

    @property
    def spec(self) -> TableSpec:
        """The table spec, including a `version` column for later merges."""
        types = {
            name: COLUMN_TYPES[silver_col] for name, silver_col in self.columns.items()
        }
        columns = make_column_specs({**types, "version": VERSION_TYPE})
        return TableSpec(self.name, columns, replace_by=self.key)

    def narrowed(self, name: str, columns: Sequence[str]) -> GoldTable:
        """Return a projection of this table with only the key and `columns`."""
        column_mapping = {
            column: self.columns[column] for column in (self.key, *columns)
        }
        return GoldTable(name, self.source, column_mapping)


def _parse_column_mapping(text: str) -> dict[str, str]:
    """Parse a whitespace-separated column list in which `gold=silver` denotes a rename."""
    entries = (token.partition("=") for token in text.split())
    return {gold_col: silver_col or gold_col for gold_col, _, silver_col in entries}


# The published columns of each table, in order.
DIM_CUSTOMER = GoldTable(
    "dim_customer",
    CUSTOMER,
    _parse_column_mapping("""
        customer_id first_name last_name full_name email phone_primary phone_secondary
        date_of_birth age gender marital_status nationality number_of_dependents
        annual_income income_verification_method income_verified income_verified_date
        credit_score credit_score_date customer_segment customer_tier risk_rating
        onboarding_channel onboarding_date relationship_manager mailing_address_same
        address_street address_city address_state address_zip_code address_country
        address_type address_since_date address_verified employer employment_status
        primary_branch_id primary_branch_name has_mobile_app has_online_banking
        last_login_date last_login_channel mfa_enabled paperless_enrolled
        kyc_status kyc_completed_date kyc_expiry_date aml_risk_score pep_status fatca_status
        total_accounts total_deposit_balance total_loan_outstanding total_credit_cards
        total_credit_card_balance total_loans estimated_net_worth lifetime_value_score
        churn_risk_score relationship_depth next_best_product primary_branch_region
    """),
    measure="credit_score",
)

DIM_BRANCH = GoldTable(
    "dim_branch",
    CUSTOMER,
    _parse_column_mapping("""
        branch_id=primary_branch_id branch_name=primary_branch_name
        branch_type=primary_branch_type city=primary_branch_city state=primary_branch_state
        region=primary_branch_region staff_count=primary_branch_staff_count
        established_year=primary_branch_established_year
    """),
    measure="staff_count",
)

DIM_PRODUCT = GoldTable(
    "dim_product",
    ACCOUNT,
    _parse_column_mapping("product_id product_name product_type product_category"),
)

FACT_ACCOUNT_BALANCES = GoldTable(
    "fact_account_balances",
    ACCOUNT,
    _parse_column_mapping("""
        account_id customer_id branch_id=primary_branch_id
        product_id product_name product_type product_category account_status
        opened_date=account_opened_date currency=account_currency
        current_balance available_balance interest_earned_ytd
        overdraft_protection monthly_fee_waived last_activity_date
    """),
    measure="current_balance",
)

FACT_TRANSACTIONS = GoldTable(
    "fact_transactions",
    TRANSACTION,
    _parse_column_mapping("""
        transaction_id customer_id branch_id=primary_branch_id
        reference_number=transaction_reference transaction_type
        transaction_date transaction_timestamp amount=transaction_amount
        currency=transaction_currency status=transaction_status channel=transaction_channel
        description=transaction_description merchant_name merchant_category merchant_city
        country_code=transaction_country_code is_international
        fraud_is_flagged fraud_flag_reason fraud_reviewed
        authorization_code processor settlement_date
    """),
    measure="amount",
)

FACT_LOANS = GoldTable(
    "fact_loans",
    LOAN,
    _parse_column_mapping("""
        loan_id customer_id branch_id=primary_branch_id loan_type loan_purpose loan_status
        loan_amount outstanding_balance=loan_outstanding_balance
        interest_rate=loan_interest_rate term_months=loan_term_months emi_amount=loan_emi_amount
        disbursement_date=loan_disbursement_date maturity_date=loan_maturity_date
        payments_made=loan_payments_made missed_payments=loan_missed_payments
        next_payment_date=loan_next_payment_date next_payment_amount=loan_next_payment_amount
        origination_fee=loan_origination_fee prepayment_penalty=loan_prepayment_penalty
        loan_officer_id collateral=loan_collateral insurance=loan_insurance
        co_borrower=loan_co_borrower
    """),
    measure="outstanding_balance",
)

# The date dimension is derived from the fact tables, not from silver.
DIM_DATE = TableSpec(
    "dim_date",
    make_column_specs(
        {
            "calendar_date": "date",
            **dict.fromkeys("year quarter month day weekday".split(), "int"),
        }
    ),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_BRANCH, DIM_PRODUCT)
FACTS = (FACT_ACCOUNT_BALANCES, FACT_TRANSACTIONS, FACT_LOANS)
GOLD_TABLES = (*DIMENSIONS, *FACTS)
GOLD_SOURCES = (CUSTOMER, ACCOUNT, TRANSACTION, LOAN)


class Star:
    """The gold tables as DataFrames, used as the input to every report.

    `load` is called lazily on first access to a table. It may read the table from a warehouse,
    derive it from silver or filter another star.
    """

    def __init__(self, load: Callable[[GoldTable], DataFrame]) -> None:
        self.table = cache(load)

    def replacing(self, table: GoldTable, df: DataFrame) -> Star:
        """Return a new star with `table` replaced by `df`."""
        return Star(
            lambda requested: df if requested is table else self.table(requested)
        )

    @property
    def customers(self) -> DataFrame:
        return self.table(DIM_CUSTOMER)

    @property
    def branches(self) -> DataFrame:
        return self.table(DIM_BRANCH)

    @property
    def products(self) -> DataFrame:
        return self.table(DIM_PRODUCT)

    @property
    def accounts(self) -> DataFrame:
        return self.table(FACT_ACCOUNT_BALANCES)

    @property
    def transactions(self) -> DataFrame:
        return self.table(FACT_TRANSACTIONS)

    @property
    def loans(self) -> DataFrame:
        return self.table(FACT_LOANS)

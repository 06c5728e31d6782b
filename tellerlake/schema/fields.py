"""Customer extract entities and the mapping from JSON fields to typed columns.

An extract is one JSON object::

    bank, customers[] -+- accounts[] -- beneficiaries[]
                       +- transactions[]
                       +- loans[]
                       +- credit_cards[]

Flattening, table schemas and data quality reports are all derived from the lists below, so
new fields only need to be added here.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

TEXT = "string"
INTEGER = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"


@dataclass(frozen=True)
class Field:
    """A JSON field at a dot-separated `path` within an array element."""

    path: str
    type: str
    alias: str | None = None

    @property
    def keys(self) -> list[str]:
        return self.path.split(".")

    @property
    def column(self) -> str:
        return self.alias or self.keys[-1]


@dataclass(frozen=True, eq=False, repr=False)
class Entity:
    """The record type of the JSON array `array`, which is nested in each `parent` record.

    `inherits` lists the columns copied from ancestor records onto each of this entity's rows.
    """

    name: str
    plural: str
    array: str
    fields: tuple[Field, ...]
    parent: Entity | None = None
    inherits: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"Entity({self.name})"

    @property
    def id(self) -> str:
        """The name of the business key column."""
        return f"{self.name}_id"

    @property
    def position(self) -> str:
        """The name of the column holding the element's array index."""
        return f"{self.name}_pos"

    @property
    def nesting(self) -> tuple[Entity, ...]:
        """The entity hierarchy from the customer down to this entity, inclusive."""
        return (*self.parent.nesting, self) if self.parent else (self,)

    @property
    def children(self) -> list[Entity]:
        return [entity for entity in ENTITIES if entity.parent is self]

    def select(self, columns: Collection[str] | None) -> list[Field]:
        """Return the entity's own fields listed in `columns`, or all of them if it is None."""
        return [
            field for field in self.fields if columns is None or field.column in columns
        ]


# Extract format version 3.0: JSON path, column type, and an alias if the column name differs from
# the last key of the path. Keys are case-sensitive.
_CUSTOMER_FIELDS = (
    Field("customer_id", TEXT),
    Field("first_name", TEXT),
    Field("last_name", TEXT),
    Field("full_name", TEXT),
    Field("email", TEXT),
    Field("phone_primary", TEXT),
    Field("phone_secondary", TEXT),
    Field("date_of_birth", DATE),
    Field("age", INTEGER),
    Field("gender", TEXT),
    Field("marital_status", TEXT),
    Field("nationality", TEXT),
    Field("number_of_dependents", INTEGER),
    Field("annual_income", DOUBLE),
    Field("credit_score", INTEGER),
    Field("credit_score_date", DATE),
    Field("customer_segment", TEXT),
    Field("customer_tier", TEXT),
    Field("risk_rating", TEXT),
    Field("onboarding_channel", TEXT),
    Field("onboarding_date", DATE),
    Field("primary_branch.branch_id", TEXT, "primary_branch_id"),
    Field("primary_branch.branch_name", TEXT, "primary_branch_name"),
    Field("primary_branch.branch_type", TEXT, "primary_branch_type"),
    Field("primary_branch.city", TEXT, "primary_branch_city"),
    Field("primary_branch.state", TEXT, "primary_branch_state"),
    Field("primary_branch.region", TEXT, "primary_branch_region"),
    Field("primary_branch.staff_count", INTEGER, "primary_branch_staff_count"),
    Field("primary_branch.established", INTEGER, "primary_branch_established_year"),
    Field("relationship_manager", TEXT),
    Field("mailing_address_same", BOOLEAN),
    Field("address.street", TEXT, "address_street"),
    Field("address.city", TEXT, "address_city"),
    Field("address.state", TEXT, "address_state"),
    Field("address.zip_code", TEXT, "address_zip_code"),
    Field("address.country", TEXT, "address_country"),
    Field("address.address_type", TEXT),
    Field("address.since_date", DATE, "address_since_date"),
    Field("address.verified", BOOLEAN, "address_verified"),
    Field("employment.employer", TEXT),
    Field("employment.status", TEXT, "employment_status"),
    Field("income_verification.method", TEXT, "income_verification_method"),
    Field("income_verification.verified", BOOLEAN, "income_verified"),
    Field("income_verification.verified_date", DATE, "income_verified_date"),
    Field("compliance.kyc_status", TEXT),
    Field("compliance.kyc_completed_date", DATE),
    Field("compliance.kyc_expiry_date", DATE),
    Field("compliance.aml_risk_score", DOUBLE),
    Field("compliance.aml_last_reviewed", DATE),
    Field("compliance.pep_status", TEXT),
    Field("compliance.fatca_status", TEXT),
    Field("compliance.crs_reportable", BOOLEAN),
    Field("compliance.sanctions_checked", BOOLEAN),
    Field("compliance.sanctions_last_checked", DATE),
    Field("compliance.tax_residency", TEXT),
    Field("compliance.tin", TEXT),
    Field("digital_profile.has_online_banking", BOOLEAN),
    Field("digital_profile.has_mobile_app", BOOLEAN),
    Field("digital_profile.mobile_app_version", TEXT),
    Field("digital_profile.last_login_date", TIMESTAMP),
    Field("digital_profile.last_login_channel", TEXT),
    Field("digital_profile.mfa_enabled", BOOLEAN),
    Field("digital_profile.mfa_method", TEXT),
    Field("digital_profile.preferred_language", TEXT),
    Field("digital_profile.paperless_enrolled", BOOLEAN),
    Field("digital_profile.consent.data_sharing", BOOLEAN, "consent_data_sharing"),
    Field(
        "digital_profile.consent.marketing_email", BOOLEAN, "consent_marketing_email"
    ),
    Field(
        "digital_profile.consent.terms_accepted_date",
        DATE,
        "consent_terms_accepted_date",
    ),
    Field("digital_profile.consent.terms_version", TEXT, "consent_terms_version"),
    Field("digital_profile.notification_preferences.Email", BOOLEAN, "notif_email"),
    Field("digital_profile.notification_preferences.SMS", BOOLEAN, "notif_sms"),
    Field(
        "digital_profile.notification_preferences.Push Notification",
        BOOLEAN,
        "notif_push",
    ),
    Field("digital_profile.notification_preferences.In-App", BOOLEAN, "notif_in_app"),
    Field("digital_profile.notification_preferences.Phone", BOOLEAN, "notif_phone"),
    Field("digital_profile.notification_preferences.Mail", BOOLEAN, "notif_mail"),
    Field("financial_summary.total_accounts", INTEGER),
    Field("financial_summary.total_deposit_balance", DOUBLE),
    Field("financial_summary.total_loan_outstanding", DOUBLE),
    Field("financial_summary.total_loans", INTEGER),
    Field("financial_summary.total_credit_cards", INTEGER),
    Field("financial_summary.total_credit_card_balance", DOUBLE),
    Field("financial_summary.estimated_net_worth", DOUBLE),
    Field("financial_summary.lifetime_value_score", DOUBLE),
    Field("financial_summary.churn_risk_score", DOUBLE),
    Field("financial_summary.relationship_depth", TEXT),
    Field("financial_summary.next_best_product", TEXT),
    Field("metadata.source_system", TEXT),
    Field("metadata.record_version", INTEGER),
    Field("metadata.last_updated", TIMESTAMP, "metadata_last_updated"),
    Field("metadata.etl_batch_id", TEXT),
    Field("metadata.data_quality_score", DOUBLE),
)

_ACCOUNT_FIELDS = (
    Field("account_id", TEXT),
    Field("product_id", TEXT),
    Field("product_name", TEXT),
    Field("product_type", TEXT),
    Field("product_category", TEXT),
    Field("account_status", TEXT),
    Field("opened_date", DATE, "account_opened_date"),
    Field("currency", TEXT, "account_currency"),
    Field("current_balance", DOUBLE),
    Field("available_balance", DOUBLE),
    Field("interest_earned_ytd", DOUBLE),
    Field("overdraft_protection", BOOLEAN),
    Field("monthly_fee_waived", BOOLEAN),
    Field("last_activity_date", DATE),
)

_TRANSACTION_FIELDS = (
    Field("transaction_id", TEXT),
    Field("transaction_type", TEXT),
    Field("transaction_date", DATE),
    Field("transaction_timestamp", TIMESTAMP),
    Field("amount", DOUBLE, "transaction_amount"),
    Field("currency", TEXT, "transaction_currency"),
    Field("description", TEXT, "transaction_description"),
    Field("status", TEXT, "transaction_status"),
    Field("channel", TEXT, "transaction_channel"),
    Field("reference_number", TEXT, "transaction_reference"),
    Field("merchant_name", TEXT),
    Field("merchant_category", TEXT),
    Field("merchant_city", TEXT),
    Field("is_international", BOOLEAN),
    Field("country_code", TEXT, "transaction_country_code"),
    Field("processing.processor", TEXT),
    Field("processing.authorization_code", TEXT),
    Field("processing.settlement_date", DATE),
    Field("fraud_flags.is_flagged", BOOLEAN, "fraud_is_flagged"),
    Field("fraud_flags.flag_reason", TEXT, "fraud_flag_reason"),
    Field("fraud_flags.reviewed", BOOLEAN, "fraud_reviewed"),
)

_LOAN_FIELDS = (
    Field("loan_id", TEXT),
    Field("loan_type", TEXT),
    Field("loan_purpose", TEXT),
    Field("loan_status", TEXT),
    Field("loan_amount", DOUBLE),
    Field("outstanding_balance", DOUBLE, "loan_outstanding_balance"),
    Field("interest_rate", DOUBLE, "loan_interest_rate"),
    Field("term_months", INTEGER, "loan_term_months"),
    Field("emi_amount", DOUBLE, "loan_emi_amount"),
    Field("disbursement_date", DATE, "loan_disbursement_date"),
    Field("maturity_date", DATE, "loan_maturity_date"),
    Field("payments_made", INTEGER, "loan_payments_made"),
    Field("missed_payments", INTEGER, "loan_missed_payments"),
    Field("next_payment_date", DATE, "loan_next_payment_date"),
    Field("next_payment_amount", DOUBLE, "loan_next_payment_amount"),
    Field("origination_fee", DOUBLE, "loan_origination_fee"),
    Field("prepayment_penalty", BOOLEAN, "loan_prepayment_penalty"),
    Field("collateral", TEXT, "loan_collateral"),
    Field("insurance", TEXT, "loan_insurance"),
    Field("co_borrower", TEXT, "loan_co_borrower"),
    Field("loan_officer_id", TEXT),
)

_CARD_FIELDS = (
    Field("card_id", TEXT),
    Field("card_number_masked", TEXT),
    Field("card_type", TEXT),
    Field("status", TEXT, "card_status"),
    Field("credit_limit", DOUBLE, "card_credit_limit"),
    Field("current_balance", DOUBLE, "card_current_balance"),
    Field("available_credit", DOUBLE, "card_available_credit"),
    Field("utilization_pct", DOUBLE, "card_utilization_pct"),
    Field("minimum_payment", DOUBLE, "card_minimum_payment"),
    Field("due_date", DATE, "card_due_date"),
    Field("issued_date", DATE, "card_issued_date"),
    Field("expiry_date", DATE, "card_expiry_date"),
    Field("rewards_points", INTEGER, "card_rewards_points"),
    Field("rewards_tier", TEXT, "card_rewards_tier"),
    Field("contactless_enabled", BOOLEAN, "card_contactless_enabled"),
    Field("international_transactions", BOOLEAN, "card_international_txn"),
)

_BENEFICIARY_FIELDS = (
    Field("beneficiary_id", TEXT),
    Field("name", TEXT, "beneficiary_name"),
    Field("relationship", TEXT, "beneficiary_relationship"),
    Field("percentage", DOUBLE, "beneficiary_percentage"),
    Field("added_date", DATE, "beneficiary_added_date"),
)

_OWNER_COLUMNS = ("customer_id", "primary_branch_id")

CUSTOMER = Entity("customer", "customers", "customers", _CUSTOMER_FIELDS)
ACCOUNT = Entity(
    "account", "accounts", "accounts", _ACCOUNT_FIELDS, CUSTOMER, _OWNER_COLUMNS
)
TRANSACTION = Entity(
    "transaction",
    "transactions",
    "transactions",
    _TRANSACTION_FIELDS,
    CUSTOMER,
    _OWNER_COLUMNS,
)
LOAN = Entity("loan", "loans", "loans", _LOAN_FIELDS, CUSTOMER, _OWNER_COLUMNS)
CARD = Entity("card", "cards", "credit_cards", _CARD_FIELDS, CUSTOMER, _OWNER_COLUMNS)
BENEFICIARY = Entity(
    "beneficiary",
    "beneficiaries",
    "beneficiaries",
    _BENEFICIARY_FIELDS,
    ACCOUNT,
    ("customer_id", "account_id"),
)

ENTITIES = (CUSTOMER, ACCOUNT, TRANSACTION, LOAN, CARD, BENEFICIARY)

COLUMN_TYPES = {
    field.column: field.type for entity in ENTITIES for field in entity.fields
}

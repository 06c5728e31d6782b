"""Jobs that load files or rows into a table and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.layers import bronze
from tellerlake.layers.typed_loads import load_with_spec, load_delimited
from tellerlake.operators.parsing import IGNORED, with_envelope
from tellerlake.plans.inputs import get_landing_table
from tellerlake.schema.declaration import TableSpec
from tellerlake.schema.fields import CARD, DATE, DOUBLE, TEXT, TIMESTAMP
from tellerlake.schema.tables import BRONZE, BRONZE_WITH_POSITIONS, LOAD_LOG
from tellerlake.sources.delimited import CsvFormat
from tellerlake.sources.inputs import UPLOAD_FILES, Inputs
from tellerlake.sources.json_files import JsonFormat
from tellerlake.sources.landing import CSV_EXTRACTS, FileFilter
from tellerlake.sources.warehouse import Warehouse

JSON_LINES = JsonFormat(compression="auto", lines=True)

LENIENT_JSON = JsonFormat(
    compression="auto",
    strip_outer_array=True,
    strip_null_values=True,
    allow_duplicate=True,
    ignore_utf8_errors=True,
)

TRANSACTION_CSV = CsvFormat(
    field_delimiter="|",
    header_lines=1,
    trim=True,
    null_words=("", "NULL", r"\N"),
    date_format="dd/MM/yyyy",
    timestamp_format="dd/MM/yyyy HH:mm:ss",
)

TRANSACTION_CSV_COLUMNS = {
    "transaction_id": TEXT,
    "customer_id": TEXT,
    "transaction_date": DATE,
    "transaction_timestamp": TIMESTAMP,
    "amount": DOUBLE,
    "currency": TEXT,
    "status": TEXT,
    "description": TEXT,
}

CARD_RECORDS = {
    "name": "card_records",
    "columns": [
        {"name": "record_id", "type": "bigint"},
        {"name": "card_id", "type": "string", "required": True},
        {"name": "customer_id", "type": "string", "required": True},
        {"name": "card_status", "type": "string", "default": "Unknown"},
        {"name": "card_credit_limit", "type": "decimal(18,2)", "required": True},
        {"name": "card_current_balance", "type": "decimal(18,2)"},
        {"name": "card_rewards_points", "type": "bigint", "default": 0},
        {"name": "card_expiry_date", "type": "date"},
    ],
    "key": ["record_id"],
    "cluster_by": ["customer_id"],
    "drop_before_create": True,
}


def bronze_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load landed JSON extracts into bronze and report each file as accepted or rejected.

    Raw documents are stored with their file name, timestamp and MD5 so that silver can be rebuilt
    at any time. Rejected files have a rejection reason instead of an ID.
    """
    warehouse = Warehouse.at(spark, output_dir)
    bronze.load_landing(warehouse, get_landing_table(spark, data_dir))
    return bronze.read_load_outcomes(warehouse)


def bronze_append_new_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new files to an existing bronze table and list all documents with an `is_new` flag.

    Use this to migrate a bronze table from another system: existing rows are preserved, and new
    IDs continue from its maximum ID.
    """
    warehouse = Warehouse.at(spark, output_dir)
    bronze.import_bronze(warehouse, Inputs(spark, data_dir).documents())
    bronze.load_landing(warehouse, get_landing_table(spark, data_dir))
    table = warehouse.table(BRONZE)
    imported_batch, *new_batches = table.batches()
    existing_df = table.read_batches([imported_batch]).selectExpr(
        "*", "false AS is_new"
    )
    new_df = table.read_batches(new_batches).selectExpr("*", "true AS is_new")
    return existing_df.unionByName(new_df).drop("json_data", "_copy_data_ts")


def json_lines_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load plain or gzipped JSON Lines uploads and return the load status of each file.

    Malformed lines are skipped, but an archive that cannot be fully decompressed loads no rows.
    """
    warehouse = Warehouse.at(spark, output_dir)
    uploads = get_landing_table(
        spark, data_dir, FileFilter("", (".jsonl", ".jsonl.gz")), UPLOAD_FILES
    )
    bronze.load_landing(warehouse, uploads, JSON_LINES)
    load_log_df = warehouse.table(LOAD_LOG).read()
    return load_log_df.select(
        "file_name",
        "status",
        "row_parsed",
        "row_count",
        "customer_count",
        "first_error_line",
    )


def json_lenient_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load JSON uploads with lenient parsing options and summarize each cleaned document.

    `customer_fields` is the total number of keys in the customer objects after nulls are stripped.
    """
    uploads = get_landing_table(
        spark, data_dir, FileFilter("", (".json", ".json.gz")), UPLOAD_FILES
    )
    warehouse = Warehouse.at(spark, output_dir)
    bronze.load_landing(warehouse, uploads, LENIENT_JSON)
    key_count_expr = f"greatest(size(try_cast(customer AS map<string, {IGNORED}>)), 0)"
    return with_envelope(
        warehouse.table(BRONZE_WITH_POSITIONS).read(), "json_data"
    ).selectExpr(
        "_stg_file_name AS file_name",
        "doc_pos",
        "string(envelope.bank) AS bank_name",
        "string(envelope.schema_version) AS schema_version",
        "record_count",
        f"aggregate(envelope.customers, 0L, (sum, customer) -> sum + {key_count_expr}) AS customer_fields",
    )


def csv_transactions_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load pipe-delimited transaction files and return each line as a typed or rejected row."""
    files = get_landing_table(spark, data_dir, CSV_EXTRACTS).files()
    warehouse = Warehouse.at(spark, output_dir)
    lines_df = load_delimited(
        warehouse, "csv_transactions", files, TRANSACTION_CSV_COLUMNS, TRANSACTION_CSV
    )
    return lines_df.drop("rejected_line")


def declared_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load card records into a config-defined table and return each with its load outcome.

    Nulls are filled with column defaults and values are cast to the declared types. Records still
    missing a required value are rejected, with the column name as the reason.
    """
    spec = TableSpec.from_config(CARD_RECORDS)
    cards_df = Inputs(spark, data_dir).snapshots(CARD)
    return load_with_spec(Warehouse.at(spark, output_dir), spec, cards_df)

"""Compare the file and document jobs with a pure-Python reference on all three datasets."""

import re
from collections import defaultdict
from hashlib import md5

import pyarrow.compute as pc
import pytest

from tellerlake.schema.fields import CARD, CUSTOMER, ENTITIES, LOAN, TRANSACTION
from tests import brute_force
from tests.brute_force import UNPARSEABLE, customer_count, items, lookup, parse
from tests.support import (
    assert_same_rows,
    parametrize_jobs,
    read_input_rows,
    arrow_to_tuples,
)


def assert_columns_match(result, expected_rows):
    expected = ([row[name] for name in result.schema.names] for row in expected_rows)
    assert_same_rows(arrow_to_tuples(result), expected)


def get_expected_ingested_documents(data_dir):
    files = brute_force.get_landed_files(
        read_input_rows(data_dir, "landing_files"), "raw-data/json/", ".json"
    )
    for (file_name, modified_at), content in files.items():
        document = parse(content)
        record_count = customer_count(document)
        reject_reason = (
            "malformed"
            if document is UNPARSEABLE
            else "no_customers" if record_count is None else None
        )
        yield {
            "index_record_ts": modified_at,
            "record_count": record_count,
            "json_version": "v3.0",
            "_stg_file_name": file_name,
            "_stg_file_load_ts": modified_at,
            "_stg_file_md5": md5(content.encode()).hexdigest(),
            "reject_reason": reject_reason,
        }


def assert_ids_unique_above(result, lower_bound):
    ids = result["id"].to_pylist()
    assert len(set(ids)) == len(ids)
    assert all(document_id > lower_bound for document_id in ids)


@parametrize_jobs("bronze_load")
def test_bronze_load(result, data_dir):
    assert_columns_match(result.drop("id"), get_expected_ingested_documents(data_dir))
    assert_ids_unique_above(result.filter(pc.field("reject_reason").is_null()), 0)
    assert result["id"].is_valid() == result["reject_reason"].is_null()


@parametrize_jobs("bronze_auto_ingest")
def test_bronze_auto_ingest(result, data_dir):
    accepted = [
        row
        for row in get_expected_ingested_documents(data_dir)
        if not row["reject_reason"]
    ]
    assert_columns_match(result.drop("id"), accepted)
    assert_ids_unique_above(result, 0)


@parametrize_jobs("bronze_append_new_files")
def test_bronze_append_new_files(result, data_dir):
    existing_rows = read_input_rows(data_dir, "raw_documents")
    existing_keys = {
        (row["_stg_file_name"], row["index_record_ts"]) for row in existing_rows
    }
    expected_new_rows = [
        row
        for row in get_expected_ingested_documents(data_dir)
        if not row["reject_reason"]
        and (row["_stg_file_name"], row["index_record_ts"]) not in existing_keys
    ]
    old_rows = result.filter(~pc.field("is_new"))
    new_rows = result.filter(pc.field("is_new"))
    assert_columns_match(old_rows.drop("is_new"), existing_rows)
    assert_columns_match(new_rows.drop(["is_new", "id"]), expected_new_rows)
    assert_ids_unique_above(
        new_rows, max((row["id"] for row in existing_rows), default=0)
    )


@parametrize_jobs("json_lines_load")
def test_json_lines_load(result, data_dir):
    expected = []
    for file_name, content in brute_force.decompress_uploads(
        read_input_rows(data_dir, "upload_files"), ".jsonl"
    ):
        counts_by_line = {
            line_no: customer_count(parse(line))
            for line_no, line in enumerate(re.split(b"\r?\n", content or b""), start=1)
            if line.strip(b" ")
        }
        valid_counts = [count for count in counts_by_line.values() if count is not None]
        rejected_line_nos = [
            line_no for line_no, count in counts_by_line.items() if count is None
        ]
        has_errors = rejected_line_nos or content is None
        status = (
            "Loaded"
            if not has_errors
            else "Partially loaded" if valid_counts else "Load failed"
        )
        expected.append(
            (
                file_name,
                status,
                len(counts_by_line),
                len(valid_counts),
                sum(valid_counts),
                min(rejected_line_nos, default=None),
            )
        )

    assert_same_rows(arrow_to_tuples(result), expected)


@parametrize_jobs("json_lenient_load")
def test_json_lenient_load(result, data_dir):
    def drop_null_fields(pairs):
        return {key: value for key, value in dict(pairs).items() if value is not None}

    expected = []
    for file_name, content in brute_force.decompress_uploads(
        read_input_rows(data_dir, "upload_files"), ".json"
    ):
        parsed = parse((content or b"").decode(errors="replace"), drop_null_fields)
        for position, document in enumerate(
            parsed if isinstance(parsed, list) else [parsed]
        ):
            if customer_count(document) is not None:
                key_count = sum(
                    len(customer)
                    for customer in document["customers"]
                    if isinstance(customer, dict)
                )
                header = document.get("bank"), document.get("schema_version")
                expected.append(
                    (file_name, position, *header, customer_count(document), key_count)
                )

    assert_same_rows(arrow_to_tuples(result), expected)


@parametrize_jobs("csv_transactions_load")
def test_csv_transactions_load(result, data_dir):
    files = brute_force.get_landed_files(
        read_input_rows(data_dir, "landing_files"), "raw-data/csv/", ".csv"
    )
    expected = [
        (*file_key, line_no, *brute_force.parse_csv_line(line))
        for file_key, content in files.items()
        for line_no, line in enumerate(re.split("\r?\n", content), start=1)
        if line_no > 1 and line
    ]

    assert_same_rows(arrow_to_tuples(result), expected)


@pytest.mark.parametrize(
    "job, entity",
    [
        (f"silver_{entity.plural}", entity)
        for entity in (CUSTOMER, TRANSACTION, LOAN, CARD)
    ],
)
def test_silver_table(result, data_dir, entity):
    assert_columns_match(
        result, brute_force.silver(read_input_rows(data_dir, "raw_documents"), entity)
    )


@parametrize_jobs("silver_wide")
def test_silver_wide(result, data_dir):
    assert len(result.columns) == 174
    assert_columns_match(
        result, brute_force.wide(read_input_rows(data_dir, "raw_documents"))
    )


@parametrize_jobs("dim_customer")
def test_dim_customer(result, data_dir):
    snapshots = [
        row
        for row in read_input_rows(data_dir, "customer_snapshots")
        if row["customer_id"]
    ]
    order_by = ["index_record_ts", "record_id"]
    expected = brute_force.greatest_per_group(snapshots, ["customer_id"], order_by)

    assert_columns_match(result, expected)


@parametrize_jobs("cast_failure_report")
def test_cast_failure_report(result, data_dir):
    documents = [
        parse(row["json_data"]) for row in read_input_rows(data_dir, "raw_documents")
    ]
    expected = []
    for entity in ENTITIES:
        records = [
            pair
            for document in documents
            for pair in brute_force.walk(document, entity.nesting)
        ]
        for field in (field for field in entity.fields if field.type != "string"):
            missing_count = sum(
                lookup(element, *field.keys) is None for element, _ in records
            )
            null_count = sum(columns[field.column] is None for _, columns in records)
            expected.append(
                (field.column, len(records), missing_count, null_count - missing_count)
            )

    assert len(expected) == 87
    assert_same_rows(arrow_to_tuples(result), expected)


@parametrize_jobs("schema_drift_report")
def test_schema_drift_report(result, data_dir):
    field_paths = {tuple(field.keys) for field in CUSTOMER.fields}
    object_paths = {
        path[:depth] for path in field_paths for depth in range(1, len(path))
    }
    array_paths = {("accounts",), ("transactions",), ("loans",), ("credit_cards",)}

    def find_unknown_paths(value, path=()):
        for key in value if isinstance(value, dict) else ():
            if (*path, key) in object_paths:
                yield from find_unknown_paths(value[key], (*path, key))
            elif (*path, key) not in field_paths | array_paths:
                yield ".".join((*path, key))

    occurrences_by_path = defaultdict(list)
    for row in read_input_rows(data_dir, "raw_documents"):
        for customer in items(parse(row["json_data"]), "customers"):
            for path in set(find_unknown_paths(customer)):
                occurrences_by_path[path].append((row["index_record_ts"], row["id"]))
    expected = [
        (
            path,
            len(occurrences),
            len(set(occurrences)),
            min(occurrences)[0],
            max(occurrences)[0],
        )
        for path, occurrences in occurrences_by_path.items()
    ]

    assert_same_rows(arrow_to_tuples(result), expected)

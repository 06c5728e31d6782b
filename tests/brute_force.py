"""Pure-Python reference implementations of file parsing and document flattening."""

import gzip
import json
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from tellerlake.schema.fields import (
    ACCOUNT,
    BENEFICIARY,
    CARD,
    CUSTOMER,
    LOAN,
    TRANSACTION,
)

UNPARSEABLE = object()


def parse(text, object_pairs_hook=None):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        return json.loads(
            text, object_pairs_hook=object_pairs_hook or reject_duplicate_keys
        )
    except ValueError:
        return UNPARSEABLE


def lookup(value, *keys):
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def items(value, key):
    child = lookup(value, key)
    return child if isinstance(child, list) else []


def customer_count(value):
    customers = lookup(value, "customers")
    return len(customers) if isinstance(customers, list) else None


def convert(value, data_type):
    if value is None:
        return None
    compact_json = json.dumps(
        value, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    text = value if isinstance(value, str) else compact_json
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text)
    try:
        if data_type == "double":
            return float(text)
        if data_type == "bigint":
            return int(Decimal(text).quantize(1, ROUND_HALF_UP))
        timestamp = datetime.fromisoformat(text).replace(tzinfo=None)
        return timestamp.date() if data_type == "date" else timestamp
    except (ValueError, ArithmeticError):
        return None


def convert_fields(element, entity):
    return {f.column: convert(lookup(element, *f.keys), f.type) for f in entity.fields}


def greatest_per_group(documents, group_by, order):
    def sort_key(row):
        return [(row[column] is not None, row[column]) for column in order]

    return {
        tuple(row[c] for c in group_by): row for row in sorted(documents, key=sort_key)
    }.values()


def walk(value, nesting):
    """Yield each leaf element with the positions and typed fields of itself and its ancestors."""
    entity, *descendants = nesting
    for position, element in enumerate(items(value, entity.array)):
        entity_columns = {entity.position: position, **convert_fields(element, entity)}
        for leaf, nested_columns in (
            walk(element, descendants) if descendants else [(element, {})]
        ):
            yield leaf, entity_columns | nested_columns


def silver(documents, entity):
    group_by = ["index_record_ts", "_stg_file_name"]
    order = ["_copy_data_ts", "id"]
    for row in greatest_per_group(documents, group_by, order):
        payload = parse(row["json_data"])
        for _, columns in walk(payload, entity.nesting):
            yield {
                **row,
                "document_id": row["id"],
                "bank_name": lookup(payload, "bank"),
                **columns,
            }


def wide(documents):
    def explode_outer(parent, entity):
        return [
            convert_fields(element, entity)
            for element in items(parent, entity.array) or [None]
        ]

    order = ["_stg_file_load_ts", "_stg_file_name", "id"]
    for row in greatest_per_group(documents, ["index_record_ts"], order):
        payload = parse(row["json_data"])
        for customer in items(payload, "customers") or [None]:
            customer_row = {
                **row,
                "bank_name": lookup(payload, "bank"),
                **convert_fields(customer, CUSTOMER),
            }
            account_rows = [
                convert_fields(account, ACCOUNT) | beneficiary
                for account in items(customer, "accounts") or [None]
                for beneficiary in explode_outer(account, BENEFICIARY)
            ]
            sibling_rows = [
                explode_outer(customer, entity) for entity in (TRANSACTION, LOAN, CARD)
            ]
            for account_row, transaction, loan, card in product(
                account_rows, *sibling_rows
            ):
                yield customer_row | account_row | transaction | loan | card


def get_landed_files(notifications, prefix, suffix):
    return {
        (row["file_name"], row["modified_at"]): row["content"]
        for row in notifications
        if row["file_name"].startswith(prefix) and row["file_name"].endswith(suffix)
    }


def decompress_uploads(uploads, suffix):
    """Yield each matching upload's name and bytes, with None as the bytes of a corrupt archive."""
    for row in uploads:
        if row["file_name"].endswith(suffix):
            yield row["file_name"], row["content"]
        elif row["file_name"].endswith(f"{suffix}.gz"):
            try:
                yield row["file_name"], gzip.decompress(row["content"])
            except EOFError:
                yield row["file_name"], None


def parse_csv_line(line):
    """Parse a transaction line into eight typed values and a reject reason (None if valid)."""
    tokens = [""]
    for character in line:
        if character == "|" and tokens[-1].count('"') % 2 == 0:
            tokens.append("")
        else:
            tokens[-1] += character
    if len(tokens) != 8:
        return (*[None] * 8, "column_count")
    fields = []
    for token in (token.strip(" ") for token in tokens):
        unquoted_value = None if token in ("", "NULL", "\\N") else token
        fields.append(
            token[1:-1].replace('""', '"') if token.startswith('"') else unquoted_value
        )
    parsers = {
        2: lambda text: datetime.strptime(text, "%d/%m/%Y").date(),
        3: lambda text: datetime.strptime(text, "%d/%m/%Y %H:%M:%S"),
        4: lambda text: float(re.sub("[a-zA-Z]", "?", text)),
    }
    try:
        for index, parser in parsers.items():
            fields[index] = None if fields[index] is None else parser(fields[index])
    except ValueError:
        return (*[None] * 8, "bad_value")
    return (*fields, None)

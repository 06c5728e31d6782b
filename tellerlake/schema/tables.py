"""Table specs for the bronze and silver layers and the load and refresh logs."""

from __future__ import annotations

from dataclasses import replace

from tellerlake.schema.declaration import TableSpec, make_column_specs
from tellerlake.schema.fields import (
    COLUMN_TYPES,
    CUSTOMER,
    INTEGER,
    TEXT,
    TIMESTAMP,
    Entity,
)

# A path can be overwritten, so a file is identified by both its name and its modification time.
FILE_KEY = ("file_name", "modified_at")

BRONZE = TableSpec(
    "bronze",
    make_column_specs(
        {
            "id": INTEGER,
            "index_record_ts": TIMESTAMP,
            "json_data": TEXT,
            "record_count": INTEGER,
            "json_version": TEXT,
            "_stg_file_name": TEXT,
            "_stg_file_load_ts": TIMESTAMP,
            "_stg_file_md5": TEXT,
            "_copy_data_ts": TIMESTAMP,
        },
        required=("id", "index_record_ts", "json_data", "record_count", "json_version"),
    ),
    key=("id",),
    large_values=True,
)

# Bronze data files also store each document's position in its source file. This spec exposes it.
BRONZE_WITH_POSITIONS = replace(
    BRONZE,
    columns=(
        *BRONZE.columns,
        *make_column_specs({"line_no": INTEGER, "doc_pos": "int"}),
    ),
)

QUARANTINE = TableSpec(
    "bronze_quarantine",
    make_column_specs(
        {
            "file_name": TEXT,
            "modified_at": TIMESTAMP,
            "file_md5": TEXT,
            "line_no": INTEGER,
            "doc_pos": "int",
            "reject_reason": TEXT,
            "content": "binary",
        }
    ),
    large_values=True,
)

LOAD_ATTEMPT_COLUMNS = {
    "load_id": INTEGER,
    "file_name": TEXT,
    "status": TEXT,
    "row_count": INTEGER,
    "row_parsed": INTEGER,
    "first_error_message": TEXT,
    "last_load_time": TIMESTAMP,
}

LOAD_LOG = TableSpec(
    "load_log",
    make_column_specs(
        {
            **LOAD_ATTEMPT_COLUMNS,
            "modified_at": TIMESTAMP,
            "customer_count": INTEGER,
            "first_error_line": INTEGER,
        }
    ),
    auto_compact=True,
)

REFRESH_LOG = TableSpec(
    "refresh_log",
    make_column_specs(
        {
            "refresh_id": INTEGER,
            "table_name": TEXT,
            "refresh_state": TEXT,
            "refresh_action": TEXT,
            "refresh_start_time": TIMESTAMP,
            "refresh_end_time": TIMESTAMP,
            "rows_changed": INTEGER,
        }
    ),
    auto_compact=True,
)

# The source file and load time of a silver row.
LINEAGE_COLUMNS = {"_stg_file_name": TEXT, "_copy_data_ts": TIMESTAMP}


def entity_columns(entity: Entity) -> dict[str, str]:
    """Map an entity's column names to their types, with inherited columns before its own."""
    names = [*entity.inherits, *(field.column for field in entity.fields)]
    return {name: COLUMN_TYPES[name] for name in names}


def silver_spec(entity: Entity) -> TableSpec:
    """Build an entity's silver table spec, with one row per array element in each document."""
    types = {
        "document_id": INTEGER,
        **{level.position: "int" for level in entity.nesting},
        "index_record_ts": TIMESTAMP,
        **({"bank_name": TEXT} if entity is CUSTOMER else {}),
        **entity_columns(entity),
        **LINEAGE_COLUMNS,
    }
    return TableSpec(f"silver_{entity.plural}", make_column_specs(types))


def snapshot_spec(entity: Entity) -> TableSpec:
    """Build the spec for pre-flattened silver rows, linked by record ID instead of position."""
    types = {
        "record_id": INTEGER,
        **({f"{entity.parent.name}_record_id": INTEGER} if entity.parent else {}),
        "index_record_ts": TIMESTAMP,
        **entity_columns(entity),
        **LINEAGE_COLUMNS,
    }
    return TableSpec(f"{entity.name}_snapshots", make_column_specs(types))

"""Load rows into declared tables, routing rejected rows to `<table>_quarantine`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tellerlake.operators.aggregates import union_all
from tellerlake.operators.constraints import conform
from tellerlake.operators.merge import append_new, filter_new_rows
from tellerlake.schema.declaration import TableSpec, make_column_specs
from tellerlake.schema.fields import INTEGER, TEXT, TIMESTAMP
from tellerlake.schema.tables import FILE_KEY
from tellerlake.session import run_concurrently
from tellerlake.sources.delimited import CsvFormat, read_delimited
from tellerlake.sources.scratch import staged
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse

_ACCEPTED = "reject_reason IS NULL"
_REJECTED = "reject_reason IS NOT NULL"


def load_with_spec(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Conform `df` to a table spec, drop exact duplicates and write the result.

    With `drop_before_create` the table is overwritten. Otherwise rows are appended, skipping
    those whose key already exists. The quarantine holds only the latest load's rejected rows.
    Returns the union of the table and its quarantine.
    """
    table = warehouse.table(spec)

    def write_accepted(accepted_df: DataFrame) -> int:
        if spec.drop_before_create:
            return table.replace(accepted_df)
        return (
            append_new(table, accepted_df, spec.key)
            if spec.key
            else table.append(accepted_df)
        )

    with staged(conform(df, spec).distinct()) as conformed_df:
        quarantine = _get_quarantine_table(warehouse, spec.name, conformed_df)
        run_concurrently(
            warehouse.spark,
            [
                lambda: write_accepted(conformed_df.filter(_ACCEPTED)),
                lambda: quarantine.replace(conformed_df.filter(_REJECTED)),
            ],
        )
    return union_all([table.read(), quarantine.read()])


def load_delimited(
    warehouse: Warehouse,
    table_name: str,
    files: DataFrame,
    column_types: Mapping[str, str],
    csv_format: CsvFormat,
) -> DataFrame:
    """Append delimited files to the typed table `table_name`, skipping files already loaded.

    The quarantine is written first, so any file present in the table is fully loaded and is not
    parsed again. Returns the union of the table and its quarantine.
    """
    lineage_types = {"file_name": TEXT, "modified_at": TIMESTAMP, "line_no": INTEGER}
    table = warehouse.table(
        TableSpec(table_name, make_column_specs({**lineage_types, **column_types}))
    )
    new_files = filter_new_rows(table, files, FILE_KEY)
    with staged(read_delimited(new_files, column_types, csv_format)) as parsed_df:
        quarantine = _get_quarantine_table(warehouse, table_name, parsed_df)
        append_new(quarantine, parsed_df.filter(_REJECTED), FILE_KEY)
        table.append(parsed_df.filter(_ACCEPTED))
    return union_all([table.read(), quarantine.read()])


def _get_quarantine_table(
    warehouse: Warehouse, table_name: str, source_df: DataFrame
) -> Table:
    return warehouse.table(
        TableSpec(f"{table_name}_quarantine", make_column_specs(dict(source_df.dtypes)))
    )

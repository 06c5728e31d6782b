"""Compare warehouse reports with reference SQL run on the same records in snapshot format."""

from itertools import count

import pyarrow as pa
import pytest

from tellerlake.plans import warehouse as jobs
from tellerlake.plans.sql import load_cross_check_queries
from tellerlake.reports.stored import DASHBOARD_REPORTS, HISTORY_REPORTS
from tellerlake.schema.fields import ENTITIES
from tellerlake.schema.tables import silver_spec, snapshot_spec
from tellerlake.sources.warehouse import Warehouse
from tests.support import append_part_file, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def built(spark, data_dir, tmp_path_factory):
    """Return a prebuilt warehouse for the jobs to reuse."""
    root = str(tmp_path_factory.mktemp("built"))
    jobs.warehouse_dashboard(spark, data_dir, root)
    return Warehouse(spark, root)


@pytest.fixture(scope="module")
def by_sql(built, tmp_path_factory):
    """Yield a runner for a job's SQL on silver rows, with IDs ordered by time, file and position."""

    def get_record_key(row, entity):
        positions = (row[level.position] for level in entity.nesting)
        return entity.name, row["index_record_ts"], row["_stg_file_name"], *positions

    snapshot_dir = tmp_path_factory.mktemp("snapshots")
    silver_rows = {
        entity: built.table(silver_spec(entity)).read().toArrow().to_pylist()
        for entity in ENTITIES
    }
    record_ids = dict(
        zip(
            sorted(
                get_record_key(row, entity)
                for entity, rows in silver_rows.items()
                for row in rows
            ),
            count(),
        )
    )
    for entity, rows in silver_rows.items():
        for row in rows:
            row["record_id"] = record_ids[get_record_key(row, entity)]
            if entity.parent:
                row[f"{entity.parent.name}_record_id"] = record_ids[
                    get_record_key(row, entity.parent)
                ]
        append_part_file(snapshot_dir, snapshot_spec(entity), rows)
    with connect_duckdb(snapshot_dir) as connection:
        yield lambda name: connection.sql(
            load_cross_check_queries()[name]
        ).to_arrow_table()


def test_dashboard_cells_match_reference_sql(spark, data_dir, built, by_sql):
    expected = []
    for name in DASHBOARD_REPORTS:
        for position, row in enumerate(by_sql(name).to_pylist(), 1):
            for column, cell in row.items():
                is_number = isinstance(cell, int | float)
                values = (None, float(cell)) if is_number else (cell, None)
                expected.append((name, position, column, *values))

    assert_same_rows(
        jobs.warehouse_dashboard(spark, data_dir, built.root).collect(), expected
    )


def test_history_reports_are_stored_and_profiled(spark, data_dir, built, by_sql):
    profiles = jobs.warehouse_history_reports(spark, data_dir, built.root).collect()

    expected = []
    for name in HISTORY_REPORTS:
        reference = by_sql(name)
        stored_df = spark.read.parquet(built.path(name)).select(reference.column_names)
        assert_same_rows(
            stored_df.collect(), (row.values() for row in reference.to_pylist())
        )
        for field in reference.schema:
            values = reference[field.name].drop_null().to_pylist()
            distinct_count = None if field.type == pa.float64() else len(set(values))
            total = (
                float(sum(values))
                if values and isinstance(values[0], int | float)
                else None
            )
            expected.append(
                (name, field.name, len(reference), len(values), distinct_count, total)
            )
    assert_same_rows(profiles, expected)

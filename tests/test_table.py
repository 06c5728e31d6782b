"""Tests for stored tables: appends, overwrites, upserts, constraints and catalog views."""

from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tellerlake.layers.typed_loads import load_with_spec
from tellerlake.operators.constraints import ConstraintViolation
from tellerlake.operators.merge import (
    append_new,
    filter_newer_rows,
    filter_new_rows,
    upsert,
)
from tellerlake.schema.declaration import ColumnSpec, TableSpec, make_column_specs
from tellerlake.session import run_concurrently
from tellerlake.sources import table as table_module
from tellerlake.sources.scratch import scratch_path, staged
from tellerlake.sources.warehouse import Warehouse
from tests.support import (
    create_dataframe,
    is_shuffled_before_reduction,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)

PLAIN_SPEC = TableSpec(
    "things", make_column_specs({"name": "string", "version": "bigint"})
)
UPSERT_SPEC = replace(PLAIN_SPEC, replace_by="name")


@pytest.fixture
def things(spark):
    return lambda *rows: create_dataframe(
        spark, PLAIN_SPEC, [dict(zip(PLAIN_SPEC.names, row)) for row in rows]
    )


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    df = warehouse.table(PLAIN_SPEC).read()

    assert df.dtypes == [("name", "string"), ("version", "bigint")]
    assert df.isEmpty()


def test_read_returns_snapshot_unaffected_by_later_writes(warehouse, things):
    table = warehouse.table(PLAIN_SPEC)
    table.append(things(("a", 1)))
    first_snapshot = table.read()
    table.append(things(("a", 2)))
    second_snapshot = table.read()
    table.replace(things(("b", 3)))

    assert collect_sorted_rows(first_snapshot) == [("a", 1)]
    assert collect_sorted_rows(second_snapshot) == [("a", 1), ("a", 2)]
    assert collect_sorted_rows(table.read()) == [("b", 3)]
    assert table.batches() == [3]
    assert table.retired_folders() == [f"{warehouse.root}/things/generation=1"]


def test_constraint_violation_leaves_table_unchanged(warehouse, things):
    columns = (
        ColumnSpec("name", "string", required=True),
        ColumnSpec("version", "bigint"),
    )
    table = warehouse.table(TableSpec("things", columns, key=("name",)))
    table.append(things(("a", 1)))

    with pytest.raises(Exception, match="required column name is null"):
        table.replace(things(("b", 1), (None, 2)))
    with pytest.raises(ConstraintViolation):
        table.append(things(("b", 1), ("b", 2)))

    assert collect_sorted_rows(table.read()) == [("a", 1)]


def test_append_rejects_duplicate_batch_number(warehouse, things):
    table = warehouse.table(PLAIN_SPEC)
    table.append(things(("a", 1)), batch=5)

    with pytest.raises(OSError, match="cannot publish"):
        table.append(things(("b", 1)), batch=5)

    assert table.batches() == [5] and collect_sorted_rows(table.read()) == [("a", 1)]


def test_append_new_skips_existing_keys(warehouse, things):
    table = warehouse.table(PLAIN_SPEC)
    append_new(table, things(("a", 1)), ["name"])

    assert append_new(table, things(("a", 2), ("b", 2)), ["name"]) == 1
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_existing_key_lookup_pushes_down_range_predicate(spark, warehouse, things):
    table = warehouse.table(PLAIN_SPEC)
    table.append(things(("a", 1), ("m", 1)))

    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            filter_new_rows(table, things(("m", 2), ("p", 2)), ["name"])
        )

    assert "GreaterThanOrEqual(name,m), LessThanOrEqual(name,p)" in plan


def test_upserts_are_visible_in_reads_and_catalog_across_compaction(
    spark, tmp_path, things, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_BATCHES", 3)
    table = Warehouse(spark, str(tmp_path), "upserted_", "default").table(UPSERT_SPEC)
    steps = [
        ([("a", 5), ("b", 5)], 2, [("a", 5), ("b", 5)]),
        ([("a", 6), ("b", 4)], 1, [("a", 6), ("b", 5)]),
        ([("a", 7), ("c", 1)], 2, [("a", 7), ("b", 5), ("c", 1)]),
        ([("a", 7), ("b", 8)], 1, [("a", 7), ("b", 8), ("c", 1)]),
    ]
    for step, (source_rows, expected_write_count, expected_rows) in enumerate(steps):
        assert upsert(table, things(*source_rows)) == expected_write_count
        if step == 0:
            table.register()
        assert (
            collect_sorted_rows(table.read())
            == collect_sorted_rows(spark.table("upserted_things"))
            == expected_rows
        )

    assert (table.generation(), table.batches()) == (2, [3, 4])


@pytest.mark.parametrize("is_large", [False, True])
def test_reads_and_merges_do_not_shuffle_base_batch(
    spark, tmp_path, things, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr("tellerlake.sources.buckets.BYTES_PER_BUCKET", 1)
        monkeypatch.setattr("tellerlake.operators.joins.BROADCAST_BYTES", 0)
        monkeypatch.setattr(table_module, "SMALL_CHANGES_BYTES", 0)
    table = Warehouse(
        spark, str(tmp_path / "it's"), f"large{is_large}_", "default"
    ).table(UPSERT_SPEC)
    upsert(table, things(*((f"n{n}", 1) for n in range(300))))
    upsert(table, things(("n1", 2), ("new", 2)))
    source_df = things(("n1", 1), ("n2", 3))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        table.register()
        totals = [
            df.groupBy().sum() for df in (table.read(), spark.table(table.sql_name))
        ]
        updates_df = filter_newer_rows(table, source_df)

        assert not any(
            is_shuffled_before_reduction(df, "batch=1") for df in (*totals, updates_df)
        )
        assert ("Broadcast" in get_physical_plan(totals[1])) != is_large
        assert is_shuffled_before_reduction(
            table.read().join(source_df, "version", "full"), "batch=1"
        )
        assert [total.first()[0] for total in totals] == [303, 303]
        assert collect_sorted_rows(updates_df, "name", "version") == [("n2", 3)]


def test_compaction_does_not_rewrite_base_for_small_changes(
    spark, warehouse, things, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_BATCHES", 3)
    table = warehouse.table(UPSERT_SPEC)
    table.append(spark.range(20_000).selectExpr("string(id) AS name", "0L AS version"))
    base_files = set(table.read().inputFiles())

    for version in range(1, 7):
        upsert(table, things(("7", version), (f"new{version}", version)).coalesce(1))

    changed_rows = [("7", 6), *((f"new{version}", version) for version in range(1, 7))]
    assert collect_sorted_rows(table.read().filter("version > 0")) == changed_rows
    assert table.read().count() == 20_006 and table.generation() == 1
    assert (
        len({Path(file).parent for file in set(table.read().inputFiles()) - base_files})
        == 3
    )
    assert [Path(folder).name for folder in table.retired_folders()] == ["through=3"]


def test_empty_append_creates_no_directory(warehouse, things):
    table = warehouse.table(PLAIN_SPEC)
    table.append(things(("a", 1)))
    paths_before = set(Path(warehouse.root).rglob("*"))

    assert table.append(things()) == 0
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_write_updates_stale_view_over_deleted_files(spark, tmp_path, things):
    with staged(things(("gone", 0))) as staged_df:
        spark.sql(
            f"CREATE VIEW stale_things AS SELECT * FROM parquet.`{staged_df.inputFiles()[0]}`"
        )
        spark.sql("CREATE VIEW stale_names AS SELECT name FROM stale_things")

    Warehouse(spark, str(tmp_path), "stale_", "default").table(PLAIN_SPEC).replace(
        things(("a", 1))
    )

    assert collect_sorted_rows(spark.table("stale_names")) == [("a",)]


def test_concurrent_appends_lose_no_rows_during_auto_compaction(
    spark, warehouse, things, monkeypatch
):
    monkeypatch.setattr(table_module, "COMPACT_AFTER_BATCHES", 3)
    log_spec = replace(PLAIN_SPEC, auto_compact=True)

    def write_entries(name):
        for version in range(4):
            warehouse.table(log_spec).append(things((name, version)))

    run_concurrently(spark, [partial(write_entries, name) for name in "abc"])

    assert collect_sorted_rows(warehouse.table(log_spec).read()) == [
        (name, n) for name in "abc" for n in range(4)
    ]
    assert warehouse.table(log_spec).generation() > 1


def test_reading_large_batch_range_excludes_adjacent_batches(
    warehouse, things, monkeypatch
):
    monkeypatch.setattr(table_module, "_MAX_NAMED_FOLDERS", 1)
    table = warehouse.table(PLAIN_SPEC)
    for batch in (1, 2, 10, 11):
        table.append(things(("a", batch)), batch)

    assert collect_sorted_rows(table.read_batches([2, 10])) == [("a", 10), ("a", 2)]


def test_clustering_sorts_rows_and_splits_skewed_key_across_files(
    spark, warehouse, things
):
    spec = replace(PLAIN_SPEC, cluster_by=("name",))
    rows = [("hot" if n % 4 else f"cold{n}", n) for n in range(400)]

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.table(spec).replace(things(*rows))

    files = sorted(Path(warehouse.root).rglob("*.parquet"))
    names_per_file = [pq.ParquetFile(file).read()["name"].to_pylist() for file in files]
    assert sum(names_per_file, []) == sorted(name for name, _ in rows)
    assert sum("hot" in names for names in names_per_file) > 2


@pytest.mark.parametrize("drop, kept", [(True, ["b"]), (False, ["a", "b"])])
def test_load_with_spec_drops_table_only_when_configured(warehouse, things, drop, kept):
    columns = [
        {"name": "name", "type": "string", "required": True},
        {"name": "version", "type": "tinyint", "default": 9},
    ]
    spec = TableSpec.from_config(
        {
            "name": "things",
            "columns": columns,
            "key": ["name"],
            "drop_before_create": drop,
        }
    )
    first_load_df = load_with_spec(
        warehouse, spec, things(("a", None), ("b", 300), ("b", 300), (None, 1))
    )
    load_with_spec(warehouse, spec, things(("b", 2)))

    assert collect_sorted_rows(first_load_df) == [
        ("a", 9, None),
        ("b", None, None),
        (None, 1, "name"),
    ]
    assert collect_sorted_rows(warehouse.table(spec).read(), "name") == [
        (name,) for name in kept
    ]


def test_rejects_invalid_table_specs_and_prefixes(spark):
    with pytest.raises(ValueError, match="does not declare"):
        replace(PLAIN_SPEC, key=("missing",))
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        replace(PLAIN_SPEC, name="../elsewhere")
    with pytest.raises(ValueError, match="letters, digits and underscores"):
        Warehouse(spark, "root", prefix="a; b")


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )

    assert scratch_path(spark, "work").startswith(checkpoint_dir)


@pytest.mark.parametrize("master, allowed", [("local[2]", True), ("yarn", False)])
def test_checkpoint_dir_is_optional_only_in_local_mode(
    tmp_path, monkeypatch, master, allowed
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    context = Mock(master=master, **{"getCheckpointDir.side_effect": [None, "chosen"]})
    session = Mock(conf={}, sparkContext=context)

    with (
        nullcontext()
        if allowed
        else pytest.raises(ValueError, match="spark.checkpoint.dir")
    ):
        assert scratch_path(session, "work").startswith("chosen/")

    assert context.setCheckpointDir.called == allowed


def test_staged_files_are_deleted_on_context_exit(things):
    with staged(things(("a", 1))) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert file.exists() and collect_sorted_rows(staged_df) == [("a", 1)]

    assert not file.parents[1].exists() and file.parents[2].exists()

"""Silver: one typed table per entity, with a row for every array element of every document."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tellerlake.layers.bronze import IMPORTED_BATCH
from tellerlake.layers.refresh import Backlog, Refresh, compute_backlog, run_refreshes
from tellerlake.operators.aggregates import summarize
from tellerlake.operators.joins import fits_broadcast
from tellerlake.operators.parsing import repartition_if_few_splits
from tellerlake.operators.unnest import (
    explode_customers,
    explode_entity,
    typed_column_exprs,
)
from tellerlake.schema.fields import ENTITIES, Entity
from tellerlake.schema.tables import BRONZE, entity_columns, silver_spec, snapshot_spec
from tellerlake.sources.scratch import staged
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse


def keep_latest(
    documents: DataFrame, per: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate documents on the `per` columns, keeping the greatest (`order`, id).

    Ranking reads only the audit columns. Few keys have duplicates, and as long as those keys fit
    in a broadcast, the documents are filtered without a shuffle join.
    """
    group_key = f"struct({', '.join(per)})"
    groups = summarize(
        documents,
        [F.expr(f"{group_key} AS _group")],
        _documents="count(*)",
        _kept=f"max(struct({', '.join(order)}, id)).id",
    )
    duplicate_groups = groups.filter("_documents > 1")
    if fits_broadcast(duplicate_groups):
        is_superseded = F.expr(f"{group_key} = _group AND id != _kept")
        return repartition_if_few_splits(documents).join(
            F.broadcast(duplicate_groups), is_superseded, "left_anti"
        )
    return documents.join(groups, F.expr("id = _kept"), "left_semi")


def without_reloads(documents: DataFrame) -> DataFrame:
    """Deduplicate reloaded files, keeping the latest load of each."""
    return keep_latest(
        documents, ["index_record_ts", "_stg_file_name"], ["_copy_data_ts"]
    )


def build_silver_rows(
    documents: DataFrame, entity: Entity, strict: bool = False
) -> DataFrame:
    """Flatten bronze documents into an entity's silver rows.

    Malformed documents and non-array values produce no rows. Null elements, null ids and duplicates
    are preserved. A value that cannot be cast becomes null, or fails the job if `strict` is set.
    """
    return build_typed_rows(
        explode_customers(documents, entity_columns(entity)), entity, strict
    )


def build_typed_rows(
    records: DataFrame, entity: Entity, strict: bool = False
) -> DataFrame:
    """Build an entity's silver rows from `explode_customers` output, which entities can share."""
    field_columns = {field.column for field in entity.fields}
    column_names = silver_spec(entity).names
    typed_df = explode_entity(records, entity, entity.inherits).selectExpr(
        *(name for name in column_names if name not in field_columns),
        *typed_column_exprs(entity, entity.fields, strict),
    )
    return typed_df.selectExpr(*column_names)


def read_stored_snapshots(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Read an entity's silver table with the snapshot schema, for the history reports.

    The record id is a composite key of file name, document id and array positions. Like a numeric
    id, it identifies the element, links it to its parent, and breaks ties between equal timestamps.
    """

    def record_id_sql(target_entity: Entity) -> str:
        positions = ", ".join(level.position for level in target_entity.nesting)
        return f"struct(_stg_file_name, document_id, array({positions}) AS positions)"

    id_exprs = {"record_id": record_id_sql(entity)}
    if entity.parent:
        id_exprs[f"{entity.parent.name}_record_id"] = record_id_sql(entity.parent)
    select_exprs = [
        f"{id_exprs.get(name, name)} AS {name}" for name in snapshot_spec(entity).names
    ]
    return warehouse.table(silver_spec(entity)).read().selectExpr(*select_exprs)


def refresh_silver(
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    full: bool = False,
    strict: bool = False,
) -> None:
    """Refresh the silver tables from bronze, parsing each new document once."""
    bronze = warehouse.table(BRONZE)
    bronze_batches = bronze.batches()
    # Backlogs differ between tables only after a partially failed refresh.
    entities_by_backlog = defaultdict(list)
    for entity in entities:
        entities_by_backlog[
            compute_backlog(bronze_batches, warehouse.table(silver_spec(entity)), full)
        ].append(entity)
    for backlog, pending_entities in entities_by_backlog.items():
        if backlog.batches:
            _load_silver_tables(
                warehouse,
                _read_documents(bronze, backlog.batches),
                backlog,
                pending_entities,
                strict,
            )


def _read_documents(bronze: Table, batches: Sequence[int]) -> DataFrame:
    """Read bronze batches. Only the imported batch can repeat a file, so it is deduplicated."""
    documents = bronze.read_batches(
        [batch for batch in batches if batch != IMPORTED_BATCH]
    )
    if IMPORTED_BATCH not in batches:
        return documents
    return documents.unionByName(without_reloads(bronze.read_batches([IMPORTED_BATCH])))


def _is_skewed(documents: DataFrame) -> bool:
    """Return whether a document exceeds the per-core share of customers, justifying a shuffle."""
    max_count, total_count = documents.selectExpr(
        "max(record_count)", "sum(record_count)"
    ).first()
    return (
        bool(total_count)
        and max_count * documents.sparkSession.sparkContext.defaultParallelism
        > total_count
    )


def _load_silver_tables(
    warehouse: Warehouse,
    documents: DataFrame,
    backlog: Backlog,
    entities: Sequence[Entity],
    strict: bool,
) -> None:
    def write_entity(records: DataFrame, entity: Entity) -> int:
        table = warehouse.table(silver_spec(entity))
        write = table.replace if backlog.full else table.append
        return write(build_typed_rows(records, entity, strict), backlog.batches[-1])

    columns = {column for entity in entities for column in entity_columns(entity)}
    parsed_df = explode_customers(
        documents,
        columns,
        spread=_is_skewed(documents),
        check_keys=IMPORTED_BATCH in backlog.batches,
    )
    with staged(parsed_df) as records:
        refreshes = {
            silver_spec(entity).name: Refresh(
                partial(write_entity, records, entity), backlog.full
            )
            for entity in entities
        }
        run_refreshes(warehouse, refreshes)

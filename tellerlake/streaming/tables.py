"""Incremental maintenance of gold and the wide silver table from external streaming sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerlake.layers.gold import merge_into_gold
from tellerlake.layers.refresh import Refresh, run_refreshes
from tellerlake.legacy.wide import (
    DOCUMENT_ORDER,
    FILE_TIME,
    SILVER_WIDE,
    build_wide_rows,
)
from tellerlake.operators.joins import semi_join
from tellerlake.operators.merge import filter_newer_rows
from tellerlake.operators.parsing import repartition_if_few_splits
from tellerlake.operators.ranking import latest_per_key
from tellerlake.schema.declaration import TableSpec, make_column_specs
from tellerlake.schema.fields import TIMESTAMP, Entity
from tellerlake.sources.scratch import staged
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.queries import GOLD_LAG, SILVER_LAG, start

# Tracks which document version the wide table holds for each file time.
WIDE_DOCUMENTS = TableSpec(
    "silver_wide_documents",
    make_column_specs(
        {
            FILE_TIME: TIMESTAMP,
            "version": "struct<_stg_file_load_ts:timestamp_ntz,_stg_file_name:string,id:bigint>",
        }
    ),
    replace_by=FILE_TIME,
)


def maintain_gold(
    warehouse: Warehouse,
    silver_streams: Mapping[Entity, DataFrame],
    lag: str | None = GOLD_LAG,
) -> list[StreamingQuery]:
    """Upsert each silver stream into its downstream gold tables, including their initial load."""

    def merge_batch(entity: Entity, batch_df: DataFrame, _: int) -> None:
        merge_into_gold(warehouse, {entity: batch_df})

    return [
        start(
            warehouse,
            f"gold-from-{entity.plural}",
            stream,
            partial(merge_batch, entity),
            lag,
        )
        for entity, stream in silver_streams.items()
    ]


def maintain_wide(
    warehouse: Warehouse, documents: DataFrame, lag: str | None = SILVER_LAG
) -> StreamingQuery:
    """Incrementally update the wide silver table from a stream of bronze rows."""

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        is_initial_load = not warehouse.table(SILVER_WIDE).exists()
        merge = partial(merge_into_wide, warehouse, batch_df)
        run_refreshes(warehouse, {SILVER_WIDE.name: Refresh(merge, is_initial_load)})

    return start(warehouse, SILVER_WIDE.name, documents, merge_batch, lag)


def merge_into_wide(warehouse: Warehouse, documents: DataFrame) -> int:
    """Flatten and upsert the latest document per file time, if it is newer than the stored one.

    Document versions are recorded last. After an earlier failure, the retry writes the same rows
    again, which then supersede the first copy. Returns the number of rows written.
    """
    version_table = warehouse.table(WIDE_DOCUMENTS)
    versions = documents.selectExpr(
        FILE_TIME, f"struct({', '.join(DOCUMENT_ORDER)}, id) AS version"
    )
    with staged(
        filter_newer_rows(
            version_table, latest_per_key(versions, [FILE_TIME], ["version"])
        )
    ) as new_versions:
        latest_documents = semi_join(
            repartition_if_few_splits(documents), new_versions.select("version.id")
        )
        row_count = warehouse.table(SILVER_WIDE).append(
            build_wide_rows(latest_documents)
        )
        version_table.append(new_versions)
    return row_count

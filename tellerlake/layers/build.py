"""Run the layers in order. Every step is idempotent and safe to rerun after a failure."""

from __future__ import annotations

from collections.abc import Sequence

from tellerlake.functions.rules import CustomerPolicy
from tellerlake.layers.bronze import truncate_bronze, load_landing
from tellerlake.layers.gold import refresh_gold
from tellerlake.layers.silver import refresh_silver
from tellerlake.reports.sql_functions import publish_functions
from tellerlake.reports.views import publish_views
from tellerlake.schema.fields import ENTITIES, Entity
from tellerlake.schema.star import DIM_DATE, GOLD_TABLES
from tellerlake.schema.tables import (
    BRONZE,
    LOAD_LOG,
    QUARANTINE,
    REFRESH_LOG,
    silver_spec,
)
from tellerlake.session import run_concurrently
from tellerlake.sources.json_files import STRICT_JSON, JsonFormat
from tellerlake.sources.landing import Landing
from tellerlake.sources.warehouse import Warehouse


def refresh_warehouse(
    warehouse: Warehouse,
    entities: Sequence[Entity] = ENTITIES,
    full: bool = False,
    strict: bool = False,
) -> None:
    """Propagate new bronze data to the silver tables of `entities` and downstream gold tables."""
    refresh_silver(warehouse, entities, full, strict)
    refresh_gold(
        warehouse, [table for table in GOLD_TABLES if table.source in entities], full
    )


def build_warehouse(
    warehouse: Warehouse,
    landing: Landing,
    json_format: JsonFormat = STRICT_JSON,
    reload: bool = False,
    strict: bool = False,
    policy: CustomerPolicy = CustomerPolicy(),
) -> None:
    """Load new files, refresh silver and gold, and publish to the catalog if a database is set.

    With `reload`, bronze is truncated first, and no data from earlier loads remains in any layer.
    With `strict`, a value that cannot be cast fails the job instead of becoming null.
    """
    if reload:
        truncate_bronze(warehouse)
    load_landing(warehouse, landing, json_format)
    refresh_warehouse(warehouse, strict=strict)
    if warehouse.database:
        register_warehouse(warehouse, policy)


def register_warehouse(
    warehouse: Warehouse, policy: CustomerPolicy = CustomerPolicy()
) -> None:
    """Register a built warehouse's tables, views and SQL functions in the session catalog."""
    tables = [
        BRONZE,
        QUARANTINE,
        LOAD_LOG,
        REFRESH_LOG,
        *map(silver_spec, ENTITIES),
        DIM_DATE,
    ]
    warehouse.create_database()
    run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.publish(tables),
            lambda: publish_views(warehouse),
            lambda: publish_functions(warehouse, policy),
        ],
    )

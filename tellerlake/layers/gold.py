"""Gold layer: the latest version of every customer, branch, product, account, transaction and loan.

The latest row replaces all columns, including with nulls. Records missing from a later extract are
not deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame

from tellerlake.layers.refresh import Backlog, Refresh, compute_backlog, run_refreshes
from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.operators.merge import IS_NEWER, upsert, with_replaced
from tellerlake.operators.ranking import latest_per_key
from tellerlake.schema.fields import Entity
from tellerlake.schema.star import (
    DIM_DATE,
    FACTS,
    GOLD_TABLES,
    VERSION_ORDER,
    VERSION_FIELDS,
    GoldTable,
    Star,
)
from tellerlake.schema.tables import silver_spec
from tellerlake.sources.scratch import staged
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse

SNAPSHOT_ORDER = ("index_record_ts", "record_id")


def current_snapshots(snapshots: DataFrame, entity: Entity) -> DataFrame:
    """Return the latest snapshot row for each business key, with all its silver columns."""
    return latest_per_key(
        snapshots.filter(f"{entity.id} IS NOT NULL"), [entity.id], SNAPSHOT_ORDER
    )


def build_gold_rows(table: GoldTable, silver: DataFrame) -> DataFrame:
    """Build a gold table's rows, with their `version`, from flattened documents or snapshots."""
    if "document_id" in silver.columns:
        tiebreakers = [
            "_stg_file_name",
            "document_id",
            "customer_pos",
            table.source.position,
        ]
    else:
        tiebreakers = ["NULL", "record_id", "NULL", "NULL"]
    version = ", ".join(
        f"CAST({expr} AS {type_}) AS {name}"
        for expr, (name, type_) in zip(
            ["index_record_ts", *tiebreakers], VERSION_FIELDS.items()
        )
    )
    rows = silver.selectExpr(*table.projection, f"struct({version}) AS version")
    return latest_per_key(
        rows.filter(f"{table.key} IS NOT NULL"), [table.key], VERSION_ORDER
    )


def derive_star(read_silver: Callable[[Entity], DataFrame]) -> Star:
    """Derive the star schema from silver rows on the fly instead of reading it from storage."""
    read_silver_memoized = cache(read_silver)
    return Star(
        lambda table: build_gold_rows(table, read_silver_memoized(table.source))
    )


def get_distinct_dimension_rows(table: GoldTable, silver: DataFrame) -> DataFrame:
    """Return every distinct version of a dimension's members, so keys may repeat."""
    return (
        silver.selectExpr(*table.projection)
        .filter(f"{table.key} IS NOT NULL")
        .distinct()
    )


def build_calendar(star: Star) -> DataFrame:
    """Build the date dimension: one row per day in the facts' date range. Monday is weekday 1."""
    dates = union_all(
        [
            star.accounts.selectExpr("opened_date AS day"),
            star.transactions.selectExpr("transaction_date AS day"),
            star.loans.selectExpr("disbursement_date AS day"),
        ]
    )
    return (
        summarize(dates, earliest="min(day)", latest="max(day)")
        .selectExpr(
            "earliest", "explode(sequence(0, datediff(latest, earliest))) AS days_on"
        )
        .selectExpr("date_add(earliest, days_on) AS calendar_date")
        .selectExpr(
            "calendar_date",
            "year(calendar_date) AS year",
            "quarter(calendar_date) AS quarter",
            "month(calendar_date) AS month",
            "day(calendar_date) AS day",
            "weekday(calendar_date) + 1 AS weekday",
        )
    )


def refresh_gold(
    warehouse: Warehouse, tables: Sequence[GoldTable] = GOLD_TABLES, full: bool = False
) -> None:
    """Refresh the stored gold tables from the warehouse's own silver tables.

    Dimensions refresh first, so readers never see a fact before its customer, branch and product.
    """

    def merge_backlog(table: GoldTable, silver: Table, backlog: Backlog) -> int:
        rows = silver.read_batches(backlog.batches)
        return _merge(warehouse, table, rows, backlog.full, backlog.batches[-1])

    dimensions, facts = {}, {}
    for table in tables:
        silver = warehouse.table(silver_spec(table.source))
        backlog = compute_backlog(silver.batches(), warehouse.table(table.spec), full)
        if backlog.batches:
            step = facts if table in FACTS else dimensions
            step[table.name] = Refresh(
                partial(merge_backlog, table, silver, backlog), backlog.full
            )
    run_refreshes(warehouse, dimensions, facts)
    if set(FACTS) <= set(tables):
        _refresh_calendar(warehouse, full)


def _refresh_calendar(warehouse: Warehouse, full: bool) -> None:
    """Refresh the date dimension, using the sum of the latest fact batch numbers to detect changes."""
    dim_date = warehouse.table(DIM_DATE)
    latest_batches = [warehouse.table(fact.spec).batches()[-1:] for fact in FACTS]
    batch_id = sum(map(sum, latest_batches))
    if all(latest_batches) and (full or dim_date.batches() != [batch_id]):
        dim_date.replace(build_calendar(warehouse.star()), batch_id)


def merge_into_gold(
    warehouse: Warehouse,
    silver: Mapping[Entity, DataFrame],
    tables: Sequence[GoldTable] = GOLD_TABLES,
    full: bool = False,
    on_compared: Callable[[GoldTable, DataFrame], None] | None = None,
) -> None:
    """Upsert silver rows stored outside the warehouse into their downstream gold tables.

    A row is written only if it is newer than the stored one, so late-arriving extracts and repeated
    merges are safe. With `full`, the tables are rebuilt from these rows alone. Populate a
    warehouse's gold layer with either this function or `refresh_gold`, not both.

    `on_compared` is called for each incrementally merged table, with the latest incoming row for
    each key and the matching stored version in the `replaced` column.
    """

    def merge_table(table: GoldTable, rebuild: bool) -> int:
        if rebuild or not on_compared:
            return _merge(warehouse, table, silver[table.source], rebuild)
        target = warehouse.table(table.spec)
        with staged(
            with_replaced(target, build_gold_rows(table, silver[table.source]))
        ) as compared:
            on_compared(table, compared)
            return target.append(compared.filter(IS_NEWER))

    refreshes = {}
    for table in tables:
        if table.source in silver:
            rebuild = full or not warehouse.table(table.spec).exists()
            refreshes[table.name] = Refresh(
                partial(merge_table, table, rebuild), rebuild
            )
    run_refreshes(warehouse, refreshes)


def _merge(
    warehouse: Warehouse,
    table: GoldTable,
    silver: DataFrame,
    full: bool,
    batch_id: int | None = None,
) -> int:
    target = warehouse.table(table.spec)
    rows = build_gold_rows(table, silver)
    return target.replace(rows, batch_id) if full else upsert(target, rows, batch_id)

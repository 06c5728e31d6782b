"""Post-load data quality checks with an overall pass/fail result."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tellerlake.layers.gold import SNAPSHOT_ORDER
from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.schema.fields import CUSTOMER, TRANSACTION, Entity
from tellerlake.schema.star import (
    FACT_TRANSACTIONS,
    GOLD_SOURCES,
    GOLD_TABLES,
    GoldTable,
)
from tellerlake.schema.tables import BRONZE, entity_columns, silver_spec
from tellerlake.sources.scratch import stash
from tellerlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ROW_CHECKS = ("row_count", "null_keys", "duplicate_keys", "orphans")

# Maps (check name, table name) to a SQL aggregate expression.
Checks = dict[tuple[str, str], str]


@dataclass(frozen=True)
class ValidationResult:
    """`results` has one row of `check_name`, `table_name`, `observed` and `passed` per check."""

    results: DataFrame

    def failures(self) -> DataFrame:
        """Return the checks that failed or could not be run."""
        return self.results.filter("NOT passed")

    def passed(self) -> bool:
        """Return whether all checks passed."""
        return self.failures().isEmpty()


def find_mistyped_columns(rows: DataFrame, entity: Entity) -> list[str]:
    """Return the silver columns that are missing, have the wrong type or contain a variant."""
    dtypes = dict(rows.dtypes)
    invalid = {
        name
        for name, type_ in entity_columns(entity).items()
        if dtypes.get(name) != type_
    }
    return sorted(
        invalid | {name for name, type_ in dtypes.items() if "variant" in type_}
    )


def validate(
    bronze: DataFrame,
    silver: Mapping[Entity, DataFrame],
    bronze_name: str = BRONZE.name,
    silver_name: Callable[[Entity], str] = lambda entity: silver_spec(entity).name,
) -> ValidationResult:
    """Validate snapshots and the gold tables they would produce, grouping each table only once.

    Row count checks pass above 0; all other checks count violations and pass at 0. Required bronze
    columns must be non-null, silver tables must match their declared types and have unique,
    non-null ids, and every transaction must reference a known customer. Checks that cannot run
    (e.g. due to a missing column) fail with a null `observed` and do not block other tables.
    """
    run_checks = partial(_run_checks, bronze.sparkSession)
    results = [run_checks(lambda: bronze, _bronze_checks(bronze_name))]
    for entity, df in silver.items():
        name = silver_name(entity)
        is_entity_key = f"id_column = '{entity.id}'"
        checks = {
            ("row_count", name): f"sum(copies) FILTER (WHERE {is_entity_key})",
            ("null_keys", name): f"sum(nameless) FILTER (WHERE {is_entity_key})",
            (
                "duplicate_keys",
                name,
            ): f"sum(repeated_ids) FILTER (WHERE {is_entity_key})",
            ("mistyped", name): str(len(find_mistyped_columns(df, entity))),
        }
        for table in _downstream_gold_tables(entity):
            is_gold_key = f"id_column = '{table.columns[table.key]}'"
            checks["row_count", table.name] = f"sum(ids) FILTER (WHERE {is_gold_key})"
        if entity is TRANSACTION:
            checks["orphans", FACT_TRANSACTIONS.name] = (
                "sum(ids) FILTER (WHERE known IS NULL)"
            )
        results.append(run_checks(partial(_id_counts, entity, silver), checks))
    return _build_validation_result(results)


def validate_warehouse(warehouse: Warehouse) -> ValidationResult:
    """Validate the stored tables of a built warehouse using the rules of `validate`.

    Silver intentionally retains every extract, so key uniqueness is checked on gold instead.
    """
    run_checks = partial(_run_checks, warehouse.spark)
    star = warehouse.star()
    results = [run_checks(warehouse.table(BRONZE).read, _bronze_checks(BRONZE.name))]
    for entity in GOLD_SOURCES:
        silver = warehouse.table(silver_spec(entity))
        checks = {
            ("row_count", silver.spec.name): "count(*)",
            ("null_keys", silver.spec.name): f"count_if({entity.id} IS NULL)",
            ("mistyped", silver.spec.name): str(
                len(find_mistyped_columns(silver.as_stored(), entity))
            ),
        }
        results.append(run_checks(silver.read, checks))
    for table in GOLD_TABLES:
        checks = {
            ("row_count", table.name): "count(*)",
            ("duplicate_keys", table.name): f"count(*) - count(DISTINCT {table.key})",
        }
        results.append(run_checks(partial(star.table, table), checks))
    transaction_counts = summarize(star.transactions, ["customer_id"], ids="count(*)")
    get_orphans = partial(
        transaction_counts.join, star.customers, "customer_id", "left_anti"
    )
    return _build_validation_result(
        [
            *results,
            run_checks(get_orphans, {("orphans", FACT_TRANSACTIONS.name): "sum(ids)"}),
        ]
    )


def _bronze_checks(name: str) -> Checks:
    has_null = " OR ".join(f"{column} IS NULL" for column in BRONZE.required)
    return {
        ("row_count", name): "count(*)",
        ("unfilled", name): f"count_if({has_null})",
    }


def _downstream_gold_tables(entity: Entity) -> list[GoldTable]:
    return [table for table in GOLD_TABLES if table.source is entity]


def _id_counts(entity: Entity, silver: Mapping[Entity, DataFrame]) -> DataFrame:
    """Count rows and distinct ids for each `id_column` used as a gold table key.

    Transactions are also grouped by the customer on their latest version. `known` is true if that
    customer exists and null otherwise.
    """
    columns = [table.columns[table.key] for table in _downstream_gold_tables(entity)]
    stack_args = ", ".join(f"'{column}', string({column})" for column in columns)
    keys = silver[entity].selectExpr(
        "*", f"stack({len(columns)}, {stack_args}) AS (id_column, id)"
    )
    latest_customer_expr = (
        f"max(struct({', '.join(SNAPSHOT_ORDER)}, customer_id)).customer_id"
    )
    customer_agg = (
        {"customer_id": latest_customer_expr} if entity is TRANSACTION else {}
    )
    counts = summarize(
        summarize(keys, ["id_column", "id"], copies="count(*)", **customer_agg),
        ["id_column", *customer_agg],
        nameless="sum(copies) FILTER (WHERE id IS NULL)",
        ids="count(id)",
        repeated_ids="count(id) FILTER (WHERE copies > 1)",
        copies="sum(copies)",
    )
    if not customer_agg:
        return counts
    customers = silver[CUSTOMER].selectExpr("customer_id", "true AS known").distinct()
    return counts.join(customers, "customer_id", "left")


def _run_checks(
    spark: SparkSession, rows: Callable[[], DataFrame], checks: Checks
) -> DataFrame:
    """Return one row per check, with the value of its aggregate over `rows()` in `observed`."""

    def evaluate(df: DataFrame, check_exprs: Checks) -> DataFrame:
        structs = (
            f"struct('{check}' AS check_name, '{table}' AS table_name, bigint({sql}) AS observed)"
            for (check, table), sql in check_exprs.items()
        )
        return df.selectExpr(f"array({', '.join(structs)}) AS found").selectExpr(
            "inline(found)"
        )

    try:
        return evaluate(
            rows(), {name: f"coalesce({sql}, 0)" for name, sql in checks.items()}
        )
    except AnalysisException as error:
        logger.warning("cannot check %s: %s", list(checks), error.getCondition())
        return evaluate(spark.range(1), dict.fromkeys(checks, "NULL"))


def _build_validation_result(results: list[DataFrame]) -> ValidationResult:
    passed_expr = (
        "if(check_name = 'row_count', observed > 0, observed = 0) IS TRUE AS passed"
    )
    return ValidationResult(stash(union_all(results).selectExpr("*", passed_expr)))

"""A warehouse: the folder that holds all tables, models and stream checkpoints of one bank."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tellerlake.schema.declaration import (
    TableSpec,
    make_column_specs,
    is_safe_identifier,
)
from tellerlake.schema.star import Star
from tellerlake.session import run_concurrently
from tellerlake.sources.scratch import scratch_path
from tellerlake.sources.table import Table


@dataclass(frozen=True)
class Warehouse:
    """Tables stored under `root`.

    Attributes:
        prefix: prepended to every table name, so that several warehouses can share a root.
        database: the catalog database that tables are published to for SQL users. Pass it to
            every job that writes to them, so that the catalog stays in sync.
    """

    spark: SparkSession
    root: str
    prefix: str = ""
    database: str | None = None

    def __post_init__(self) -> None:
        for name in (self.prefix, self.database):
            if name and not is_safe_identifier(name):
                raise ValueError(
                    f"{name!r} may hold only letters, digits and underscores"
                )

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        root: str | None,
        prefix: str = "",
        database: str | None = None,
    ) -> Warehouse:
        """Return the warehouse at `root`, defaulting to a new one in the shared scratch folder."""
        return cls(spark, root or scratch_path(spark, "warehouse"), prefix, database)

    def path(self, name: str) -> str:
        """Return the storage path of a table or model."""
        return f"{self.root.rstrip('/')}/{self.prefix}{name}"

    def sql_name(self, name: str) -> str | None:
        """Return the qualified catalog name of a table, view or function, if a database is set."""
        return f"{self.database}.{self.prefix}{name}" if self.database else None

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been written."""
        return Table(self.spark, self.path(spec.name), spec, self.sql_name(spec.name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as the table `name`, overwriting any existing one, and read it back."""
        table = self.table(TableSpec(name, make_column_specs(dict(df.dtypes))))
        table.replace(df)
        return table.read()

    def create_database(self) -> None:
        """Create the catalog database for published tables if it does not exist."""
        if not self.database:
            raise ValueError("only a warehouse that names a database can be published")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")

    def publish(self, specs: Iterable[TableSpec]) -> None:
        """Register the given tables in the catalog, skipping any that have not been written."""
        self.create_database()
        tables = map(self.table, specs)
        run_concurrently(
            self.spark, [table.register for table in tables if table.exists()]
        )

    def star(self) -> Star:
        """Return the star schema backed by the stored gold tables."""
        return Star(lambda table: self.table(table.spec).read())

"""Table specs: columns, types, constraints and storage layout, defined in code or configuration."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import Any


@dataclass(frozen=True)
class ColumnSpec:
    """A column with a Spark SQL type. `default` replaces nulls when rows are conformed."""

    name: str
    type: str
    required: bool = False
    default: Any = None


@dataclass(frozen=True)
class TableSpec:
    """The schema, constraints and storage options of a table.

    Attributes:
        key: columns that form the unique key.
        cluster_by: columns used to sort the files, which enables data skipping when filtering.
        replace_by: the upsert key. Newly written rows replace all earlier rows with the same
            value in this column, turning an append into an upsert.
        auto_compact: whether to periodically compact the table's batches into one. Compaction is
            always enabled for upserted tables.
        large_values: whether individual values can be megabytes in size.
        drop_before_create: whether to drop an existing table before creating it.
        large_groups: whether the number of rows per `replace_by` value is unbounded. If so, rows
            are written by the tasks that produced them instead of being shuffled into buckets.
    """

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    replace_by: str | None = None
    auto_compact: bool = False
    large_values: bool = False
    drop_before_create: bool = False
    large_groups: bool = False

    def __post_init__(self) -> None:
        invalid = [
            name for name in (self.name, *self.names) if not is_safe_identifier(name)
        ]
        if invalid:
            raise ValueError(
                f"names may hold only letters, digits and underscores: {invalid}"
            )
        unknown_cols = {*self.key, *self.cluster_by, self.replace_by} - {
            *self.names,
            None,
        }
        if unknown_cols:
            raise ValueError(
                f"table {self.name} does not declare {sorted(unknown_cols)}"
            )

    @classmethod
    def from_config(cls, config: Mapping[str, Any]) -> TableSpec:
        """Build a table spec from parsed JSON or YAML whose keys are the attribute names."""
        tuple_fields = {
            "columns": tuple(ColumnSpec(**column) for column in config["columns"]),
            "key": tuple(config.get("key", ())),
            "cluster_by": tuple(config.get("cluster_by", ())),
        }
        return cls(**{**config, **tuple_fields})

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.columns if column.required]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.columns)


def make_column_specs(
    types: Mapping[str, str], required: Collection[str] = ()
) -> tuple[ColumnSpec, ...]:
    """Build one `ColumnSpec` per entry in `types`."""
    return tuple(
        ColumnSpec(name, dtype, name in required) for name, dtype in types.items()
    )


def struct_type(types: Mapping[str, str]) -> str:
    """Return the Spark SQL type string for a struct with the given fields."""
    return f"struct<{', '.join(f'`{name}`: {dtype}' for name, dtype in types.items())}>"


def is_safe_identifier(name: str) -> bool:
    """Return whether `name` is safe as both a SQL identifier and a directory name."""
    return name.isascii() and name.isidentifier()

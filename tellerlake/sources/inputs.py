"""Specs and readers for the Parquet input tables in a data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tellerlake.schema.declaration import TableSpec, make_column_specs
from tellerlake.schema.fields import BOOLEAN, INTEGER, DOUBLE, TEXT, TIMESTAMP, Entity
from tellerlake.schema.tables import BRONZE, LOAD_ATTEMPT_COLUMNS, snapshot_spec

LANDING_FILES = TableSpec(
    "landing_files",
    make_column_specs({"file_name": TEXT, "modified_at": TIMESTAMP, "content": TEXT}),
)
UPLOAD_FILES = TableSpec(
    "upload_files",
    make_column_specs(
        {"file_name": TEXT, "modified_at": TIMESTAMP, "content": "binary"}
    ),
    key=("file_name",),
)
RAW_DOCUMENTS = TableSpec("raw_documents", BRONZE.columns)
LOAD_ATTEMPTS = TableSpec("load_log", make_column_specs(LOAD_ATTEMPT_COLUMNS))
MONITORED_TRANSACTIONS = TableSpec(
    "monitored_transactions",
    make_column_specs(
        {
            "record_id": INTEGER,
            "customer_id": TEXT,
            "transaction_type": TEXT,
            "transaction_timestamp": TIMESTAMP,
            "transaction_amount": DOUBLE,
            "transaction_status": TEXT,
            "is_international": BOOLEAN,
        }
    ),
)

# Backlogs are processed in independently committed micro-batches of roughly this input size.
MAX_BYTES_PER_BATCH = 512 * 1024**3


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet folder or a single file, without skipping late-arriving files."""
    reader = spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=MAX_BYTES_PER_BATCH
    )
    parent, separator, name = path.rstrip("/").rpartition("/")
    # Spark only accepts a single file as a streaming source when the path is a glob pattern.
    return reader.schema(schema).parquet(f"{parent}{separator}{{{name}}}")


@dataclass(frozen=True)
class Inputs:
    """Reader for a data folder with one `<table>.parquet` file or folder per input table."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}.parquet"

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(spec.ddl).parquet(self.path(spec))

    def read_as_stored(self, spec: TableSpec) -> DataFrame:
        """Read a table with the schema inferred from its files instead of the declared one."""
        return self.spark.read.parquet(self.path(spec))

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read a table's existing and newly added files as a stream."""
        return stream_parquet(self.spark, self.path(spec), spec.ddl)

    def documents(self) -> DataFrame:
        """Read the bronze table written by previous loads."""
        return self.read(RAW_DOCUMENTS)

    def snapshots(self, entity: Entity) -> DataFrame:
        """Read an entity's rows from all extracts. A business key can appear more than once."""
        return self.read(snapshot_spec(entity))

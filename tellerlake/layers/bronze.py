"""Load each landed file into bronze exactly once, quarantining bad input.

A load writes the quarantine and bronze first and the load log last, and each table skips files it
already contains. A load that fails at any point can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tellerlake.functions.literals import timestamp_literal
from tellerlake.layers.refresh import utc_now
from tellerlake.operators.aggregates import summarize, union_all
from tellerlake.operators.constraints import require_filled, with_surrogate_id
from tellerlake.operators.joins import broadcast_if_small, anti_join, semi_join
from tellerlake.operators.merge import append_new, filter_new_rows
from tellerlake.schema.tables import BRONZE, FILE_KEY, LOAD_LOG, QUARANTINE
from tellerlake.session import run_concurrently
from tellerlake.sources.json_files import (
    BAD_ARCHIVE,
    STRICT_JSON,
    JsonFormat,
    read_documents,
)
from tellerlake.sources.landing import Landing
from tellerlake.sources.scratch import parquet_writer, staged, write_counted
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse

JSON_VERSION = "v3.0"

# File statuses recorded in the load log.
LOADED = "Loaded"
PARTIALLY_LOADED = "Partially loaded"
LOAD_FAILED = "Load failed"

# Loads are numbered from 1; this batch holds documents imported from another system.
IMPORTED_BATCH = 0

_FILE_LINEAGE = (
    "modified_at AS index_record_ts",
    f"'{JSON_VERSION}' AS json_version",
    "file_name AS _stg_file_name",
    "modified_at AS _stg_file_load_ts",
    "file_md5 AS _stg_file_md5",
)
_FILE_COLUMNS = {
    "_stg_file_name": "file_name",
    "index_record_ts": "modified_at",
    "_stg_file_md5": "file_md5",
}


def import_bronze(warehouse: Warehouse, documents: DataFrame) -> None:
    """Initialize bronze from an existing bronze table, unless it is already initialized."""
    bronze = warehouse.table(BRONZE)
    if not bronze.exists():
        bronze.append(documents, IMPORTED_BATCH)


def truncate_bronze(warehouse: Warehouse) -> None:
    """Truncate the load log, then the quarantine and bronze tables."""
    for spec in (LOAD_LOG, QUARANTINE, BRONZE):
        table = warehouse.table(spec)
        if table.exists():
            table.truncate()


def load_landing(
    warehouse: Warehouse,
    landing: Landing,
    json_format: JsonFormat = STRICT_JSON,
    arrivals: DataFrame | None = None,
) -> int:
    """Like `load_files`, for all files in `landing` or a streaming micro-batch of `arrivals`."""
    arrivals = landing.arrivals() if arrivals is None else arrivals
    return _load_pending_files(
        warehouse, arrivals, partial(landing.open, arrivals), json_format
    )


def load_files(
    warehouse: Warehouse,
    files: DataFrame,
    json_format: JsonFormat = STRICT_JSON,
    now: datetime | None = None,
    retry_failed: bool = False,
) -> int:
    """Load files that have not been loaded yet and return the number of documents added.

    Args:
        files: one row per file, with `file_name`, `modified_at` and `content`.
        now: the load time to record; defaults to the current UTC time.
        retry_failed: reprocess previously failed files, e.g. with a more lenient format.
    """

    def select_files(subset: DataFrame | None) -> DataFrame:
        return files if subset is None else semi_join(files, subset.select(*FILE_KEY))

    return _load_pending_files(
        warehouse, files, select_files, json_format, now, retry_failed
    )


def _load_pending_files(
    warehouse: Warehouse,
    arrivals: DataFrame,
    open_files: Callable[[DataFrame | None], DataFrame],
    json_format: JsonFormat,
    now: datetime | None = None,
    retry_failed: bool = False,
) -> int:
    """Load pending files, identified by name and modification time to avoid opening loaded ones."""
    load_time = timestamp_literal(now or utc_now())
    file_keys = arrivals.select(*FILE_KEY)
    log = warehouse.table(LOAD_LOG)
    if not log.exists():
        return _write_documents(
            warehouse,
            read_documents(open_files(None), json_format),
            file_keys,
            load_time,
        )
    processed = (
        log.read().filter(f"status != '{LOAD_FAILED}'") if retry_failed else log.read()
    )
    with staged(
        anti_join(arrivals.drop("content"), processed.select(*FILE_KEY)).distinct()
    ) as pending:
        if pending.isEmpty():
            return 0
        documents = read_documents(open_files(pending), json_format)
        return _write_documents(
            warehouse, documents, pending.select(*FILE_KEY), load_time
        )


def _write_documents(
    warehouse: Warehouse, documents: DataFrame, file_keys: DataFrame, load_time: str
) -> int:
    """Write documents once, partitioned by `is_new`, then move the new partition into bronze."""
    bronze = warehouse.table(BRONZE)
    rows = _as_bronze_rows(bronze, documents, file_keys, load_time)
    with bronze.folder.temporary() as path:

        def write_partitioned(df: DataFrame) -> None:
            parquet_writer(df, large_values=True).partitionBy("is_new").save(path)

        new_count = write_counted(rows, write_partitioned, where="is_new")
        skipped = (
            warehouse.spark.read.schema(rows.schema).parquet(path).filter("NOT is_new")
        )
        rejected = skipped.withColumnsRenamed(_FILE_COLUMNS).filter(
            "reject_reason IS NOT NULL"
        )
        writes = [partial(append_new, warehouse.table(QUARANTINE), rejected, FILE_KEY)]
        if new_count:
            writes.append(partial(bronze.adopt, f"{path}/is_new=true", new_count))
        elif not bronze.exists():
            writes.append(bronze.truncate)
        run_concurrently(warehouse.spark, writes)

        inserted = bronze.read_batches(bronze.batches()[-1:] if new_count else [])
        all_documents = union_all([skipped, inserted]).withColumnsRenamed(_FILE_COLUMNS)
        _log_files(warehouse.table(LOAD_LOG), all_documents, load_time)
    return new_count


def read_load_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the audit columns of all accepted and rejected documents, with any reject reason."""
    accepted = warehouse.table(BRONZE).read().drop("json_data", "_copy_data_ts")
    rejected = (
        warehouse.table(QUARANTINE).read().selectExpr(*_FILE_LINEAGE, "reject_reason")
    )
    return union_all([accepted, rejected])


def _as_bronze_rows(
    bronze: Table, documents: DataFrame, file_keys: DataFrame, load_time: str
) -> DataFrame:
    """Project the bronze and quarantine columns. `is_new` flags valid documents not yet in bronze."""
    is_new = "json_data IS NOT NULL"
    if bronze.exists():
        loaded_keys = bronze.read().withColumnsRenamed(_FILE_COLUMNS).select(*FILE_KEY)
        loaded_keys = (
            semi_join(loaded_keys, file_keys)
            .distinct()
            .selectExpr("*", "true AS is_held")
        )
        documents = documents.join(
            broadcast_if_small(loaded_keys), list(FILE_KEY), "left"
        )
        is_new += " AND is_held IS NULL"
    rows = documents.selectExpr(
        *_FILE_LINEAGE,
        "json_data",
        "record_count",
        f"{load_time} AS _copy_data_ts",
        *("line_no", "doc_pos", "reject_reason", "content"),
        f"{is_new} AS is_new",
    )
    return require_filled(
        _with_next_ids(bronze, rows, "id"), BRONZE.required, where="is_new"
    )


def _log_files(log: Table, documents: DataFrame, load_time: str) -> None:
    first_error = "min(struct(line_no, doc_pos, reject_reason)) FILTER (WHERE reject_reason IS NOT NULL)"
    entries = summarize(
        documents,
        FILE_KEY,
        status=f"""CASE WHEN count(reject_reason) = 0 THEN '{LOADED}'
                        WHEN count(record_count) = 0 THEN '{LOAD_FAILED}'
                        ELSE '{PARTIALLY_LOADED}' END""",
        row_count="count(record_count)",
        row_parsed=f"count(record_count) + count_if(reject_reason != '{BAD_ARCHIVE}')",
        customer_count="coalesce(sum(record_count), 0)",
        first_error_line=f"({first_error}).line_no",
        first_error_message=f"({first_error}).reject_reason",
        last_load_time=load_time,
    )
    log.append(
        _with_next_ids(
            log, filter_new_rows(log, entries, [*FILE_KEY, "status"]), "load_id"
        )
    )


def _with_next_ids(table: Table, df: DataFrame, column: str) -> DataFrame:
    """Assign surrogate ids above the table's current maximum to rows about to be written.

    The ids are generated in the write tasks, after any shuffle, so retries cannot duplicate them.
    """
    return with_surrogate_id(df, column, _get_max_id(table, column) + 1)


def _get_max_id(table: Table, column: str) -> int:
    """Return the max id, at least 0. Ids increase per batch, so the last suffices unless empty."""
    batches = table.batches()
    for batch_group in filter(None, (batches[-1:], batches[:-1])):
        max_id = table.read_batches(batch_group).selectExpr(f"max({column})").first()[0]
        if max_id is not None:
            return max(max_id, 0)
    return 0

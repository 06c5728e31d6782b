import pyarrow.parquet as pq
import pytest

from tellerlake.llm import groups
from tellerlake.operators import joins
from tellerlake.session import overridden


@pytest.fixture(scope="session")
def supplied_documents(supplied_dir):
    return pq.read_table(f"{supplied_dir}/documents.parquet").to_pylist()


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-data join path by disabling broadcasts and salting even small groups."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(groups, "ROWS_PER_SALT", 3)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield

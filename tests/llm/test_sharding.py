from collections import Counter

import pytest
from pyspark.sql import functions as F

from tellerlake.llm import sharding
from tellerlake.llm.sharding import assign_shards, build_lookup_table, write_shards
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_document,
    make_documents_df,
    make_edge_case_documents,
    collect_rows,
)


def test_lookup_table_assigns_preferred_free_slots_round_robin(monkeypatch):
    preferences = [[3, 0, 4, 1, 5, 2, 6], [0, 2, 4, 6, 1, 3, 5], [3, 4, 5, 6, 0, 1, 2]]
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, slots: iter(preferences[shard])
    )

    assert build_lookup_table([2, 0, 1, 1], slots=7) == [1, 0, 1, 0, 2, 2, 0]


def test_lookup_table_is_balanced_and_stable_after_shard_removal():
    before = build_lookup_table(range(50))
    after = build_lookup_table(set(range(50)) - {17})

    assert set(Counter(before).values()) == {1310, 1311}
    assert sum(old not in (new, 17) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    ("shards", "slots"), [(2, 9), (2, 1), (0, 7), (8, 7), (2, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


@pytest.mark.parametrize(
    "rows",
    [[], [make_document(n, "text") for n in range(50)] + make_edge_case_documents()],
)
def test_writes_every_row_to_its_assigned_shard(spark, tmp_path, rows):
    sharded_df = assign_shards(
        make_documents_df(spark, rows, ["shard", "slot"]),
        F.col("doc_id"),
        range(5),
        101,
    )

    written_df = write_shards(sharded_df, str(tmp_path / "shards"))

    shard_by_slot = build_lookup_table(range(5), 101)
    written_rows = collect_rows(written_df)
    expected = Counter(tuple(row.values()) for row in rows)
    assert Counter(written_df.select(DOCUMENT_SCHEMA.names).collect()) == expected
    assert all(row["shard"] == shard_by_slot[row["slot"]] for row in written_rows)
    assert len({(row["doc_id"], row["slot"]) for row in written_rows}) == len(
        {r["doc_id"] for r in rows}
    )

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    make_edge_case_documents,
    collect_rows,
)

CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "score",
    "lang_pred",
    "secrets",
    "position",
    "slot",
    "odd.name",
]


def write_data_folder(folder, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), folder / "documents.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_columns(spark, name, stage):
    docs_df = make_documents_df(spark, make_edge_case_documents(), CONFLICTING_COLUMNS)

    result_df = stage(spark, docs_df, "unused")

    rows = collect_rows(result_df)
    assert result_df.dtypes == docs_df.dtypes
    assert rows and {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
        "mine"
    }


def test_tokenize_encodes_all_edge_case_rows(spark):
    docs_df = make_documents_df(
        spark,
        make_edge_case_documents(),
        [*CONFLICTING_COLUMNS, "token_ids", "n_tokens"],
    )

    rows = collect_rows(corpus_pipeline.tokenize(spark, docs_df, "unused"))

    assert len(rows) == docs_df.count()
    assert all(row["n_tokens"] == len(row["token_ids"]) for row in rows)
    assert all(bool(row["n_tokens"]) == bool(row["n_chars"]) for row in rows)


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert (
        collect_rows(corpus_pipeline.run(spark, write_data_folder(tmp_path, []))) == []
    )

"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns. Every stage handles nulls in any column, duplicate rows, extra
columns of any name, and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm import bpe
from tellerlake.llm.jaccard_join import drop_near_duplicates
from tellerlake.llm.jobs import production_vocabulary, read_table
from tellerlake.llm.language import identify_languages, learn_languages
from tellerlake.llm.mixing import mix_sources, tempered_weights
from tellerlake.llm.secret_scan import learn_identifiers, redact_secrets
from tellerlake.sources.scratch import stash, workspace

# Four times the typical cosine similarity of two unrelated 2048-dimensional profiles.
MIN_LANGUAGE_SCORE = 0.09


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row as a `doc` struct that operator outputs cannot overwrite."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language in the labelled documents.

    A null `lang` is filled with the prediction. If no document is labelled, the result is empty.
    """
    predicted = identify_languages(
        _select_with_row_struct(docs, "text"), learn_languages(docs)
    )
    labelled = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    identified = predicted.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return identified.select(labelled.alias("doc")).select("doc.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets with placeholders and update `n_chars`. Other documents are unchanged."""
    scanned = redact_secrets(
        _select_with_row_struct(docs, "text"), learn_identifiers(docs)
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("doc.n_chars")
    )
    redacted_doc = (
        F.col("doc").withField("text", F.col("redacted")).withField("n_chars", n_chars)
    )
    return scanned.select(redacted_doc.alias("doc")).select("doc.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave the sources, weighted by the square root of their size, and sort by mix position.

    Documents in excess of a source's weight are dropped, and none is repeated. Each file written
    from the result contains a contiguous range of the mix.
    """
    mixed = mix_sources(
        _select_with_row_struct(docs, "doc_id", "source"), tempered_weights(docs)
    )
    return mixed.filter("position IS NOT NULL").orderBy("position").select("doc.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`. Null text produces no tokens."""
    encoded = bpe.encode(docs, production_vocabulary())
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_class),
    ("secret_scan", hide_secrets),
    ("source_mixing", mix_to_target_weights),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return stash(final_stage(spark, docs, sf_dir))

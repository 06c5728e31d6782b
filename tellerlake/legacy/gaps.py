"""Reconcile the legacy facts with the correct ones, to explain metric changes in a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.layers.gold import build_gold_rows
from tellerlake.layers.silver import without_reloads
from tellerlake.legacy.reports import fact_repeats
from tellerlake.legacy.star import parse_legacy_records, build_star_from_records
from tellerlake.legacy.wide import one_per_file_time
from tellerlake.operators.aggregates import summarize, union_labeled
from tellerlake.operators.joins import semi_join
from tellerlake.operators.parsing import repartition_if_few_splits
from tellerlake.operators.unnest import explode_entity, typed_column_exprs
from tellerlake.schema.star import FACTS, GoldTable
from tellerlake.sources.scratch import staged, stash

_MEASURES = [fact.columns[fact.measure] for fact in FACTS]


def fact_gaps(documents: DataFrame) -> DataFrame:
    """Compare each non-empty fact's correct and legacy counts and totals over the same documents.

    `lost_entities` counts the ids missing from the legacy fact because their document shared a
    file timestamp with another. `overstatement` is the legacy total divided by the correct total.
    """
    with staged(
        parse_legacy_records(repartition_if_few_splits(documents), _MEASURES)
    ) as records:
        current_records, legacy_records = (
            semi_join(records, deduplicate(documents).selectExpr("id AS document_id"))
            for deduplicate in (without_reloads, one_per_file_time)
        )
        current_by_fact = {
            fact.name: _get_current_measures(fact, current_records) for fact in FACTS
        }
        legacy_df = fact_repeats(build_star_from_records(legacy_records, _MEASURES))
        return stash(
            _compare_facts(union_labeled("table_name", current_by_fact), legacy_df)
        )


def _get_current_measures(fact: GoldTable, records: DataFrame) -> DataFrame:
    projected_fact = fact.narrowed(fact.name, [fact.measure])
    entity = fact.source
    typed_exprs = typed_column_exprs(
        entity, entity.select(projected_fact.columns.values())
    )
    return build_gold_rows(
        projected_fact, explode_entity(records, entity).selectExpr("*", *typed_exprs)
    ).selectExpr(
        f"{fact.key} AS business_id", f"{fact.measure} AS measure", "true AS is_current"
    )


def _compare_facts(current_df: DataFrame, legacy_df: DataFrame) -> DataFrame:
    return summarize(
        current_df.join(legacy_df, ["table_name", "business_id"], "full"),
        ["table_name"],
        entities="count(is_current)",
        lost_entities="count_if(fact_rows IS NULL)",
        legacy_rows="coalesce(sum(fact_rows), 0)",
        true_total="sum(measure)",
        legacy_total="sum(total)",
        overstatement="try_divide(sum(total), sum(measure))",
    )

"""Test the error bounds of approximate aggregations and model quality on held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tellerlake.layers.gold import derive_star
from tellerlake.models import tasks
from tellerlake.models.anomalies import rank_anomalies
from tellerlake.models.segments import SEGMENTS, assign_segments
from tellerlake.models.store import load_model
from tellerlake.models.supervised import fit
from tellerlake.plans import models
from tellerlake.plans.inputs import load_star
from tellerlake.schema.fields import CUSTOMER, TRANSACTION
from tellerlake.schema.tables import snapshot_spec
from tests.brute_force import greatest_per_group
from tests.support import (
    assert_same_rows,
    parametrize_jobs,
    create_dataframe,
    read_input_rows,
    collect_sorted_rows,
    arrow_to_tuples,
)


def get_latest_records(data_dir, entity_name):
    rows = [
        row
        for row in read_input_rows(data_dir, f"{entity_name}_snapshots")
        if row[f"{entity_name}_id"]
    ]
    return list(
        greatest_per_group(
            rows, [f"{entity_name}_id"], ["index_record_ts", "record_id"]
        )
    )


def roc_auc(labels, scores):
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return ((positives > negatives) + (positives == negatives) / 2).mean()


@parametrize_jobs("approx_active_customers")
def test_approx_active_customers_are_within_five_percent(result, data_dir):
    groups = defaultdict(list, {("total", None, None): []})
    for row in get_latest_records(data_dir, "transaction"):
        month = row["transaction_date"] and row["transaction_date"].replace(day=1)
        channel = row["transaction_channel"]
        groups["month_channel", month, channel].append(row["customer_id"])
        groups["month", month, None].append(row["customer_id"])
        groups["channel", None, channel].append(row["customer_id"])
        groups["total", None, None].append(row["customer_id"])

    assert len(result) == len(groups)
    for *group_key, txn_count, estimate in arrow_to_tuples(result):
        customer_ids = groups[tuple(group_key)]
        exact_count = len(set(customer_ids) - {None})
        assert txn_count == len(customer_ids)
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


@parametrize_jobs("approx_amount_percentiles")
def test_approx_percentiles_are_within_rank_error_bound(result, data_dir):
    groups = defaultdict(list)
    for row in get_latest_records(data_dir, "transaction"):
        if (amount := row["transaction_amount"]) is not None:
            groups[row["transaction_type"], row["transaction_channel"]].append(amount)

    assert len(result) == len(groups)
    for txn_type, channel, count, *estimates in arrow_to_tuples(result):
        amounts = sorted(groups[txn_type, channel])
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, amount in enumerate(amounts, 1) if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )


@pytest.mark.parametrize(
    "job, task, least",
    [
        (models.loan_default_model, tasks.LOAN_DEFAULT, 0.68),
        (models.fraud_flag_model, tasks.FRAUD_FLAG, 0.70),
    ],
    ids=["loan_default", "fraud_flag"],
)
def test_classifier_meets_minimum_held_out_auc(
    spark, supplied_dir, warehouse, job, task, least
):
    predictions = job(spark, supplied_dir, warehouse.root).toPandas()

    held_out = predictions[
        (predictions["split"] == "test") & predictions[task.label].notna()
    ]
    auc = roc_auc(held_out[task.label].astype(bool), held_out[task.prediction])
    assert auc >= least
    metrics = spark.read.parquet(warehouse.path(f"{task.name}_quality")).first()
    assert (metrics.test_rows, metrics.roc_auc) == (
        len(held_out),
        pytest.approx(auc, abs=1e-12),
    )


def test_churn_model_explains_half_the_held_out_variance(
    spark, supplied_dir, warehouse
):
    predictions = models.churn_score_model(
        spark, supplied_dir, warehouse.root
    ).toPandas()

    held_out = predictions[predictions["split"] == "test"]
    mse = ((held_out.predicted_score - held_out.churn_risk_score) ** 2).mean()
    r_squared = 1 - mse / held_out.churn_risk_score.var(ddof=0)
    assert r_squared >= 0.5
    assert set(held_out.customer_id.str[-1]) == {"0", "5"}
    assert (
        (predictions["split"] == "missing") == predictions.churn_risk_score.isna()
    ).all()
    metrics = spark.read.parquet(warehouse.path("churn_score_quality")).first()
    assert metrics.r_squared == pytest.approx(r_squared)


@pytest.mark.parametrize(
    "job, entity",
    [
        ("loan_default_model", "loan"),
        ("fraud_flag_model", "transaction"),
        ("churn_score_model", "customer"),
    ],
)
def test_every_row_gets_a_prediction(result, data_dir, entity):
    predictions = arrow_to_tuples(result)

    expected_ids = sorted(
        row[f"{entity}_id"] for row in get_latest_records(data_dir, entity)
    )
    assert sorted(row[0] for row in predictions) == expected_ids
    assert all(0 <= row[-1] <= 1 for row in predictions)


def test_fit_handles_single_class_and_ignores_test_labels(spark, odd_dir):
    examples_df = tasks.loan_examples(load_star(spark, odd_dir))
    relabeled_df = examples_df.selectExpr(
        "* EXCEPT (at_risk)", "split = 'test' AS at_risk"
    )

    predictions = (
        fit(tasks.LOAN_DEFAULT, relabeled_df).transform(relabeled_df).collect()
    )

    assert all(0 <= row.probability < 0.05 for row in predictions)


def test_fit_learns_category_with_special_characters(spark):
    fraud_category = r"it's ${odd} \ __THIS__"
    categories = [fraud_category, "Groceries", "", None]
    rows = [
        {"transaction_id": f"T{n}", "merchant_category": categories[n % 4]}
        | {
            "fraud_is_flagged": n % 4 == 0,
            "transaction_date": date(2023 + n // 160, 6, 1),
        }
        for n in range(200)
    ]
    rows.append(
        {
            "transaction_id": "new",
            "merchant_category": "unseen",
            "fraud_is_flagged": False,
        }
    )
    examples_df = tasks.fraud_examples(
        derive_star(lambda entity: create_dataframe(spark, snapshot_spec(entity), rows))
    )

    held_out = (
        fit(tasks.FRAUD_FLAG, examples_df)
        .transform(examples_df)
        .where("split = 'test'")
        .collect()
    )

    assert len(held_out) == 41
    assert all((row.score > 0.5) == row.fraud_is_flagged for row in held_out)


def test_fit_learns_rare_categories(spark):
    rows = [
        {"transaction_id": f"T{n}", "merchant_category": f"shop {n % 250}"}
        | {
            "fraud_is_flagged": n % 250 < 10,
            "transaction_date": date(2023 + n // 4000, 6, 1),
        }
        for n in range(5000)
    ]
    examples_df = tasks.fraud_examples(
        derive_star(lambda entity: create_dataframe(spark, snapshot_spec(entity), rows))
    )

    predictions = (
        fit(tasks.FRAUD_FLAG, examples_df)
        .transform(examples_df)
        .where("split = 'test'")
        .toPandas()
    )

    assert roc_auc(predictions.fraud_is_flagged, predictions.score) > 0.95


def test_scores_increase_monotonically_for_outlier_amounts(spark):
    rows = [
        {"transaction_id": f"T{n}", "transaction_amount": 100.0 + n}
        | {"fraud_is_flagged": n % 7 < n / 30, "transaction_date": date(2023, 6, 1)}
        for n in range(100)
    ]
    rows += [
        {"transaction_id": f"X{n}", "transaction_amount": 10.0**n} for n in (3, 4, 5)
    ]
    examples_df = tasks.fraud_examples(
        derive_star(lambda entity: create_dataframe(spark, snapshot_spec(entity), rows))
    )

    predictions_df = (
        fit(tasks.FRAUD_FLAG, examples_df)
        .transform(examples_df)
        .where("split = 'test'")
    )

    low, middle, high = (
        score
        for _, score in collect_sorted_rows(predictions_df, "transaction_id", "score")
    )
    assert low < middle < high


def test_saved_model_reproduces_scores_without_retraining(spark, odd_dir, warehouse):
    original_df = models.fraud_flag_model(spark, odd_dir, warehouse.root)

    rescored_df = load_model(warehouse, "fraud_flag").transform(
        load_star(spark, odd_dir).transactions
    )

    assert_same_rows(
        *(
            collect_sorted_rows(df, "transaction_id", "score")
            for df in (rescored_df, original_df)
        )
    )


def test_clusters_are_compact_and_reproducible_from_saved_model(
    spark, supplied_dir, warehouse
):
    clusters_df = models.customer_clusters(spark, supplied_dir, warehouse.root)

    customers = pd.DataFrame(get_latest_records(supplied_dir, "customer")).set_index(
        "customer_id"
    )
    amounts = customers[
        ["annual_income", "total_deposit_balance", "total_loan_outstanding"]
    ]
    features = (
        customers[["age", "credit_score"]]
        .join(np.log1p(amounts.clip(lower=0)))
        .dropna()
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    clusters = clusters_df.toPandas().set_index("customer_id")
    assert set(clusters.index[clusters.complete]) == set(scaled_features.index)
    assert (clusters.cluster.notna() == clusters.complete).all()

    labels = clusters.cluster[scaled_features.index].astype(int).to_numpy()
    centroids = scaled_features.groupby(labels).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert set(labels) == set(range(6))
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        <= 0.55 * (scaled_features.to_numpy() ** 2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95

    reassigned_df = assign_segments(
        load_model(warehouse, SEGMENTS), load_star(spark, supplied_dir).customers
    )
    assert collect_sorted_rows(reassigned_df) == collect_sorted_rows(clusters_df)


@parametrize_jobs("customer_clusters")
def test_cluster_output_includes_customers_with_missing_features(result, data_dir):
    assert len(result) == len(get_latest_records(data_dir, "customer"))


@parametrize_jobs("aml_anomaly_ranking")
def test_anomalies_are_ranked_by_score_within_segment(result, data_dir):
    ranked = list(result.to_pandas().itertuples())

    known_ids = {row["customer_id"] for row in get_latest_records(data_dir, "customer")}
    active_ids = {
        row["customer_id"] for row in get_latest_records(data_dir, "transaction")
    }
    assert sorted(row.customer_id for row in ranked) == sorted(known_ids & active_ids)
    for row in ranked:
        peers = [
            peer for peer in ranked if peer.customer_segment == row.customer_segment
        ]
        assert row.peer_count == len(peers)
        assert row.segment_rank == 1 + sum(
            peer.anomaly_score > row.anomaly_score for peer in peers
        )


@parametrize_jobs("aml_anomaly_ranking")
def test_anomaly_scores_match_numpy_reference(result, data_dir):
    def compute_features(rows):
        amounts = [abs(row["transaction_amount"] or 0) for row in rows]
        timestamps = [
            row["transaction_timestamp"] for row in rows if row["transaction_timestamp"]
        ]
        return [
            len(rows),
            sum(amounts),
            max(amounts),
            sum(row["is_international"] is True for row in rows),
            sum(timestamp.hour < 5 for timestamp in timestamps),
            sum(row["transaction_type"] == "Wire" for row in rows),
            sum(9_000 <= amount < 10_000 for amount in amounts),
        ]

    txns_by_customer = defaultdict(list)
    features_by_segment = defaultdict(dict)
    expected = {}
    for row in get_latest_records(data_dir, "transaction"):
        txns_by_customer[row["customer_id"]].append(row)
    for row in get_latest_records(data_dir, "customer"):
        if customer_txns := txns_by_customer[row["customer_id"]]:
            features_by_segment[row["customer_segment"]][row["customer_id"]] = (
                compute_features(customer_txns)
            )
    for peers in features_by_segment.values():
        features = np.array(list(peers.values()), dtype=float)
        txn_counts = features[:, :1]
        log_features = np.log1p(features[:, :3])
        observed_counts = features[:, 3:]
        expected_counts = txn_counts * observed_counts.sum(axis=0) / txn_counts.sum()
        with np.errstate(all="ignore"):
            z_scores = np.where(
                log_features.std(0) > 1e-9,
                (log_features - log_features.mean(0)) / log_features.std(0),
                0,
            )
            deviances = np.where(
                observed_counts > expected_counts,
                2
                * (
                    observed_counts * np.log(observed_counts / expected_counts)
                    - observed_counts
                    + expected_counts
                ),
                0,
            )
        signal_scores = np.hstack([z_scores, np.sqrt(deviances.clip(0))]).clip(0)
        expected.update(zip(peers, np.linalg.norm(signal_scores, axis=1)))

    scores = dict(arrow_to_tuples(result.select(["customer_id", "anomaly_score"])))
    assert scores == pytest.approx(expected, abs=1e-6)


def test_structuring_is_anomalous_only_when_rare_in_segment(spark):
    amounts = {f"R{n}": 40.0 + n for n in range(30)} | {
        f"B{n}": 9500.0 + n for n in range(30)
    }
    amounts["R7"] = 9507.0
    snapshots = {
        CUSTOMER: [
            {"customer_id": customer_id, "customer_segment": customer_id[0]}
            for customer_id in amounts
        ],
        TRANSACTION: [
            {
                "transaction_id": f"{customer_id}-{n}",
                "customer_id": customer_id,
                "transaction_amount": amount,
            }
            for customer_id, amount in amounts.items()
            for n in range(6)
        ],
    }
    star = derive_star(
        lambda entity: create_dataframe(spark, snapshot_spec(entity), snapshots[entity])
    )

    ranked = {row.customer_id: row for row in rank_anomalies(star).collect()}

    assert (ranked["R7"].segment_rank, ranked["R7"].main_signal) == (
        1,
        "near_threshold_share",
    )
    assert (ranked["B7"].anomaly_score, ranked["B7"].main_signal) == (0, None)


def test_more_extreme_outlier_ranks_first(spark):
    wire_counts = {f"C{n}": 0 for n in range(40)} | {"far": 120, "farthest": 500}
    snapshots = {
        CUSTOMER: [{"customer_id": customer_id} for customer_id in wire_counts],
        TRANSACTION: [
            {"transaction_id": f"{customer_id}-{n}", "customer_id": customer_id}
            | {"transaction_type": "Wire" if n < count else "Fee"}
            for customer_id, count in wire_counts.items()
            for n in range(500)
        ],
    }
    star = derive_star(
        lambda entity: create_dataframe(spark, snapshot_spec(entity), snapshots[entity])
    )

    top_ranked = (
        rank_anomalies(star).where("segment_rank < 3").orderBy("segment_rank").collect()
    )

    assert [(row.customer_id, round(row.anomaly_score)) for row in top_ranked] == [
        ("farthest", 51),
        ("far", 17),
    ]

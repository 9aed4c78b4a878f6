"""Tests for feature diagnostics and clustering against brute-force NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from stayscope.operators.cleaning import with_row_features
from stayscope.plans.insights import peer_cluster_scores
from stayscope.plans.preparation_sql import ENCODE_TRAINING_TABLE
from stayscope.plans.training import forest_importance
from stayscope.sources.tables import read_table


def reference_welch_t_test(
    values: pd.Series, labels: pd.Series
) -> tuple[float, float, float, float]:
    """Return Welch's t-statistic, degrees of freedom, p-value and absolute mean difference.

    The tail probability is integrated numerically using a trigonometric substitution.
    """
    retained = values[labels == 0]
    churned = values[labels == 1]
    v0 = retained.var() / len(retained)
    v1 = churned.var() / len(churned)
    t = (retained.mean() - churned.mean()) / math.sqrt(v0 + v1)
    dof = (v0 + v1) ** 2 / (v0**2 / (len(retained) - 1) + v1**2 / (len(churned) - 1))
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = (
        2
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )
    return (
        t,
        dof,
        scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles),
        abs(retained.mean() - churned.mean()),
    )


def reference_binned_mutual_info(values: pd.Series, labels: pd.Series) -> float:
    if values.nunique() > 20:
        bin_edges = np.sort(values)[
            [math.ceil(j * len(values) / 10) - 1 for j in range(1, 10)]
        ]
        values = np.searchsorted(bin_edges, values)
    joint = pd.crosstab(values, labels, normalize=True).to_numpy()
    marginal_product = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    return float(
        (
            joint[joint > 0] * np.log(joint[joint > 0] / marginal_product[joint > 0])
        ).sum()
    )


def reference_knn_mutual_info(
    values: np.ndarray, labels: np.ndarray, k: int = 3
) -> float:
    digamma = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
    contributions = []
    for i in range(len(values)):
        distances = np.delete(np.abs(values - values[i]).round(12), i)
        same_label = np.delete(labels == labels[i], i)
        within_radius = distances <= np.sort(distances[same_label])[:k][-1]
        local_term = (
            digamma[(within_radius & same_label).sum()] - digamma[within_radius.sum()]
        )
        contributions.append(
            local_term - (digamma[same_label.sum() + 1] - digamma[len(values)])
        )
    return max(float(np.mean(contributions)), 0)


def test_clusters_converge_and_report_churn_rate(spark, awkward_dir):
    customers_pdf = with_row_features(
        read_table(spark, awkward_dir, "subscribers")
    ).toPandas()
    clustered_pdf = customers_pdf.merge(
        peer_cluster_scores(spark, awkward_dir).toPandas(), validate="1:1"
    )
    features = clustered_pdf[
        ["tenure", "monthly_charges", "num_premium_services"]
    ].assign(
        senior=clustered_pdf.senior_citizen == 1,
        partner=clustered_pdf.partner == "Yes",
        dependents=clustered_pdf.dependents == "Yes",
    )
    features = features.astype(float).apply(
        lambda column: (column - column.mean()) / column.std(ddof=0)
    )
    centroids = features.groupby(clustered_pdf.cluster_id).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert len(clustered_pdf) == len(customers_pdf) and list(centroids.index) == list(
        range(8)
    )
    assert (distances.argmin(axis=1) == clustered_pdf.cluster_id).mean() >= 0.98
    labels_by_cluster = clustered_pdf.churn.map({"Yes": 1, "No": 0}).groupby(
        clustered_pdf.cluster_id
    )
    assert list(clustered_pdf.cluster_size) == list(labels_by_cluster.transform("size"))
    assert list(clustered_pdf.cluster_churn_rate) == pytest.approx(
        list(labels_by_cluster.transform("mean"))
    )


def test_identical_customers_form_one_cluster(spark, barren_dir):
    assert [row[1:] for row in peer_cluster_scores(spark, barren_dir).collect()] == [
        (0, 3, 0.0)
    ] * 3


def test_kmeans_fits_small_input_on_single_partition(spark, awkward_dir, monkeypatch):
    partition_counts, original_fit = [], KMeans.fit
    monkeypatch.setattr(
        KMeans,
        "fit",
        lambda self, df: partition_counts.append(df.rdd.getNumPartitions())
        or original_fit(self, df),
    )
    peer_cluster_scores(spark, awkward_dir)
    assert partition_counts == [1]

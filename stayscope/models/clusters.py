"""K-means clustering of customers into peer groups by household and service features."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.cleaning import parse_training_label
from stayscope.functions.expressions import aggregate, alias_expressions
from stayscope.models.inputs import (
    materialize_training_rows,
    task_count,
    with_feature_vector,
)
from stayscope.models.scaler import Scaler
from stayscope.operators.cleaning import with_row_features
from stayscope.operators.sampling import SEED
from stayscope.session import materialize, run_concurrently

NUM_CLUSTERS = 8

_CLUSTER_FEATURES = {
    "tenure": "tenure",
    "monthly_charges": "monthly_charges",
    "add_ons": "num_premium_services",
    "is_senior": "int(senior_citizen = 1)",
    "has_partner": "int(partner = 'Yes')",
    "has_dependents": "int(dependents = 'Yes')",
}
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 0.005


def cluster_churn_rates(
    subscribers: DataFrame, num_clusters: int = NUM_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Return each customer's cluster, with its size and the churn rate of its labelled members.

    Customers with identical features are aggregated into one weighted point, so k-means iterates over
    distinct feature combinations instead of all rows. Labels do not affect the clustering.
    """
    feature_cols = list(_CLUSTER_FEATURES)
    customers = with_row_features(subscribers).selectExpr(
        "customer_id",
        *alias_expressions(_CLUSTER_FEATURES),
        f"{parse_training_label('churn')} AS churn",
    )
    aggs = {"members": "count(*)", "labelled": "count(churn)", "churners": "sum(churn)"}
    scaler, distinct_points = run_concurrently(
        subscribers.sparkSession,
        lambda: Scaler.fit(customers, feature_cols),
        lambda: materialize(aggregate(customers, feature_cols, aggs)),
    )
    num_points = distinct_points.count()
    points = with_feature_vector(
        scaler.transform(
            materialize_training_rows(
                distinct_points, task_count(num_points), feature_cols
            )
        ),
        feature_cols,
    )
    customers = with_feature_vector(scaler.transform(customers), feature_cols)
    if num_points:
        model = KMeans(
            k=num_clusters,
            weightCol="members",
            predictionCol="cluster_id",
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            solver="row",
            seed=seed,
        ).fit(points)
        points, customers = model.transform(points), model.transform(customers)
    else:
        points, customers = (
            df.selectExpr("*", "0 AS cluster_id") for df in (points, customers)
        )

    cluster_stats = aggregate(
        points,
        ["cluster_id"],
        {
            "cluster_size": "sum(members)",
            "cluster_churn_rate": "try_divide(sum(churners), sum(labelled))",
        },
    )
    return customers.join(F.broadcast(cluster_stats), "cluster_id").select(
        "customer_id", *cluster_stats.columns
    )

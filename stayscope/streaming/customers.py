"""Streaming jobs that process incoming customer records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.functions.cleaning import utc_date
from stayscope.functions.decisions import decision_columns
from stayscope.functions.expressions import aggregate, with_columns
from stayscope.jobs.preparation import load_vocabulary
from stayscope.models.store import load_model, with_scores
from stayscope.operators.cleaning import clean
from stayscope.operators.reshape import stack
from stayscope.schema import MODEL_CATEGORIES, SCORE_REQUESTS
from stayscope.streaming.runtime import (
    start_append_stream,
    deduplicate_events,
    start_summary_stream,
    stream_parquet,
)


def start_scoring(
    spark: SparkSession,
    requests: str,
    store: str,
    output: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Append one prediction per request, using the latest tree model available at job startup."""
    model = load_model(spark, store, "tree")
    scored_df = with_scores(
        stream_parquet(spark, requests, SCORE_REQUESTS), {"churn_probability": model}
    )
    deduplicated_df = deduplicate_events(
        scored_df.drop("received_at"), "request_id", "requested_at", lateness
    ).drop("requested_at")
    return start_append_stream(
        with_columns(
            deduplicated_df, decision_columns("churn_probability", model.threshold)
        ),
        output,
        interval,
    )


def start_unseen_monitor(
    spark: SparkSession,
    requests: str,
    state: str,
    output: str,
    interval: str | None = None,
    lateness: str | None = None,
) -> StreamingQuery:
    """Track the share of requests with a value unseen in training, per day and categorical column."""
    vocabulary = load_vocabulary(spark, state, MODEL_CATEGORIES)
    unseen_flags_df = vocabulary.only_unseen(
        clean(stream_parquet(spark, requests, SCORE_REQUESTS))
    ).selectExpr(
        "request_id",
        "requested_at",
        f"{utc_date('requested_at')} AS request_date",
        *(f"{name} IS NOT NULL AS {name}" for name in MODEL_CATEGORIES),
    )
    daily_counts_df = aggregate(
        deduplicate_events(unseen_flags_df, "request_id", "requested_at", lateness),
        ["request_date"],
        {"requests": "count(*)"}
        | {name: f"count_if({name})" for name in MODEL_CATEGORIES},
    )

    def compute_unseen_shares(counts_df: DataFrame) -> DataFrame:
        count_columns = {name: name for name in MODEL_CATEGORIES}
        return stack(
            counts_df,
            count_columns,
            ["request_date", "requests"],
            "column_name",
            "unseen_requests",
        ).selectExpr(
            "request_date",
            "column_name",
            "requests",
            "unseen_requests",
            "unseen_requests / requests AS unseen_share",
        )

    return start_summary_stream(
        daily_counts_df, output, interval, compute_unseen_shares
    )

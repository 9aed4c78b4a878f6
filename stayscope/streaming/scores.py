"""Streaming jobs that process the production score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.functions.blending import RECOMMENDED_RULE, Rule
from stayscope.functions.cleaning import MICROSECONDS_PER_DAY, period_number, utc_date
from stayscope.functions.decisions import (
    DEFAULT_THRESHOLD,
    is_flagged,
    is_probability,
    risk_level,
    verdict_columns,
)
from stayscope.functions.expressions import aggregate, with_columns
from stayscope.operators.joins import explode_salts_expr, salt_expr
from stayscope.operators.score_log import (
    get_valid_outcomes,
    risk_level_aggs,
    with_ensemble_decision,
)
from stayscope.schema import CHURN_OUTCOMES, LIVE_SCORES
from stayscope.sources.outputs import read_parquet_table
from stayscope.streaming.hot_customers import HotCustomers, track_hot_customers
from stayscope.streaming.runtime import (
    start_append_stream,
    deduplicate_events,
    start_summary_stream,
    stream_parquet,
)

MATCH_WITHIN_DAYS = 30


def start_retention_alerts(
    spark: SparkSession,
    scores: str,
    output: str,
    interval: str | None = None,
    lateness: str | None = None,
    rule: Rule = RECOMMENDED_RULE,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Append one alert per score that the ensemble flags as churn. Only alerts are kept in state."""
    alerts_df = (
        with_ensemble_decision(
            stream_parquet(spark, scores, LIVE_SCORES), rule, threshold
        )
        .filter("customer_id IS NOT NULL AND predicted_churn = 1")
        .select(
            "score_id",
            "customer_id",
            "scored_at",
            "churn_probability",
            "confidence",
            "risk_level",
        )
    )
    return start_append_stream(
        deduplicate_events(alerts_df, "score_id", "scored_at", lateness),
        output,
        interval,
    )


def start_daily_risk(
    spark: SparkSession,
    scores: str,
    output: str,
    interval: str | None = None,
    lateness: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Maintain a count of tree model scores per UTC day and risk level."""
    valid_scores_df = stream_parquet(spark, scores, LIVE_SCORES).filter(
        is_probability("p_tree")
    )
    risk_levels_df = valid_scores_df.selectExpr(
        "score_id",
        "scored_at",
        "p_tree",
        f"{utc_date('scored_at')} AS score_date",
        f"{risk_level('p_tree', threshold)} AS risk_level",
    )
    deduplicated_df = deduplicate_events(
        risk_levels_df, "score_id", "scored_at", lateness
    )
    daily_risk_df = aggregate(
        deduplicated_df, ["score_date", "risk_level"], risk_level_aggs(threshold)
    )
    return start_summary_stream(daily_risk_df, output, interval)


def match_outcomes(
    scores_df: DataFrame,
    outcomes_df: DataFrame,
    hot_customers: HotCustomers = HotCustomers(),
    lateness: str | None = None,
    within_days: int = MATCH_WITHIN_DAYS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Join each tree prediction to its customer's outcomes in the next ``within_days`` days, in batch or streaming.

    The join key includes customer and period. Each outcome is replicated to its own period and the
    previous one, so only rows close in time are compared. Hot customers are also salted to reduce skew.
    """
    valid_scores_df = scores_df.filter(
        f"customer_id IS NOT NULL AND {is_probability('p_tree')}"
    ).selectExpr(
        "score_id",
        "scored_at",
        "customer_id",
        f"int({is_flagged('p_tree', threshold)}) AS predicted_churn",
    )
    hot_key_expr = hot_customers.key("customer_id", "period")
    predictions_df = (
        deduplicate_events(valid_scores_df, "score_id", "scored_at", lateness)
        .selectExpr("*", f"{period_number('scored_at', within_days)} AS period")
        .selectExpr(
            "*",
            f"{salt_expr(hot_key_expr, hot_customers.in_scores, ['score_id'])} AS score_lane",
            f"{explode_salts_expr(hot_key_expr, hot_customers.in_outcomes)} AS outcome_lane",
        )
    )
    period_expr = period_number("observed_at", within_days)
    observations_df = (
        deduplicate_events(
            get_valid_outcomes(outcomes_df), "outcome_id", "observed_at", lateness
        )
        .selectExpr("*", f"explode(array({period_expr} - 1, {period_expr})) AS period")
        .selectExpr(
            "*",
            f"{explode_salts_expr(hot_key_expr, hot_customers.in_scores)} AS score_lane",
            f"{salt_expr(hot_key_expr, hot_customers.in_outcomes, ['outcome_id'])} AS outcome_lane",
        )
    )
    matched_df = (
        predictions_df.join(
            observations_df, ["customer_id", "period", "score_lane", "outcome_lane"]
        ).filter(
            f"unix_micros(observed_at) - unix_micros(scored_at) <= {within_days * MICROSECONDS_PER_DAY}"
        )
        # Spark needs an interval condition to evict state. Intervals follow daylight saving time, hence the extra day.
        .filter(
            f"observed_at >= scored_at AND observed_at <= scored_at + INTERVAL {within_days + 1} DAYS"
        )
    )
    return with_columns(matched_df, verdict_columns()).select(
        "score_id",
        "outcome_id",
        "customer_id",
        "predicted_churn",
        "actual_churn",
        "prediction_status",
    )


def start_outcome_matching(
    spark: SparkSession,
    scores: str,
    outcomes: str,
    output: str,
    interval: str | None = None,
    lateness: str | None = None,
    hot_customers: Sequence[str] = (),
) -> StreamingQuery:
    """Join the score and outcome streams and append the matched rows.

    List shared accounts in ``hot_customers`` to salt their scores from the first row. Other hot
    customers are detected at every startup, logged, and recorded in ``<output>/hot_customers``.
    """
    snapshot_dfs = (
        read_parquet_table(spark, path, schema).selectExpr(
            "customer_id",
            f"{period_number(event_time_column, MATCH_WITHIN_DAYS)} period",
        )
        for path, schema, event_time_column in (
            (scores, LIVE_SCORES, "scored_at"),
            (outcomes, CHURN_OUTCOMES, "observed_at"),
        )
    )
    matched_df = match_outcomes(
        stream_parquet(spark, scores, LIVE_SCORES),
        stream_parquet(spark, outcomes, CHURN_OUTCOMES),
        track_hot_customers(*snapshot_dfs, hot_customers, f"{output}/hot_customers"),
        lateness,
    )
    return start_append_stream(matched_df, output, interval)

"""Jobs that upsert new rows into stored tables.

Each merge publishes a new version, so the previous version stays readable until the new one is complete.
Merges keep the latest row per customer, so they are idempotent and independent of load order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.errors import MissingArtifactError
from stayscope.functions.blending import RECOMMENDED_RULE, Rule
from stayscope.functions.cleaning import period_number
from stayscope.functions.decisions import is_probability
from stayscope.functions.expressions import aggregate
from stayscope.operators.joins import fits_broadcast
from stayscope.operators.ordering import get_latest_per_key
from stayscope.operators.score_log import get_latest_outcomes, with_ensemble_decision
from stayscope.schema import (
    ATTRIBUTES,
    LIVE_SCORES,
    SCORE_REQUESTS,
    SUBSCRIBERS,
    Schema,
)
from stayscope.session import materialize
from stayscope.sources import files
from stayscope.sources.outputs import (
    list_finished_versions,
    new_version,
    publish,
    read_output,
    read_parquet_table,
    write_table,
)
from stayscope.sources.tables import conform_to_schema, create_small_dataframe

LOAD_DAYS = 60

CURRENT_RISK_SCHEMA: Schema = {
    "customer_id": "string",
    "score_id": "bigint",
    "scored_at": "timestamp",
    "model_version": "string",
    "churn_probability": "double",
    "predicted_churn": "int",
    "confidence": "double",
    "risk_level": "string",
}
_LOADS_SCHEMA: Schema = {
    "first_micros": "bigint",
    "last_micros": "bigint",
    "row_count": "bigint",
    "digest": "string",
}
_UNMATCHED_SCHEMA: Schema = {
    "customer_id": "string",
    "outcome_id": "bigint",
    "observed_at": "timestamp",
    "churn": "string",
}


def _read_table_or_empty(
    spark: SparkSession, location: str, table: str, schema: Schema
) -> DataFrame:
    versions = list_finished_versions(spark, location)
    if versions and files.exists(spark, f"{versions[-1]}/{table}"):
        return read_parquet_table(spark, f"{versions[-1]}/{table}", schema)
    return create_small_dataframe(spark, [], schema)


def merge_risk(
    current: DataFrame, load: DataFrame, rule: Rule = RECOMMENDED_RULE
) -> DataFrame:
    """Upsert a batch of scores into the risk table, keeping the latest score per customer.

    If the batch's customer ids are small enough to broadcast, the rest of the table is not shuffled.
    """

    def upsert(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing_df.unionByName(new_df), ["customer_id"], ["scored_at", "score_id"]
        )

    valid_df = load.filter(
        f"customer_id IS NOT NULL AND {is_probability('p_tree', 'p_net')}"
    )
    updates = with_ensemble_decision(valid_df, rule).selectExpr(*CURRENT_RISK_SCHEMA)
    customer_ids = materialize(valid_df.select("customer_id").distinct())
    if not fits_broadcast(customer_ids):
        return upsert(current, updates)
    matched_df, unmatched_df = (
        current.join(F.broadcast(customer_ids), "customer_id", how)
        for how in ("semi", "anti")
    )
    return unmatched_df.unionByName(upsert(matched_df, updates))


def update_current_risk(
    scores: DataFrame, output: str, load_days: int = LOAD_DAYS
) -> DataFrame:
    """Merge scores into the stored ``current_risk`` table, one ``logged_at`` period at a time.

    Each version includes a ``loads`` manifest that identifies every applied load by a digest of its score
    ids. A later run therefore skips a period only if exactly the same rows were already applied.
    """
    spark = scores.sparkSession
    scores = conform_to_schema(scores, LIVE_SCORES, "the score log")
    current = _read_table_or_empty(spark, output, "current_risk", CURRENT_RISK_SCHEMA)
    applied_loads = set(
        _read_table_or_empty(spark, output, "loads", _LOADS_SCHEMA).dropna().collect()
    )

    periods = aggregate(
        scores.selectExpr("*", f"{period_number('logged_at', load_days)} AS period"),
        ["period"],
        {
            "first_micros": "min(unix_micros(logged_at))",
            "last_micros": "max(unix_micros(logged_at))",
            "row_count": "count(*)",
            "digest": "string(sum(CAST(xxhash64(score_id) AS decimal(28, 0))))",
        },
    )
    for load in sorted(
        set(periods.selectExpr(*_LOADS_SCHEMA).collect()) - applied_loads
    ):
        in_period = f"logged_at BETWEEN timestamp_micros({load.first_micros}) AND timestamp_micros({load.last_micros})"
        applied_loads.add(load)
        tables = {
            "current_risk": merge_risk(current, scores.filter(in_period)),
            "loads": create_small_dataframe(
                spark, sorted(applied_loads), _LOADS_SCHEMA
            ),
        }
        current = publish(tables, output)["current_risk"]
    return current


def follow_score_log(
    spark: SparkSession, log: str, output: str, load_days: int = LOAD_DAYS
) -> DataFrame:
    """Incrementally update the stored ``current_risk`` table from a Parquet log, reading only new and modified files.

    Processed files are recorded in ``<output>/consumed`` once all their loads have been merged.
    """
    if not files.glob_paths(spark, log):
        raise MissingArtifactError(f"there is no table at {log}")
    log_files = files.list_data_files(spark, log)
    new_files = set(log_files) - set(
        _read_table_or_empty(
            spark, f"{output}/consumed", "files", files.FILE_STATES
        ).collect()
    )
    if new_files:
        update_current_risk(
            spark.read.parquet(*(file.location for file in new_files)),
            output,
            load_days,
        )
        publish(
            {"files": create_small_dataframe(spark, log_files, files.FILE_STATES)},
            f"{output}/consumed",
        )
    return _read_table_or_empty(spark, output, "current_risk", CURRENT_RISK_SCHEMA)


def merge_extract(existing_df: DataFrame, subscribers: DataFrame) -> DataFrame:
    """Upsert a subscriber extract into the training table, preserving values set by a request or an outcome."""
    extract = subscribers.selectExpr("customer_id", "struct(*) AS extracted")

    def merge_column(name: str, prefix: str) -> str:
        return f"IF(extracted IS NOT NULL AND {prefix}_version IS NULL, extracted.{name}, {name}) AS {name}"

    return existing_df.join(extract, "customer_id", "full").selectExpr(
        "customer_id",
        *(merge_column(name, "record") for name in ATTRIBUTES),
        merge_column("churn", "label"),
        "IF(extracted IS NULL, origin, IF(record_version IS NULL, 'kept', 'updated')) AS origin",
        "record_version",
        "label_version",
    )


def merge_training_rows(
    existing_df: DataFrame, requests: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Upsert each customer's latest attributes and latest reported label into the training table.

    ``record_version`` and ``label_version`` track the source of the values, so that older, late-arriving
    rows do not overwrite them in a later merge. An outcome alone never inserts a new customer.
    """
    attributes = ", ".join(ATTRIBUTES)
    records = get_latest_per_key(
        requests.filter("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            f"struct({attributes}) AS new_record",
            "struct(requested_at, request_id) AS new_record_version",
        ),
        ["customer_id"],
        ["new_record_version"],
    )
    labels = get_latest_outcomes(outcomes).selectExpr(
        "customer_id",
        "IF(actual_churn = 1, 'Yes', 'No') AS new_label",
        "struct(observed_at, outcome_id) AS new_label_version",
    )

    def select_latest(prefix: str, existing_value: str) -> str:
        is_newer = (
            f"new_{prefix}_version = greatest({prefix}_version, new_{prefix}_version)"
        )
        return f"IF({is_newer}, new_{prefix}, {existing_value})"

    return (
        existing_df.join(records, "customer_id", "full")
        .join(labels, "customer_id", "left")
        .selectExpr(
            "*", f"{select_latest('record', f'struct({attributes})')} AS record"
        )
        .selectExpr(
            "customer_id",
            "record.*",
            f"{select_latest('label', 'churn')} AS churn",
            "IF(origin = 'kept' AND new_record IS NOT NULL, 'updated', coalesce(origin, 'inserted')) AS origin",
            *(
                f"greatest({prefix}_version, new_{prefix}_version) AS {prefix}_version"
                for prefix in ("record", "label")
            ),
        )
    )


def refresh_training_table(
    subscribers: DataFrame, requests: DataFrame, outcomes: DataFrame, output: str
) -> DataFrame:
    """Merge the extract, requests and outcomes into the stored ``training_table``.

    Outcomes for customers not yet in the table are saved to ``unmatched_outcomes`` and retried in later merges.
    """
    spark = subscribers.sparkSession
    subscribers = conform_to_schema(subscribers, SUBSCRIBERS, "the labelled extract")
    if list_finished_versions(spark, output):
        base_df = merge_extract(
            read_output(spark, output, "training_table"), subscribers
        )
    else:
        base_df = subscribers.selectExpr(
            "*", "'kept' AS origin", "NULL AS record_version", "NULL AS label_version"
        )
    pending_outcomes = _read_table_or_empty(
        spark, output, "unmatched_outcomes", _UNMATCHED_SCHEMA
    )
    outcomes = conform_to_schema(
        outcomes, _UNMATCHED_SCHEMA, "the table of outcomes"
    ).unionByName(pending_outcomes)
    merged_df = merge_training_rows(
        base_df,
        conform_to_schema(requests, SCORE_REQUESTS, "the table of requests"),
        outcomes,
    )
    with new_version(spark, output) as version_dir:
        training_df = write_table(merged_df, f"{version_dir}/training_table")
        unmatched_df = get_latest_outcomes(outcomes).join(
            training_df, "customer_id", "anti"
        )
        unmatched_df = unmatched_df.selectExpr(
            "*", "string(actual_churn) AS churn"
        ).selectExpr(*_UNMATCHED_SCHEMA)
        write_table(unmatched_df, f"{version_dir}/unmatched_outcomes")
    return training_df.drop("record_version", "label_version")

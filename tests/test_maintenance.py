"""Tests that incremental loads produce the same tables regardless of batching, replays or interruptions."""

from datetime import timedelta
from functools import partial
from itertools import permutations

import pytest

from stayscope.jobs import maintenance
from stayscope.operators import joins
from stayscope.plans.production_sql import REFRESH_TRAINING_TABLE, UPSERT_CURRENT_RISK
from stayscope.schema import CHURN_OUTCOMES, LIVE_SCORES, SCORE_REQUESTS, SUBSCRIBERS
from stayscope.session import run_concurrently
from stayscope.sources.outputs import list_finished_versions, read_output
from stayscope.sources.tables import read_table
from tests.builders import START_TIME, customer, make_dataframe, write_parquet
from tests.comparison import assert_same_rows, run_sql


def score(score_id: int, customer_id: str) -> dict:
    timestamps = {"scored_at": START_TIME, "logged_at": START_TIME}
    return {
        "score_id": score_id,
        "customer_id": customer_id,
        "p_tree": 0.9,
        "p_net": 0.9,
    } | timestamps


def make_request(day: int, customer_id: str) -> dict:
    return customer(customer_id, tenure=day) | {
        "request_id": day,
        "requested_at": START_TIME + timedelta(days=day),
    }


def make_outcome(day: int, customer_id: str, churn: str) -> dict:
    return {
        "outcome_id": day,
        "customer_id": customer_id,
        "churn": churn,
        "observed_at": START_TIME + timedelta(days=day),
    }


def test_risk_table_update_resumes_from_interrupted_batch(
    spark, awkward_dir, output, monkeypatch
):
    scores_df = read_table(spark, awkward_dir, "live_scores")
    original_merge = maintenance.merge_risk
    merge_calls = []

    def interrupt_second_merge(current_df, batch_df):
        merge_calls.append(batch_df)
        if len(merge_calls) == 2:
            raise KeyboardInterrupt
        return original_merge(current_df, batch_df)

    monkeypatch.setattr(maintenance, "merge_risk", interrupt_second_merge)
    with pytest.raises(KeyboardInterrupt):
        maintenance.update_current_risk(scores_df, output)
    maintenance.update_current_risk(scores_df, output)
    num_batches = len(list_finished_versions(spark, output))
    assert_same_rows(
        maintenance.update_current_risk(scores_df, output),
        run_sql(UPSERT_CURRENT_RISK, awkward_dir),
    )
    assert num_batches > 2 and len(merge_calls) == num_batches + 1


def test_risk_table_upserts_late_arriving_rows(spark, awkward_dir, output, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    scores_df = read_table(spark, awkward_dir, "live_scores")
    maintenance.update_current_risk(scores_df.filter("score_id > 300"), output)
    current_df = maintenance.update_current_risk(scores_df, output)
    assert_same_rows(current_df, run_sql(UPSERT_CURRENT_RISK, awkward_dir))
    assert_same_rows(
        maintenance.merge_risk(current_df, scores_df.filter("score_id < 200")),
        current_df,
    )


def test_training_table_is_consistent_after_partial_replayed_and_failed_merges(
    spark, awkward_dir, output
):
    subscribers_df, requests_df, outcomes_df = (
        read_table(spark, awkward_dir, name)
        for name in ("subscribers", "score_requests", "churn_outcomes")
    )
    partial_batch = requests_df.filter("request_id % 2 = 0"), outcomes_df.filter(
        "outcome_id % 2 = 0"
    )
    for batch in (partial_batch, (requests_df, outcomes_df), partial_batch):
        merged_df = maintenance.refresh_training_table(subscribers_df, *batch, output)
    expected = run_sql(REFRESH_TRAINING_TABLE, awkward_dir)
    assert_same_rows(merged_df, expected)

    with pytest.raises(Exception, match="lost input"):
        failing_df = requests_df.filter(
            "assert_true(request_id < 0, 'lost input') IS NULL"
        )
        maintenance.refresh_training_table(
            subscribers_df, failing_df, outcomes_df, output
        )
    assert_same_rows(
        read_output(spark, output, "training_table").select(merged_df.columns), expected
    )


def test_batches_with_same_timestamps_and_row_counts_are_both_applied(spark, output):
    for record in (score(1, "a"), score(2, "b")):
        current_df = maintenance.update_current_risk(
            make_dataframe(spark, [record], LIVE_SCORES), output
        )
    assert sorted(row.customer_id for row in current_df.collect()) == ["a", "b"]


def test_follow_score_log_reads_only_new_files(spark, tmp_path, output, monkeypatch):
    files_read = []
    original_update = maintenance.update_current_risk

    def spy_on_update(scores_df, *args):
        files_read.append([path.rpartition("/")[2] for path in scores_df.inputFiles()])
        return original_update(scores_df, *args)

    monkeypatch.setattr(maintenance, "update_current_risk", spy_on_update)
    for path, rows in (
        ("a", [score(1, "a"), score(3, "b")]),
        ("day=2/b", [score(2, "a")]),
        ("_unfinished/c", []),
    ):
        write_parquet(tmp_path / "log" / path, rows, LIVE_SCORES)
        current_df = maintenance.follow_score_log(spark, str(tmp_path / "log"), output)
    assert files_read == [["a"], ["b"]]
    assert sorted(row[:2] for row in current_df.collect()) == [("a", 2), ("b", 3)]


def test_training_table_is_independent_of_batch_order(spark, output):
    subscribers_df = make_dataframe(spark, [customer("old")], SUBSCRIBERS)
    batches = [
        (
            [make_request(1, "old")],
            [make_outcome(9, "new", "Yes"), make_outcome(3, "stranger", "Yes")],
        ),
        ([make_request(2, "new")], [make_outcome(4, "old", "1")]),
        ([make_request(5, "old")], [make_outcome(8, "new", "No")]),
    ]

    def merge_batches(run_id: int, ordered_batches: tuple) -> list:
        for requests, outcomes in ordered_batches:
            batch_dfs = make_dataframe(spark, requests, SCORE_REQUESTS), make_dataframe(
                spark, outcomes, CHURN_OUTCOMES
            )
            merged_df = maintenance.refresh_training_table(
                subscribers_df, *batch_dfs, f"{output}/{run_id}"
            )
        return sorted(
            merged_df.select("customer_id", "tenure", "churn", "origin").collect()
        )

    results = run_concurrently(
        spark,
        *(partial(merge_batches, *args) for args in enumerate(permutations(batches))),
    )
    assert (
        results == [[("new", 2, "Yes", "inserted"), ("old", 5, "Yes", "updated")]] * 6
    )


def test_merging_updated_extract_preserves_applied_requests_and_outcomes(spark, output):
    requests_df = make_dataframe(
        spark, [make_request(1, "b"), make_request(2, "c")], SCORE_REQUESTS
    )
    outcomes_df = make_dataframe(spark, [make_outcome(1, "a", "No")], CHURN_OUTCOMES)
    maintenance.refresh_training_table(
        make_dataframe(spark, map(customer, "abz"), SUBSCRIBERS),
        requests_df,
        outcomes_df,
        output,
    )
    updated_extract_df = make_dataframe(
        spark,
        [customer(customer_id, tenure=50, churn="Yes") for customer_id in "abcd"],
        SUBSCRIBERS,
    )
    merged_df = maintenance.refresh_training_table(
        updated_extract_df, requests_df.limit(0), outcomes_df.limit(0), output
    )
    assert sorted(
        merged_df.select("customer_id", "tenure", "churn", "origin").collect()
    ) == [
        ("a", 50, "No", "kept"),
        ("b", 1, "Yes", "updated"),
        ("c", 2, "Yes", "updated"),
        ("d", 50, "Yes", "kept"),
        ("z", 18, "No", "kept"),
    ]

"""Tracking of hot customer keys, which are salted to reduce skew in a stream-stream join.

The join state is keyed by customer, period and salt, so a customer's salt bucket count (``lanes``)
must never change for a period already in the state. A customer who becomes hot later is therefore
salted only from the first period after all of their existing rows.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.expressions import text
from stayscope.operators.joins import HotKeys, get_max_salt_buckets, detect_hot_keys
from stayscope.schema import Schema
from stayscope.session import run_concurrently
from stayscope.sources.outputs import list_finished_versions, publish, read_output
from stayscope.sources.tables import create_small_dataframe

_HOT_CUSTOMERS_SCHEMA: Schema = {
    "customer_id": "string",
    "lanes": "int",
    "in_scores": "boolean",
    "since": "bigint",
}
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class HotCustomers:
    """Customers that are hot in scores, or else in outcomes, and the first salted period of those added later."""

    in_scores: HotKeys = field(default_factory=dict)
    in_outcomes: HotKeys = field(default_factory=dict)
    since: Mapping[str, int] = field(default_factory=dict)

    def key(self, customer_column: str, period_column: str) -> str:
        """Build the SQL key for salt bucket lookup: the customer ID, or null before their first salted period."""
        if not self.since:
            return customer_column
        first_periods = ", ".join(
            f"{text(customer_id)}, {period}L"
            for customer_id, period in self.since.items()
        )
        return f"IF({period_column} < try_element_at(map({first_periods}), {customer_column}), NULL, {customer_column})"


def track_hot_customers(
    scores_df: DataFrame,
    outcomes_df: DataFrame,
    known_hot_ids: Sequence[str],
    location: str,
) -> HotCustomers:
    """Add ``known_hot_ids`` and any hot customers detected in the data so far to the list at ``location``.

    Both DataFrames must have ``customer_id`` and ``period``. Call this before every job start.
    """
    spark = scores_df.sparkSession
    is_restart = bool(list_finished_versions(spark, location))
    tracked_rows = (
        read_output(spark, location, "customers", _HOT_CUSTOMERS_SCHEMA).collect()
        if is_restart
        else []
    )
    score_hot_keys, outcome_hot_keys = run_concurrently(
        spark,
        lambda: detect_hot_keys(scores_df, "customer_id"),
        lambda: detect_hot_keys(outcomes_df, "customer_id"),
    )
    score_hot_keys = (
        dict.fromkeys(known_hot_ids, get_max_salt_buckets(spark)) | score_hot_keys
    )
    salt_buckets = outcome_hot_keys | score_hot_keys
    new_ids, first_periods = (
        sorted(salt_buckets.keys() - {row.customer_id for row in tracked_rows}),
        {},
    )
    if new_ids and is_restart:
        newly_hot_df = scores_df.union(outcomes_df).filter(
            F.col("customer_id").isin(new_ids)
        )
        first_periods = dict(
            newly_hot_df.groupBy("customer_id").agg(F.max("period") + 1).collect()
        )
        _LOG.warning(
            "customers that have become hot are spread from their next period on: %s",
            ", ".join(new_ids),
        )
    if new_ids or not is_restart:
        rows = [
            *tracked_rows,
            *(
                (
                    customer_id,
                    salt_buckets[customer_id],
                    customer_id in score_hot_keys,
                    first_periods.get(customer_id),
                )
                for customer_id in new_ids
            ),
        ]
        tracked_rows = publish(
            {"customers": create_small_dataframe(spark, rows, _HOT_CUSTOMERS_SCHEMA)},
            location,
        )["customers"].collect()
    return HotCustomers(
        in_scores={row.customer_id: row.lanes for row in tracked_rows if row.in_scores},
        in_outcomes={
            row.customer_id: row.lanes for row in tracked_rows if not row.in_scores
        },
        since={
            row.customer_id: row.since for row in tracked_rows if row.since is not None
        },
    )

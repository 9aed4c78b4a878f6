"""Tests that skew-resistant joins match plain joins and distribute each hot key across tasks."""

import pytest
from pyspark.sql import functions as F

from stayscope.operators import joins
from tests.comparison import assert_same_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_slices", "no_automatic_broadcast")


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows share one join key and a third have a null key."""
    return spark.range(9000).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 'guest' WHEN 1 THEN string(id % 500) END AS key",
        "IF(id % 2 = 0, 40, id % 97) AS at",
    )


@pytest.fixture
def lookup(spark):
    return spark.range(300).selectExpr(
        "CASE WHEN id = 0 THEN 'guest' WHEN id > 1 THEN string(id) END AS key",
        "id AS v",
    )


def test_detects_hot_keys(facts):
    assert joins.detect_hot_keys(facts, "key") == {
        "guest": pytest.approx(32 / 3, abs=2)
    }
    assert joins.detect_hot_keys(facts.limit(0), "key") == {}


def test_salted_join_matches_left_join_and_balances_partitions(facts, lookup):
    joined_df = joins.salted_join(
        facts, lookup, "key", joins.detect_hot_keys(facts, "key")
    )
    assert_same_rows(joined_df, facts.join(lookup, "key", "left"))
    max_partition_rows = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 9000 / 4


def test_lookup_is_broadcast_only_below_the_size_limit(facts, lookup, monkeypatch):
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(facts, lookup, "key")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    salted_df = joins.lookup_join(facts, lookup, "key")
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, facts.join(lookup, "key", "left"))


@pytest.mark.parametrize("hot", [[], ["guest", "7", "absent"]])
def test_forward_asof_join_matches_brute_force(spark, facts, hot):
    events_df = spark.range(900).selectExpr(
        "CASE WHEN id < 9 THEN 'guest' WHEN id > 20 THEN string(id % 300) END AS key",
        "id * 10 % 91 AS seen",
        "id AS v",
    )
    pairs_df = facts.join(
        events_df.withColumnRenamed("key", "other"),
        F.expr("key = other AND seen >= at"),
        "left",
    )
    expected_df = pairs_df.groupBy(*facts.columns).agg(
        F.min("seen").alias("seen"), F.min_by("v", "seen").alias("v")
    )
    assert_same_rows(
        joins.forward_asof_join(facts, events_df, "key", "at", "seen", hot), expected_df
    )
